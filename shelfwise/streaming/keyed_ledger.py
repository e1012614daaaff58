"""The stock ledger of a topic with several partitions, as a stream.

A product's messages may lie in several partitions, which are read at different speeds. So
events wait until every partition has been read past their broker time, and are then
applied in the order of that time. Each batch stores what it applied, what still waits,
how far each partition has come and the stock that it changed; a batch counts once its
commit marker is written, and one that is repeated replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import events as ev
from shelfwise.sources.tables import SCHEMAS, ensure_utc
from shelfwise.streaming import ingest
from shelfwise.streaming.feed import broker_seq, distinct_feed, watch

ORDER = ["received_at", "partition_no", "partition_offset"]
WAITING = [*ORDER, "user_id", "product_id", "kind", "quantity", "event_time"]
#: Broker times may fall by so much within a partition.
SLACK = "6 hours"


def _apply(waiting: DataFrame, opening: DataFrame) -> DataFrame:
    clock = F.unix_seconds(F.col("received_at").cast("timestamp"))
    return ev.stock_ledger(waiting, opening, chunk=7 * 86400, order=ORDER, clock=clock)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, products: DataFrame, out: str, slack: str = SLACK) -> None:
    """Apply the events that every partition has been read past, and keep the others for a later batch."""
    part, before = f"batch={batch_id}", f"batch={batch_id - 1}"
    arrived = ev.validate_events(ev.decode_events(batch)).select("partition_no", "received_at", "partition_offset", "user_id", "product_id", "kind", "quantity", "event_time").persist()
    progress = arrived.groupBy("partition_no").agg(F.max("received_at").alias("reached"))
    waiting = arrived.where(F.col("kind").isin("sale", "restock")).select(*WAITING)
    applied_to = None
    if batch_id:
        earlier = spark.read.parquet(f"{out}/progress/{before}")
        applied_to = earlier.agg(F.max("applied_to")).first()[0]
        progress = earlier.drop("applied_to").unionByName(progress).groupBy("partition_no").agg(F.max("reached").alias("reached"))
        waiting = waiting.unionByName(spark.read.parquet(f"{out}/waiting/{before}"))
    ready = progress.agg(F.min("reached") - F.expr(f"INTERVAL {slack}")).first()[0]
    ready = max((t for t in (ready, applied_to) if t), default=None)
    if applied_to and arrived.where(F.col("received_at") <= F.lit(applied_to)).take(1):
        raise ValueError(f"events up to {applied_to} were applied, and now a partition brings older ones; allow for more slack")
    progress.withColumn("applied_to", F.lit(ready).cast("timestamp_ntz")).write.mode("overwrite").parquet(f"{out}/progress/{part}")
    due = F.coalesce(F.col("received_at") <= F.lit(ready).cast("timestamp_ntz"), F.lit(False))
    waiting.where(~due).write.mode("overwrite").parquet(f"{out}/waiting/{part}")
    _apply(waiting.where(due), ingest.opening_stock(spark, products, out, batch_id - 1)).write.mode("overwrite").parquet(f"{out}/ledger/{part}")
    ledger = spark.read.parquet(f"{out}/ledger/{part}")
    (ledger.groupBy("user_id", "sku").agg(F.max_by(F.struct("stock_after", "event_time"), F.struct(*ORDER)).alias("l"))
           .select("user_id", "sku", F.col("l.stock_after").alias("current_stock"), F.col("l.event_time").alias("last_updated"))
           .write.mode("overwrite").parquet(f"{out}/stock/{part}"))
    ingest.commit(spark, out, batch_id)
    arrived.unpersist()


def keyed_ledger_stream(spark: SparkSession, source: str, products: DataFrame, out: str, checkpoint: str, slack: str = SLACK,
                        options: dict | None = None) -> DataFrame:
    """Stock after every event of a keyed feed, read as a stream until no input is left.

    The rows that still wait for a partition are added as they would follow if nothing
    else came; only the stream itself stores them, when it is their turn. A partition that
    joins later must not bring events older than those already applied.
    """
    ensure_utc(spark)
    raw = watch(spark, spark.readStream.schema(SCHEMAS["keyed_stock_events"]).format("parquet").options(**(options or {})), source)
    once = distinct_feed(raw.withColumn("seq", broker_seq(F.col("partition_no"), F.col("partition_offset"))), broker=True)
    (once.writeStream.foreachBatch(lambda df, i: apply_batch(spark, df, i, products, out, slack))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    last = ingest.last_committed(spark, out)
    if last < 0:
        return _apply(spark.createDataFrame([], "received_at timestamp_ntz, partition_no long, partition_offset long, user_id long, product_id string, "
                                                "kind string, quantity int, event_time timestamp_ntz"), products)
    rest = _apply(spark.read.parquet(f"{out}/waiting/batch={last}"), ingest.opening_stock(spark, products, out, last))
    return ingest.committed_table(spark, out, "ledger").unionByName(rest)
