"""The event ingest job: one stream keeps sales, the stock ledger, stock levels and quarantine in step.

Each micro-batch is written to folders named by its batch id and marked
committed last; a retried batch overwrites its own folders, and readers see
only committed batches, so a restart never writes a sale or movement twice.
Stock is carried between batches as per-batch change sets: a batch's
opening stock is the catalog overlaid with the latest committed change of
each product, so only touched products are rewritten per batch. Every few
batches the change sets so far are compacted into a snapshot, so the read
of opening stock stays bounded as the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import events as ev
from shelfwise.session import folder_names
from shelfwise.streaming.feed import read_events_once


def _batches(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(name.split("=", 1)[1]) for name in folder_names(spark, folder) if name.startswith("batch="))


def last_committed(spark: SparkSession, out: str) -> int:
    """The last committed batch, or -1; batches are numbered from 0 and committed in order."""
    return max(_batches(spark, f"{out}/_committed"), default=-1)


def _latest_stock(spark: SparkSession, out: str, last: int) -> DataFrame | None:
    """Latest stock of every product touched up to the given batch.

    Reads the newest snapshot (a compaction of all earlier change sets) plus
    only the change sets written after it.
    """
    if last < 0:
        return None
    base = max((b for b in _batches(spark, f"{out}/snapshot") if b <= last), default=None)
    later = list(range(0 if base is None else base + 1, last + 1))
    parts = []
    if base is not None:
        parts.append(spark.read.parquet(f"{out}/snapshot/batch={base}").withColumn("batch", F.lit(base)))
    if later:
        parts.append(spark.read.parquet(f"{out}/stock").where(F.col("batch").isin(later)))
    changes = parts[0]
    for p in parts[1:]:
        changes = changes.unionByName(p)
    return (changes.groupBy("user_id", "sku")
                   .agg(F.max_by(F.struct("current_stock", "last_updated"), "batch").alias("s"))
                   .select("user_id", "sku", "s.current_stock", "s.last_updated"))


def _opening(products: DataFrame, latest: DataFrame | None) -> DataFrame:
    keys = ev.catalog_keys(products)
    if latest is None:
        return keys.select("user_id", "sku", "product_name", "updated_at",
                           F.col("opening_stock").alias("current_stock"))
    return (keys.join(latest, ["user_id", "sku"], "left")
                .select("user_id", "sku", "product_name", "updated_at",
                        F.coalesce("current_stock", "opening_stock").alias("current_stock")))


def opening_stock(spark: SparkSession, products: DataFrame, out: str, last: int) -> DataFrame:
    """The catalog with its stock after a batch.

    A stream plans joins by the size of files, which a large catalog can be far beyond
    in memory, so it is joined by sorting instead of being sent whole to every executor.
    """
    return _opening(products.hint("merge"), _latest_stock(spark, out, last)).hint("merge")


def commit(spark: SparkSession, out: str, batch_id: int) -> None:
    """Mark a batch as finished; until then readers leave out what it wrote."""
    spark.range(1).select(F.lit(batch_id).alias("batch")).write.mode("overwrite").parquet(f"{out}/_committed/batch={batch_id}")


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, products: DataFrame, out: str,
                 compact_every: int = 20, also: Callable[[int, DataFrame, DataFrame, DataFrame], None] | None = None) -> None:
    """Apply one micro-batch and commit it; every ``compact_every`` batches also write a snapshot.

    ``also`` gets the batch's number, the opening stock, the changed stock and the new
    sales before the batch is committed.
    """
    events = ev.validate_events(ev.decode_events(batch)).persist()
    opening = opening_stock(spark, products, out, batch_id - 1)
    part = f"batch={batch_id}"
    ev.rejected_events(events).write.mode("overwrite").parquet(f"{out}/rejected/{part}")
    ev.sales_from_events(events).write.mode("overwrite").parquet(f"{out}/sales/{part}")
    ev.event_movements(events, opening).write.mode("overwrite").parquet(f"{out}/movements/{part}")
    ledger = ev.stock_ledger(events, opening)
    changes = (ledger.groupBy("user_id", "sku")
                     .agg(F.max_by(F.struct("stock_after", "event_time"), "seq").alias("l"))
                     .select("user_id", "sku", F.col("l.stock_after").alias("current_stock"),
                             F.col("l.event_time").alias("last_updated")))
    changes.write.mode("overwrite").parquet(f"{out}/stock/{part}")
    if also:
        written = {name: spark.read.parquet(f"{out}/{name}/{part}") for name in ("stock", "sales")}
        also(batch_id, opening, written["stock"], written["sales"])
    if compact_every and batch_id % compact_every == compact_every - 1:
        merged = _latest_stock(spark, out, batch_id)
        merged.write.mode("overwrite").parquet(f"{out}/snapshot/{part}")
    commit(spark, out, batch_id)
    events.unpersist()


def ingest_stock_events(spark: SparkSession, source: str | None, products: DataFrame, out: str,
                        checkpoint: str, options: dict | None = None, compact_every: int = 20, fmt: str = "parquet",
                        also: Callable[[int, DataFrame, DataFrame, DataFrame], None] | None = None) -> DataFrame:
    """Run the ingest stream over all available input and return the stock table.

    ``fmt="kafka"`` reads a topic, which ``options`` names with its servers.
    """
    stream = read_events_once(spark, source, fmt, options)
    q = (stream.writeStream
               .foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, products, out, compact_every, also))
               .option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    q.awaitTermination()
    return stock_table(spark, products, out)


def stock_table(spark: SparkSession, products: DataFrame, out: str, last: int | None = None) -> DataFrame:
    """Stock per catalog product after a batch, by default the last committed one."""
    latest = _latest_stock(spark, out, last_committed(spark, out) if last is None else last)
    keys = ev.catalog_keys(products)
    if latest is None:
        return keys.select("user_id", "sku", F.col("opening_stock").alias("current_stock"),
                           F.col("updated_at").alias("last_updated"))
    return (keys.join(latest, ["user_id", "sku"], "left")
                .select("user_id", "sku",
                        F.coalesce("current_stock", "opening_stock").alias("current_stock"),
                        F.coalesce(latest["last_updated"], keys["updated_at"]).alias("last_updated")))


def committed_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Rows of one output (sales, movements, rejected) from committed batches only."""
    return spark.read.parquet(f"{out}/{name}").where(F.col("batch") <= last_committed(spark, out)).drop("batch")
