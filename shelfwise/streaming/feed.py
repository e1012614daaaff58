"""Event feed streams: the raw feed, the sales feed and live stock state.

All streams run without a watermark: events up to 30 days late are normal
input and must never be dropped. Redelivered messages repeat their ``seq``
and are dropped by comparison with what was seen before (kept as ranges of
``seq`` where possible), which is checkpointed, so a restart neither repeats nor
misses an event.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.streaming.state import GroupStateTimeout

from shelfwise.operators import events as ev
from shelfwise.session import is_file
from shelfwise.sources.tables import SCHEMAS, ensure_utc

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def broker_seq(partition: Column, offset: Column) -> Column:
    """One number per message of a topic with up to 65,536 partitions, rising within each partition."""
    return F.shiftleft(offset.cast("long"), 16) + partition


def read_event_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                      options: dict | None = None) -> DataFrame:
    """Unbounded read of raw events from the earliest position as ``(seq, received_at, value)``.

    ``fmt='kafka'`` reads a topic (``seq`` combines offset and partition, as offsets repeat
    across partitions, and ``received_at`` is the broker timestamp); any file format
    reads a file or a folder of files with the stored schema.
    """
    ensure_utc(spark)
    if fmt == "kafka":
        raw = (spark.readStream.format("kafka").option("startingOffsets", "earliest")
                    .options(**(options or {})).load())
        return raw.select(broker_seq(F.col("partition"), F.col("offset")).alias("seq"),
                          F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
                          F.col("value").cast("string").alias("value"))
    return watch(spark, spark.readStream.schema(SCHEMAS["stock_events"]).format(fmt).options(**(options or {})), path)


def watch(spark: SparkSession, reader: DataStreamReader, path: str) -> DataFrame:
    """Stream a folder of files, or a single file."""
    if "*" not in path and is_file(spark, path):
        # A single stored file: watch its folder, limited to that file name.
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", folder).option("pathGlobFilter", name)
        path = folder
    return reader.load(path)


def _first_deliveries(key, batches, state):
    """Pass on messages whose position lies in no seen range, and add them to the ranges."""
    seen = np.array(state.get[0] if state.exists else [], dtype=np.int64).reshape(-1, 2)
    for pdf in batches:
        pdf = pdf.drop_duplicates("position")
        at = pdf["position"].to_numpy(dtype=np.int64)
        ends = np.append(seen[:, 1], np.iinfo(np.int64).min)  # the last one serves positions before all ranges
        new = at > ends[np.searchsorted(seen[:, 0], at, side="right") - 1]
        ranges = np.concatenate([seen, np.column_stack([at[new], at[new]])])
        ranges = ranges[np.argsort(ranges[:, 0])]
        gap = ranges[1:, 0] > ranges[:-1, 1] + 1
        seen = np.column_stack([ranges[np.append(True, gap), 0], ranges[np.append(gap, True), 1]]) if len(ranges) else seen
        state.update((seen.ravel().tolist(),))
        yield pdf.loc[new].drop(columns=["partition", "block", "position"])


def distinct_feed(stream: DataFrame, broker: bool = False) -> DataFrame:
    """Each seq once across the whole stream.

    The state holds ranges of consecutive positions seen, per block of 65,536 positions, so it
    grows with the gaps in the feed and not with its messages. ``broker=True`` is for
    a topic read by ``read_event_stream``, whose positions run on within each partition.
    """
    seq = F.col("seq")
    position, partition = (F.shiftright(seq, 16), seq.bitwiseAND(0xFFFF)) if broker else (seq, F.lit(0).cast("long"))
    return (stream.withColumn("position", position).withColumn("partition", partition)
                  .withColumn("block", F.shiftright("position", 16))
                  .groupBy("partition", "block")
                  .applyInPandasWithState(_first_deliveries, stream.schema, "seen array<bigint>", "append",
                                          GroupStateTimeout.NoTimeout))


def read_events_once(spark: SparkSession, source: str | None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The messages of a folder or, with ``fmt="kafka"``, of a topic, each once."""
    return distinct_feed(read_event_stream(spark, source, fmt, options), broker=fmt == "kafka")


def run_to_parquet(df: DataFrame, out: str, checkpoint: str, name: str) -> None:
    """Process all available input into an exactly-once Parquet sink, then stop."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    q = w.trigger(availableNow=True).start(out)
    q.awaitTermination()


def raw_event_feed(spark: SparkSession, source: str | None, out: str, checkpoint: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Stream the raw feed once per seq into ``out``; return the sink as a table."""
    run_to_parquet(read_events_once(spark, source, fmt, options), out, checkpoint, None)
    return spark.read.parquet(out)


def streaming_sales_feed(spark: SparkSession, source: str | None, out: str, checkpoint: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Append a sales row per valid SALE event, each written once across restarts."""
    events = ev.validate_events(ev.decode_events(read_events_once(spark, source, fmt, options)))
    run_to_parquet(ev.sales_from_events(events), out, checkpoint, None)
    return spark.read.parquet(out)


STATE_SCHEMA = T.StructType([
    T.StructField("stock", T.LongType()), T.StructField("applied", T.LongType()),
    T.StructField("last_seq", T.LongType()), T.StructField("last_time", T.TimestampNTZType()),
])
LEVEL_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("sku", T.StringType()),
    T.StructField("stock_level", T.LongType()), T.StructField("events_applied", T.LongType()),
    T.StructField("last_seq", T.LongType()), T.StructField("last_updated", T.TimestampNTZType()),
])


def _apply_events(key, batches, state):
    """Fold one product's new events (in seq order) into its stock state.

    Uses the closed form of the floored running stock, vectorized in NumPy.
    """
    first, *more = batches
    pdf = pd.concat([first, *more]) if more else first
    seq = pdf["seq"].to_numpy()
    order = seq.argsort()
    if state.exists:
        stock, applied, last_seq, last_time = state.get
    else:
        stock, applied, last_seq, last_time = int(pdf["opening_stock"].iloc[0]), 0, None, None
    sale = pdf["kind"].to_numpy()[order] == "sale"
    q = pdf["quantity"].to_numpy(dtype=np.int64)[order]
    p = stock + np.cumsum(np.where(sale, -q, q))
    c = np.minimum.accumulate(np.where(sale, np.minimum(p, 0), 0))
    stock = int(p[-1] - min(0, int(c[-1])))
    applied += len(pdf)
    last_seq = max(int(seq[order[-1]]), last_seq or 0)
    last_time = pdf["event_time"].iloc[order[-1]]
    state.update((stock, applied, last_seq, last_time))
    yield pd.DataFrame({"user_id": [key[0]], "sku": [key[1]], "stock_level": [stock],
                        "events_applied": [applied], "last_seq": [last_seq], "last_updated": [last_time]})


def stock_level_stream(spark: SparkSession, source: str | None, products: DataFrame, out: str,
                       checkpoint: str, options: dict | None = None, fmt: str = "parquet") -> DataFrame:
    """Live stock per product as streaming state, seeded from the catalog.

    Two streams follow each other, as Spark takes one stateful pandas step per stream. The
    first writes the valid sale and restock events of catalog products, each once. The
    second reads what the first has finished and folds it into one state row per product;
    every batch appends the changed products' new state. So what is kept grows with the
    products and the gaps in the feed, not with the messages. The final table takes each
    product's latest state, or its catalog stock when no event applied.
    """
    # Messages are told apart last, as filters on what they hold would otherwise decode them again and again.
    decoded = ev.validate_events(ev.decode_events(read_event_stream(spark, source, fmt, options)))
    # Numbers that rejected ones lack are filled, as pandas would turn the others into fractions.
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("user_id", "quantity")]
    events = distinct_feed(decoded.select("seq", "kind", "product_id", "event_time", *numbers), broker=fmt == "kafka")
    applied = (ev.applied_events(events, products)
                 .select("user_id", F.col("product_id").alias("sku"), "seq", "kind", "quantity",
                         "event_time", "opening_stock"))
    run_to_parquet(applied, f"{out}/events", f"{checkpoint}/events", None)
    levels = (spark.readStream.schema(applied.schema).parquet(f"{out}/events").groupBy("user_id", "sku")
                     .applyInPandasWithState(_apply_events, LEVEL_SCHEMA, STATE_SCHEMA, "append",
                                             GroupStateTimeout.NoTimeout))
    run_to_parquet(levels, f"{out}/levels", f"{checkpoint}/levels", None)
    latest = (spark.read.parquet(f"{out}/levels").groupBy("user_id", "sku")
                   .agg(F.max_by(F.struct("stock_level", "events_applied", "last_updated"), "events_applied").alias("s")))
    keys = ev.catalog_keys(products)
    return (keys.join(latest, ["user_id", "sku"], "left")
                .select("user_id", "sku",
                        F.coalesce(F.col("s.stock_level").cast("int"), F.col("opening_stock")).alias("stock_level"),
                        F.coalesce(F.col("s.events_applied"), F.lit(0)).cast("bigint").alias("events_applied"),
                        F.col("s.last_updated").alias("last_updated")))
