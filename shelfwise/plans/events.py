"""Batch jobs over the raw event feed: decoding, validation, quarantine, ledger and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import events as ev
from shelfwise.session import run_dir
from shelfwise.sources import sinks
from shelfwise.sources.tables import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return ev.prepared_events(read_table(spark, root, "stock_events"))


def decode_stock_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct message decoded into the five typed event fields."""
    d = ev.decode_events(ev.distinct_events(read_table(spark, root, "stock_events")))
    return d.select("seq", "parse_ok", "user_id", "product_id", "quantity", "transaction_type",
                    "event_time")


def validate_stock_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Validity, first reject reason and kind of every distinct event."""
    return _events(spark, root).select("seq", "is_valid", "reject_reason", "kind")


def rejected_events_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine table of messages that cannot be applied, written as Parquet."""
    return sinks.stored(ev.rejected_events(_events(spark, root)), out or run_dir(spark, "rejected_events"))


def sales_from_events_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.sales_from_events(_events(spark, root))


def stock_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    led = ev.stock_ledger(_events(spark, root), read_table(spark, root, "products"))
    return led.select("seq", "user_id", "sku", "kind", "quantity", "stock_after", "floored")


def stock_ledger_by_received_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Stock after every event of a feed keyed by tenant and product, in order of broker time.

    A product's messages may lie in several partitions, whose offsets do not compare.
    """
    order = ["received_at", "partition_no", "partition_offset"]
    raw = read_table(spark, root, "keyed_stock_events").dropDuplicates(order[1:])
    led = ev.stock_ledger(ev.validate_events(ev.decode_events(raw)), read_table(spark, root, "products"), chunk=7 * 86400, order=order,
                          clock=F.unix_seconds(F.col("received_at").cast("timestamp")))
    return led.select(*order[1:], "received_at", "user_id", "sku", "kind", "quantity", "stock_after", "floored")


def event_movements_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.event_movements(_events(spark, root), read_table(spark, root, "products"))


def ingest_lag_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.ingest_lag_stats(_events(spark, root))


def approx_ingest_lag_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.lag_quantiles(_events(spark, root))
