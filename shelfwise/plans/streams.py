"""Streaming jobs over the stored event feed, each run until no input is left.

A job goes on where it stopped if it gets the same ``out`` again. With ``topic``, the options
of a broker's topic, the live ones read that instead of the stored feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import run_dir
from shelfwise.sources.tables import read_table, table_path
from shelfwise.streaming import feed, ingest, keyed_ledger, kpis


def _dirs(spark: SparkSession, name: str, out: str | None) -> tuple[str, str]:
    base = out or run_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def raw_event_feed_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    sink, ckpt = _dirs(spark, "raw_event_feed", out)
    return feed.raw_event_feed(spark, table_path(root, "stock_events"), sink, ckpt).select(
        "seq", "received_at", "value")


def streaming_sales_feed_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    sink, ckpt = _dirs(spark, "streaming_sales_feed", out)
    return feed.streaming_sales_feed(spark, table_path(root, "stock_events"), sink, ckpt).select(
        "seq", "user_id", "product_id", "quantity", "timestamp")


def stock_level_stream_job(spark: SparkSession, root: str, out: str | None = None, topic: dict | None = None) -> DataFrame:
    sink, ckpt = _dirs(spark, "stock_level_stream", out)
    return feed.stock_level_stream(spark, table_path(root, "stock_events"),
                                   read_table(spark, root, "products"), sink, ckpt, options=topic, fmt="kafka" if topic else "parquet")


def ingest_stock_events_job(spark: SparkSession, root: str, out: str | None = None, topic: dict | None = None) -> DataFrame:
    sink, ckpt = _dirs(spark, "ingest_stock_events", out)
    return ingest.ingest_stock_events(spark, table_path(root, "stock_events"),
                                      read_table(spark, root, "products"), sink, ckpt, options=topic, fmt="kafka" if topic else "parquet")


def live_kpis_job(spark: SparkSession, root: str, out: str | None = None, topic: dict | None = None) -> DataFrame:
    """Every tenant's KPIs, kept current in a small stored table while the event feed arrives."""
    sink, ckpt = _dirs(spark, "live_kpis", out)
    tenants, products, sales = (read_table(spark, root, t) for t in ("tenants", "products", "sales_transactions"))
    return kpis.live_kpis(spark, table_path(root, "stock_events"), tenants, products, sales, sink, ckpt, options=topic,
                          fmt="kafka" if topic else "parquet")


def keyed_ledger_stream_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stock after every event of the keyed feed, applied in broker time as its partitions are read."""
    sink, ckpt = _dirs(spark, "keyed_ledger_stream", out)
    ledger = keyed_ledger.keyed_ledger_stream(spark, table_path(root, "keyed_stock_events"), read_table(spark, root, "products"), sink, ckpt)
    return ledger.select("partition_no", "partition_offset", "received_at", "user_id", "sku", "kind", "quantity", "stock_after", "floored")
