"""Jobs that store daily summaries and answer from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.expressions import AS_OF
from shelfwise.operators import summaries as S
from shelfwise.session import run_dir
from shelfwise.sources import sinks
from shelfwise.sources.tables import read_table


def feed_health_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Monthly health of the event feed per tenant; the daily summaries are stored in ``out``."""
    daily = sinks.stored(S.daily_feed_health(read_table(spark, root, "stock_events")), out or run_dir(spark, "daily_feed_health"))
    return S.feed_health(daily, F.trunc("day", "month").alias("month")).select(
        "user_id", "month", "messages", "redelivered", "rejected", "p50_ms", "p95_ms", "p99_ms")


def recent_sales_profile_job(spark: SparkSession, root: str, out: str | None = None, days: int = 90) -> DataFrame:
    """Sales profile of the last 90 days per tenant; the daily summaries of all days are stored in ``out``."""
    daily = sinks.stored(S.daily_sales(read_table(spark, root, "sales_transactions")), out or run_dir(spark, "daily_sales"))
    return S.sales_profile_between(daily, first=(AS_OF - dt.timedelta(days=days)).date())
