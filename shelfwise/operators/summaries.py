"""Daily summaries that answer any period without reading the rows again.

Counts and sums add up over days. Percentiles and distinct counts don't, so a day keeps a
sketch of each: of a few kilobytes at most, and mergeable. A KLL sketch gives a value that
was seen, with its rank off by well under 1% of the count; a HyperLogLog sketch gives a
distinct count that is usually within 1%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import events as ev

#: Values that a sketch of lags keeps per level; the rank error is about 2.3 / K.
LAG_K = 1000
#: Two to this power is the number of registers of a sketch of products.
PRODUCT_LOG2 = 14


def daily_feed_health(raw: DataFrame) -> DataFrame:
    """Per tenant and day of receipt: messages, redeliveries, rejects and a sketch of delivery lags.

    Messages without a readable tenant count for tenant 0.
    """
    events = ev.validate_events(ev.decode_events(raw))
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    once = (events.select("seq", F.coalesce("user_id", F.lit(0)).alias("user_id"), F.to_date("received_at").alias("day"),
                          F.col("reject_reason").isNotNull().alias("rejected"), (micros("received_at") - micros("event_time")).alias("lag"))
                  .groupBy("seq").agg(*[F.max(c).alias(c) for c in ("user_id", "day", "rejected", "lag")], (F.count(F.lit(1)) - 1).alias("again")))
    return once.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("again").alias("redelivered"), F.count_if("rejected").alias("rejected"),
        F.count("lag").alias("lags"), F.kll_sketch_agg_bigint("lag", LAG_K).alias("lag_sketch"))


def feed_health(daily: DataFrame, *period: Column) -> DataFrame:
    """Health of the feed per tenant and period from the daily summaries alone.

    ``period`` are expressions of ``day``; without any, each tenant gets one row.
    """
    merged = daily.groupBy("user_id", *period).agg(
        *[F.sum(c).alias(c) for c in ("messages", "redelivered", "rejected", "lags")],
        F.kll_merge_agg_bigint(F.when(F.col("lags") > 0, F.col("lag_sketch"))).alias("lag_sketch"))
    at = lambda p: F.when(F.col("lags") > 0, F.kll_sketch_get_quantile_bigint("lag_sketch", F.lit(p)) / 1000.0)
    return (merged.withColumns({f"p{round(100 * p)}_ms": at(p) for p in (0.5, 0.95, 0.99)}).drop("lags", "lag_sketch"))


def daily_sales(sales: DataFrame) -> DataFrame:
    """Per tenant and day: the parts of a sales profile, with a sketch of the products sold."""
    products = (sales.groupBy("user_id", F.to_date("timestamp").alias("day"), "product_id")
                     .agg(F.count(F.lit(1)).alias("n"), *[f("quantity").alias(name) for name, f in (("low", F.min), ("high", F.max), ("units", F.sum))]))
    return products.groupBy("user_id", "day").agg(
        F.sum("n").alias("row_count"), F.min("low").alias("min_quantity"), F.max("high").alias("max_quantity"), F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("products"), F.hll_sketch_agg("product_id", PRODUCT_LOG2).alias("product_sketch"))


def sales_profile_between(daily: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The sales profile of any period, by default all days, from the daily summaries alone.

    All columns are exact but for ``distinct_products``.
    """
    days = daily.where((F.col("day") >= F.lit(first)) if first else F.lit(True)).where((F.col("day") <= F.lit(last)) if last else F.lit(True))
    return (days.groupBy("user_id").agg(
        F.min("min_quantity").alias("min_quantity"), F.max("max_quantity").alias("max_quantity"),
        (F.sum("units") / F.sum("row_count")).cast("double").alias("mean_quantity"), F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("product_sketch")).alias("distinct_products"), F.sum("products").alias("product_days"),
        F.min("day").alias("first_date"), F.max("day").alias("last_date")))
