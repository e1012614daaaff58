"""Forecast of the number of sales per tenant and hour.

A tenant's sales of an hour follow from its sales per day, which recent days decide, and
from the shares of the hour of the day and of the weekday. Tenants with few sales borrow
these shares from all tenants together. Only sums per tenant and hour are ever looked at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A day counts half as much as one so many days later.
HALF_LIFE_DAYS = 28
#: A tenant's own shares weigh as much as those of all tenants once it has so many sales.
BORROWED_SALES = 200
#: Days over which the spread of the counts is measured.
SPREAD_DAYS = 28
#: Above this mean the band of a count is that of the normal distribution.
LARGE_MEAN, Z80 = 100.0, 1.2816


def _shares(hourly: DataFrame, slot: Column, name: str, slots: list[int]) -> DataFrame:
    """The share of each slot in a tenant's sales: ``user_id, name, share_<name>``."""
    every = F.explode(F.array(*map(F.lit, slots))).alias(name)
    sums = hourly.groupBy("user_id", slot.alias(name)).agg(F.sum("n").alias("n"))
    everywhere = sums.groupBy(name).agg(F.sum("n").alias("n_all"))
    total = sums.agg(F.sum("n").alias("total"))
    base = (total.select("total", every).join(everywhere, name, "left")  # a row per slot
                 .select(name, ((F.coalesce("n_all", F.lit(0)) + 1) / (F.col("total") + len(slots))).alias("base")))
    own = sums.groupBy("user_id").agg(F.sum("n").alias("own"))
    share = (F.coalesce("n", F.lit(0)) + BORROWED_SALES * F.col("base")) / (F.col("own") + BORROWED_SALES)
    return (own.select("user_id", "own", every).join(F.broadcast(base), name).join(sums, ["user_id", name], "left")
               .select("user_id", name, share.alias(f"share_{name}")))


def count_quantile(mean: Column, p: float) -> Column:
    """The least count that a Poisson variable of this mean stays within with probability ``p``."""
    def step(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"), F.when(state["total"] < p, k.cast("double")).otherwise(state["count"]).alias("count"))

    start = F.struct(F.exp(-mean).alias("term"), F.exp(-mean).alias("total"), F.lit(0.0).alias("count"))
    exact = F.aggregate(F.sequence(F.lit(1), F.ceil(mean + 5 * F.sqrt(mean) + 5).cast("int")), start, step)["count"]
    return F.when(mean > LARGE_MEAN, mean + (Z80 if p > 0.5 else -Z80) * F.sqrt(mean)).otherwise(exact)


def hourly_sales(sales: DataFrame, tenants: DataFrame) -> DataFrame:
    """The number of sales of active tenants per hour, without hours that have none: ``user_id, hour, n``."""
    active = tenants.where(F.col("is_active")).select(F.col("id").alias("user_id"))
    return (sales.join(active, "user_id", "left_semi")
                 .groupBy("user_id", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour")).agg(F.count(F.lit(1)).alias("n")))


def busy_hours(hourly: DataFrame, first: dt.date, days: int = 30) -> DataFrame:
    """Expected sales of every hour from ``first`` on, with an 80% band, learned from the hours before.

    ``hourly`` is what :func:`hourly_sales` returns; it is read several times. One row per
    tenant with earlier sales and hour: ``user_id, hour, expected_sales, low, high``. Hours without sales count as zero from a tenant's first
    sale on. The band is wider where a tenant's counts spread more than by chance.
    """
    start = F.lit(dt.datetime.combine(first, dt.time())).cast("timestamp_ntz")
    hourly = hourly.where(F.col("hour") < start)
    age = F.date_diff(F.lit(first), F.to_date("hour"))
    fading = F.pow(F.lit(0.5), age / F.lit(HALF_LIFE_DAYS))
    # The weights of all days since the first sale are a geometric series.
    ratio = 0.5 ** (1 / HALF_LIFE_DAYS)
    weight = ratio * (1 - F.pow(F.lit(ratio), F.col("age"))) / (1 - ratio)
    level = (hourly.groupBy("user_id").agg(F.sum(F.col("n") * fading).alias("faded"), F.max(age).alias("age"))
                   .select("user_id", (F.col("faded") / weight).alias("per_day"), F.least("age", F.lit(SPREAD_DAYS)).alias("recent_days")))
    by_hour = _shares(hourly, F.hour("hour"), "of_day", list(range(24)))
    by_weekday = _shares(hourly, F.dayofweek("hour"), "of_week", list(range(1, 8)))

    def expected(hours: DataFrame) -> DataFrame:
        return (hours.withColumn("of_day", F.hour("hour")).withColumn("of_week", F.dayofweek("hour")).join(level, "user_id")
                     .join(by_hour, ["user_id", "of_day"]).join(by_weekday, ["user_id", "of_week"])
                     .withColumn("expected_sales", F.col("per_day") * F.col("share_of_day") * 7 * F.col("share_of_week")))

    # The squared errors over their means, summed over all recent hours; those without sales only add their mean.
    n, mean = F.col("n"), F.col("expected_sales")
    chi = F.sum(n * n / mean - 2 * n) + F.first("per_day") * F.first("recent_days")
    spread = (expected(hourly.where(age <= SPREAD_DAYS)).groupBy("user_id").agg(F.greatest(F.lit(1.0), chi / (24 * F.first("recent_days"))).alias("spread")))
    hours = F.sequence(start, start + F.expr(f"INTERVAL {24 * days - 1} HOURS"), F.expr("INTERVAL 1 HOUR"))
    future = expected(level.select("user_id", F.explode(hours).alias("hour"))).join(spread, "user_id", "left").withColumn("spread", F.coalesce("spread", F.lit(1.0)))
    scaled = mean / F.col("spread")
    return future.select("user_id", "hour", "expected_sales", (count_quantile(scaled, 0.1) * F.col("spread")).alias("low"),
                         (count_quantile(scaled, 0.9) * F.col("spread")).alias("high"))
