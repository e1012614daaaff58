"""Hourly forecasts against held-out sales and plain averages."""

import math

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators.busy_hours import count_quantile
from shelfwise.plans.demand import busy_hours_forecast_job
from shelfwise.sources.tables import Tables
from tests.conftest import data_root


def test_count_quantiles(spark):
    means = [0.0, 0.01, 0.3, 1.0, 2.5, 17.0, 90.0]
    got = spark.createDataFrame([(m,) for m in means], "m double").select(count_quantile(F.col("m"), 0.1), count_quantile(F.col("m"), 0.9)).collect()
    for m, row in zip(means, got, strict=True):
        chances = np.cumsum([math.exp(-m + k * math.log(m) - math.lgamma(k + 1)) if m else float(k == 0) for k in range(200)])
        assert list(row) == [float(np.argmax(chances >= p)) for p in (0.1, 0.9)]


def test_better_than_averages(spark, tmp_path):
    root = data_root("sf0.01")
    got = busy_hours_forecast_job(spark, root, str(tmp_path / "next")).toPandas()
    t = Tables(spark, root)
    known = t.sales_transactions.where("timestamp < '2026-06-01'").join(t.tenants.where("is_active").select(F.col("id").alias("user_id")), "user_id", "left_semi")
    hourly = known.groupBy("user_id", F.date_trunc("hour", "timestamp").alias("hour")).count().toPandas()
    assert len(got) == 720 * hourly["user_id"].nunique() and not got.duplicated(["user_id", "hour"]).any()
    assert (got["low"] >= 0).all() and (got["low"] <= got["high"]).all() and (got["expected_sales"] >= 0).all()
    june = t.sales_transactions.where("timestamp >= '2026-06-01' and timestamp < '2026-07-01'").join(t.tenants.where("is_active").select(F.col("id").alias("user_id")), "user_id", "left_semi")
    assert got["actual_sales"].sum() == june.join(known.select("user_id").distinct(), "user_id", "left_semi").count() >= 1000

    plain = {}
    for tenant, rows in hourly.groupby("user_id"):
        hours = int((np.datetime64("2026-06-01") - rows["hour"].min().to_datetime64()) / np.timedelta64(1, "h"))
        counts = np.zeros(hours)
        counts[:len(rows)] = rows["count"]
        plain[tenant] = counts.mean(), np.percentile(counts, 10), np.percentile(counts, 90)
    mean, low, high = (got["user_id"].map({k: v[i] for k, v in plain.items()}) for i in range(3))

    def squared(guess):
        sums = got.assign(guess=guess).groupby("hour")[["guess", "actual_sales"]].sum()
        return ((sums["guess"] - sums["actual_sales"]) ** 2).sum()

    def band(low, high):
        actual = got["actual_sales"]
        return (high - low + 10 * np.maximum(0, np.maximum(low - actual, actual - high))).sum()

    assert squared(got["expected_sales"]) <= 0.7 * squared(mean)
    assert band(got["low"], got["high"]) <= 0.95 * band(low, high)
    later = spark.read.parquet(str(tmp_path / "next")).agg(F.min("hour"), F.max("hour")).first()
    assert [str(x) for x in later] == ["2026-07-01 00:00:00", "2026-07-30 23:00:00"]
