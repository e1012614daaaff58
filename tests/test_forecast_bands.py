"""Forecast bands and the time of day, on made-up series of demand."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import forecast as FC
from shelfwise.plans import forecast as PF
from shelfwise.sources.tables import SCHEMAS


def test_band_holds_near_and_far_days_of_changing_trends():
    draw, inside, width = np.random.default_rng(4), [], []
    days = np.arange(180)
    for _ in range(250):
        slope = 0.1 + np.cumsum(np.where(draw.random(180) < 1 / 15, draw.laplace(0, 0.1, 180), 0))
        units = 50 + np.cumsum(slope) + 6 * (days % 7 >= 5) + draw.normal(0, 2, 180)
        dates = (np.datetime64("2026-01-01") + days[:150]).astype("datetime64[us]")
        _, _, low, high = FC.additive_fit_predict(dates, units[:150], 30)
        inside.append((units[150:] >= low) & (units[150:] <= high))
        width.append(high - low)
    near, far = np.mean(inside, axis=0)[[0, 29]]
    assert 0.72 <= near <= 0.88 and 0.7 <= far <= 0.9
    assert np.mean(width, axis=0)[29] > 1.5 * np.mean(width, axis=0)[0]


def test_hourly_sums_fit_like_single_observations():
    draw = np.random.default_rng(5)
    hours = np.repeat(np.arange(60 * 24), 3)
    units = 5 + 3 * np.sin(hours * np.pi / 12) + draw.normal(0, 1, len(hours))
    times = np.datetime64("2026-01-01T00", "us") + hours * np.timedelta64(3_600_000_000, "us")
    each = FC.additive_fit_predict(times, units, 5)
    mean = units.reshape(-1, 3).mean(axis=1)
    spread = ((units.reshape(-1, 3) - mean[:, None]) ** 2).sum(axis=1)
    summed = FC.additive_fit_predict(times[::3], mean, 5, weight=np.full(len(mean), 3.0), spread=spread)
    assert np.allclose(each[1], summed[1], atol=0.1) and np.allclose(each[3] - each[2], summed[3] - summed[2], rtol=0.1)


def test_the_job_knows_the_time_of_day(spark, tmp_path):
    # Two made-up products sell 2 units each morning and 9 each evening; the last sale of one is a morning one.
    start, sales = dt.datetime(2026, 3, 1), []
    for product, last in (("MORNING", 8), ("EVENING", 19)):
        for day in range(50):
            sales += [(product, start + dt.timedelta(days=day, hours=h), u) for h, u in ((8, 2), (19, 9)) if day < 49 or h <= last]
    rows = [(i, 1, p, u, t) for i, (p, t, u) in enumerate(sales)]
    spark.createDataFrame(rows, SCHEMAS["sales_transactions"]).write.parquet(f"{tmp_path}/sales_transactions.parquet")
    spark.createDataFrame([(1, "one", None, True, start)], SCHEMAS["tenants"]).write.parquet(f"{tmp_path}/tenants.parquet")
    means = {r.product_id: r.units for r in PF.forecast_demand_job(spark, str(tmp_path)).groupBy("product_id").agg(F.avg("yhat").alias("units")).collect()}
    assert abs(means["MORNING"] - 2) < 1 and abs(means["EVENING"] - 9) < 1
    days = PF.finalize_forecast_job(spark, str(tmp_path)).where("product_id = 'EVENING'").collect()
    assert len(days) == 30 and all(r.predicted_units == 11 for r in days)
