"""Accuracy metrics and their summaries against plain calculations over the same predictions."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import backtest as BT
from shelfwise.operators import demand as D
from shelfwise.plans import demand as jobs
from shelfwise.sources.tables import Tables

KEY = ["user_id", "product_id"]


def close(a, b):
    return (a is None or math.isnan(a)) and (b is None or math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def backtest(spark, small_root):
    """Splits and predictions of all series, computed once."""
    split = D.train_test_split(D.daily_demand(Tables(spark, small_root).sales_transactions)).checkpoint()
    return split, BT.backtest_predictions(split).checkpoint()


def test_predictions_follow_a_plain_pattern(spark):
    first = dt.date(2026, 1, 5)
    demand = [10 + 0.1 * i + (8 if i % 7 == 5 else 0) for i in range(120)]  # made up: slow growth and busy Saturdays
    days = spark.createDataFrame([(1, "A", first + dt.timedelta(i), y) for i, y in enumerate(demand)], "user_id long, product_id string, ds date, y double")
    got = BT.backtest_predictions(D.train_test_split(days)).orderBy("step").collect()
    assert [r.ds for r in got] == [first + dt.timedelta(i) for i in range(90, 120)] and [r.actual for r in got] == demand[90:]
    assert max(abs(r.predicted - r.actual) for r in got) < 2.5


def test_mape_and_mase(backtest):
    split, pairs = backtest
    naive = D.seasonal_naive_mae(split)
    mape = {(r.user_id, r.product_id): r for r in BT.forecast_mape(pairs).collect()}
    mase = {(r.user_id, r.product_id): r for r in BT.forecast_mase(pairs, naive).collect()}
    train = split.where("part = 'train'").toPandas().sort_values("step")
    scales = {k: g.y.mean() if len(g) <= 7 else np.abs(g.y.to_numpy()[7:] - g.y.to_numpy()[:-7]).mean() for k, g in train.groupby(KEY)}
    enough = set()
    for key, g in pairs.toPandas().groupby(KEY):
        error, sold = np.abs(g.actual - g.predicted), g.actual > 0
        if sold.sum() >= 5:
            enough.add(key)
            assert mape[key].nonzero_days == sold.sum() and close(mape[key].mape, 100 * (error[sold] / g.actual[sold]).mean())
        assert close(mase[key].mae, error.mean()) and close(mase[key].naive_mae, scales[key])
        assert close(mase[key].mase, error.mean() / scales[key] if scales[key] else None)
    assert set(mape) == enough and enough


def test_results_and_summary(spark, small_root, backtest):
    split, pairs = backtest
    products = Tables(spark, small_root).products
    fixed, policy = D.fixed_policy_stockouts(split, products), BT.forecast_policy_stockouts(pairs, split, products)
    mape, mase = BT.forecast_mape(pairs), BT.forecast_mase(pairs, D.seasonal_naive_mae(split))
    results = BT.backtest_results(mape, mase, fixed, policy, products).checkpoint()
    f, p, m, s = ({(r.user_id, r.product_id): r for r in df.collect()} for df in (fixed, policy, mape, mase))
    categories = {(r.user_id, r.sku): r.category for r in products.collect()}
    rows = results.collect()
    assert len(rows) == len(m)
    for r in rows:
        key = r.user_id, r.product_id
        assert r.category == (categories.get(key) or "Other") and abs(r.mape - m[key].mape) <= 0.005 + 1e-9
        assert r.mase is None and s[key].mase is None or abs(r.mase - s[key].mase) <= 0.0005 + 1e-9
        before, after = f[key].stockouts_fixed, p[key].stockouts_forecast
        assert (r.stockouts_fixed, r.stockouts_forecast) == (before, after)
        assert r.stockout_reduction is None if not before else abs(r.stockout_reduction - 100 * (before - after) / before) <= 0.05 + 1e-9

    frame = results.toPandas()
    summary = BT.backtest_summary(results).collect()
    assert len(summary) == frame.groupby(["user_id", "category"]).ngroups + frame.user_id.nunique()
    for r in summary:
        part = frame[(frame.user_id == r.user_id) & (r.is_overall | (frame.category == r.category))]
        assert r.products == len(part) and (r.category is None) == r.is_overall
        for got, column in ((r.mean_mape, "mape"), (r.mean_mase, "mase"), (r.mean_stockout_reduction, "stockout_reduction")):
            assert close(got, part[column].astype(float).mean())


def test_jobs_return_what_the_operators_do(spark, small_root, backtest):
    _, pairs = backtest
    got = jobs.backtest_summary_job(spark, small_root).where("is_overall").agg(F.sum("products")).first()[0]
    assert got == BT.forecast_mape(pairs).count()
