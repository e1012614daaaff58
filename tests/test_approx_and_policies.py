"""Approximate queries stay within their error bounds; policy replays equal plain loops."""

import bisect

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import backtest as BT
from shelfwise.operators import demand as D
from shelfwise.operators import events as ev
from shelfwise.operators import reports
from shelfwise.sources.tables import Tables
from tests.conftest import data_root


def test_daily_reach_error_bounds(spark):
    root = data_root("sf0.01")
    sales = pd.read_parquet(f"{root}/sales_transactions.parquet")
    sales["ds"] = sales["timestamp"].dt.date
    exact = sales.groupby(["user_id", "ds"]).product_id.nunique().to_dict()
    got = reports.approx_daily_product_reach(Tables(spark, root).sales_transactions).collect()
    assert len(got) == len(exact)
    errs = [abs(r.products_sold - exact[(r.user_id, r.ds)]) for r in got]
    xs = [exact[(r.user_id, r.ds)] for r in got]
    assert all(e <= max(0.15 * x, 2) for e, x in zip(errs, xs))
    assert sum(e <= max(0.05 * x, 1) for e, x in zip(errs, xs)) >= 0.95 * len(got)


def test_lag_quantile_rank_bounds(spark):
    root = data_root("sf0.01")
    events = ev.prepared_events(Tables(spark, root).stock_events)
    lags = ev.lag_ms(events).where("user_id is not null").toPandas()
    got = ev.lag_quantiles(events).collect()
    for r in got:
        vals = np.sort(lags[lags.user_id == r.user_id].lag_ms.to_numpy())
        n = len(vals)
        assert r.n == n
        for p, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v) - 1
            assert hi >= lo, "value must be one of the tenant's lags"
            target = p * (n - 1)
            assert min(abs(k - target) for k in range(lo, hi + 1)) <= 0.01 * n + 1e-9


def _replay(start, demand, order_at, order_qty):
    s, count = start, 0
    for i, y in enumerate(demand):
        s = max(0.0, s - y)
        if s == 0:
            count += 1
        if s < order_at[i]:
            s += order_qty[i]
    return count, s


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_policy_folds_equal_loops(spark, scale):
    root = data_root(scale)
    t = Tables(spark, root)
    split = D.train_test_split(D.daily_demand(t.sales_transactions)).toPandas()
    fixed = {(r.user_id, r.product_id): r for r in D.fixed_policy_stockouts(
        D.train_test_split(D.daily_demand(t.sales_transactions)), t.products).collect()}
    stock = pd.read_parquet(f"{root}/products.parquet").groupby(["user_id", "sku"]).current_stock.min().to_dict()
    for key, g in split.groupby(["user_id", "product_id"]):
        train = g[g.part == "train"].sort_values("step").y.to_numpy()
        test = g[g.part == "test"].sort_values("step").y.to_numpy()
        m = train.mean()
        start = float(stock[key]) if key in stock else 30 * test.mean()
        count, end = _replay(start, test, [7 * m] * len(test), [14 * m] * len(test))
        assert fixed[key].stockouts_fixed == count
        assert abs(fixed[key].end_stock - end) < 1e-6

    sp = D.train_test_split(D.daily_demand(t.sales_transactions))
    pairs = BT.backtest_predictions(sp).toPandas()
    policy = {(r.user_id, r.product_id): r.stockouts_forecast
              for r in BT.forecast_policy_stockouts(spark.createDataFrame(pairs), sp, t.products).collect()}
    for key, g in pairs.groupby(["user_id", "product_id"]):
        g = g.sort_values("step")
        test_mean = split[(split.user_id == key[0]) & (split.product_id == key[1]) & (split.part == "test")].y.mean()
        start = float(stock[key]) if key in stock else 30 * test_mean
        pred = g.predicted.to_numpy()
        count, _ = _replay(start, g.actual.to_numpy(), pred * 7 * 1.1, pred * 14)
        assert policy[key] == count


def test_fill_gaps_adds_zero_days(spark, small_root):
    t = Tables(spark, small_root)
    plain = D.daily_demand(t.sales_transactions)
    filled = D.daily_demand(t.sales_transactions, fill_gaps=True)
    spans = plain.groupBy("user_id", "product_id").agg(
        F.datediff(F.max("ds"), F.min("ds")).alias("d")).agg(F.sum(F.col("d") + 1)).first()[0]
    assert filled.count() == spans
    assert filled.where("y = 0").count() == spans - plain.count() + plain.where("y = 0").count()
    assert filled.where("y != 0").count() == plain.where("y != 0").count()


def test_backtest_alignments(spark, small_root):
    split = D.train_test_split(D.daily_demand(Tables(spark, data_root("sf0.01")).sales_transactions))
    by_pos = BT.backtest_predictions(split).toPandas()
    by_date = BT.backtest_predictions(split, align="date").toPandas()
    n_test = split.where("part = 'test'").count()
    assert len(by_pos) == n_test and len(by_date) == n_test
    assert (by_pos.predicted >= 0).all() and (by_date.predicted >= 0).all()
