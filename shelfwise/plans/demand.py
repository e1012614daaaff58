"""Demand series jobs and the deterministic parts of the forecast backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.expressions import AS_OF
from shelfwise.operators import backtest as BT
from shelfwise.operators import busy_hours as BH
from shelfwise.operators import demand as D
from shelfwise.session import run_dir
from shelfwise.sources import sinks
from shelfwise.sources.tables import Tables, read_table


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return D.daily_demand(read_table(spark, root, "sales_transactions"))


DEMAND_BY_TIMESTAMP_SQL = """
SELECT user_id, product_id, "timestamp" AS ds, SUM(quantity)::DOUBLE AS y
FROM sales_transactions GROUP BY 1, 2, 3
"""


def demand_by_timestamp_job(spark: SparkSession, root: str) -> DataFrame:
    return D.demand_by_timestamp(read_table(spark, root, "sales_transactions"))


DAILY_DEMAND_SQL = """
SELECT user_id, product_id, CAST("timestamp" AS DATE) AS ds, SUM(quantity)::DOUBLE AS y
FROM sales_transactions GROUP BY 1, 2, 3
"""


def daily_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return _daily(spark, root)


SERIES_ELIGIBILITY_SQL = """
SELECT user_id, product_id, COUNT(DISTINCT "timestamp")::BIGINT AS points,
       FLOOR((epoch_us(MAX("timestamp")) - epoch_us(MIN("timestamp"))) / 86400000000)::BIGINT AS span_days,
       COUNT(DISTINCT "timestamp") >= 10
         AND FLOOR((epoch_us(MAX("timestamp")) - epoch_us(MIN("timestamp"))) / 86400000000) >= 14 AS eligible
FROM sales_transactions GROUP BY 1, 2
"""


def series_eligibility_job(spark: SparkSession, root: str) -> DataFrame:
    return D.series_eligibility(D.demand_by_timestamp(read_table(spark, root, "sales_transactions")))


TRAIN_TEST_SPLIT_SQL = """
WITH d AS (""" + DAILY_DEMAND_SQL + """),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, product_id ORDER BY ds) AS rn,
             COUNT(*) OVER (PARTITION BY user_id, product_id) AS n FROM d)
SELECT user_id, product_id, ds, y,
       CASE WHEN rn <= FLOOR(0.75 * n) THEN 'train' ELSE 'test' END AS part,
       (CASE WHEN rn <= FLOOR(0.75 * n) THEN rn ELSE rn - FLOOR(0.75 * n) END)::INTEGER AS step
FROM r WHERE n >= 60
"""


def train_test_split_job(spark: SparkSession, root: str) -> DataFrame:
    return D.train_test_split(_daily(spark, root))


SEASONAL_NAIVE_MAE_SQL = """
WITH s AS (""" + TRAIN_TEST_SPLIT_SQL + """),
t AS (SELECT *, ABS(y - LAG(y, 7) OVER (PARTITION BY user_id, product_id ORDER BY step)) AS d
      FROM s WHERE part = 'train')
SELECT user_id, product_id, COUNT(*)::INTEGER AS train_rows,
       CASE WHEN COUNT(*) <= 7 THEN AVG(y) ELSE AVG(d) END AS naive_mae
FROM t GROUP BY 1, 2
"""


def seasonal_naive_mae_job(spark: SparkSession, root: str) -> DataFrame:
    return D.seasonal_naive_mae(D.train_test_split(_daily(spark, root)))


def fixed_policy_stockouts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.fixed_policy_stockouts(D.train_test_split(_daily(spark, root)), t.products)


# ---------------------------------------------------------------- forecast backtest

def _split(spark: SparkSession, root: str) -> DataFrame:
    return D.train_test_split(_daily(spark, root))


def backtest_predictions_job(spark: SparkSession, root: str) -> DataFrame:
    """Additive-model predictions on every kept series' test days, paired with actuals."""
    return BT.backtest_predictions(_split(spark, root))


def forecast_mape_job(spark: SparkSession, root: str) -> DataFrame:
    return BT.forecast_mape(BT.backtest_predictions(_split(spark, root)))


def forecast_mase_job(spark: SparkSession, root: str) -> DataFrame:
    split = _split(spark, root)
    return BT.forecast_mase(BT.backtest_predictions(split), D.seasonal_naive_mae(split))


def forecast_accuracy_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Backtest error per tenant and category, where what sells more counts more."""
    split = _split(spark, root)
    pairs = BT.backtest_predictions(split)
    return BT.accuracy_by_category(pairs, BT.forecast_mape(pairs), BT.forecast_mase(pairs, D.seasonal_naive_mae(split)), Tables(spark, root).products)


def forecast_policy_stockouts_job(spark: SparkSession, root: str) -> DataFrame:
    split = _split(spark, root)
    return BT.forecast_policy_stockouts(BT.backtest_predictions(split), split,
                                        read_table(spark, root, "products"))


def _results(spark: SparkSession, root: str) -> DataFrame:
    products = read_table(spark, root, "products")
    split = _split(spark, root)
    pairs = BT.backtest_predictions(split)
    return BT.backtest_results(BT.forecast_mape(pairs),
                               BT.forecast_mase(pairs, D.seasonal_naive_mae(split)),
                               D.fixed_policy_stockouts(split, products),
                               BT.forecast_policy_stockouts(pairs, split, products), products)


def backtest_results_job(spark: SparkSession, root: str) -> DataFrame:
    return _results(spark, root)


def backtest_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return BT.backtest_summary(_results(spark, root))


def forecast_backtest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole backtest: results per product written once, then summarised from the written table."""
    base = out or run_dir(spark, "forecast_backtest")
    sinks.write_table(_results(spark, root), f"{base}/results")
    results = spark.read.parquet(f"{base}/results")
    sinks.write_report_csv(BT.backtest_summary(results), f"{base}/summary", order=["category"])
    return results


REORDER_SUGGESTIONS_SQL = """
WITH d AS (
  SELECT user_id, product_id AS sku, SUM(quantity) / 28.0 AS daily_demand FROM sales_transactions
  WHERE "timestamp" >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 28 DAY
    AND "timestamp" < TIMESTAMP '2026-07-01 00:00:00'
  GROUP BY 1, 2)
SELECT p.user_id, p.sku, p.product_name, p.current_stock, d.daily_demand,
       p.current_stock / d.daily_demand AS days_of_cover,
       CEIL(d.daily_demand * 14 - p.current_stock)::BIGINT AS suggested_units
FROM products p JOIN d USING (user_id, sku)
WHERE d.daily_demand > 0 AND p.current_stock < d.daily_demand * 7
"""


def reorder_suggestions_job(spark: SparkSession, root: str) -> DataFrame:
    """Products whose stock covers less than a week of recent demand, with an order size."""
    t = Tables(spark, root)
    return D.reorder_suggestions(t.sales_transactions, t.products, AS_OF)


def busy_hours_forecast_job(spark: SparkSession, root: str, out: str | None = None, held_out: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Expected number of sales per tenant and hour over 30 held-out days, beside the true number.

    The forecast of the 30 days after all sales is written to ``out``.
    """
    t = Tables(spark, root)
    hourly = sinks.stored(BH.hourly_sales(t.sales_transactions, t.tenants), run_dir(spark, "hourly_sales"))
    sinks.write_table(BH.busy_hours(hourly, AS_OF.date()), out or run_dir(spark, "busy_hours_forecast"))
    return (BH.busy_hours(hourly, held_out).join(hourly, ["user_id", "hour"], "left")
              .select("user_id", "hour", "expected_sales", "low", "high", F.coalesce("n", F.lit(0)).cast("bigint").alias("actual_sales")))
