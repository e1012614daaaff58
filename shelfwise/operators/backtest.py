"""Forecast backtest: predictions on held-out days, accuracy metrics and policy replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.demand import SERIES, series_stats
from shelfwise.operators.forecast import additive_forecast


def backtest_predictions(split: DataFrame, align: str = "position") -> DataFrame:
    """Fit on each series' training rows and predict its test period.

    ``align='position'`` (the source's behaviour) predicts as many consecutive
    days as there are test rows and pairs the h-th predicted day with the
    h-th observed test day. ``align='date'`` predicts through the last test
    day and pairs by calendar date. Predictions are floored at 0, not rounded.
    """
    test = split.where(F.col("part") == "test")
    train_end = (split.where(F.col("part") == "train").groupBy(*SERIES)
                      .agg(F.max("ds").alias("train_end")))
    horizons = (test.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("rows"), F.max("ds").alias("test_end"))
                    .join(train_end, SERIES)
                    .withColumn("horizon", F.col("rows") if align == "position"
                                else F.datediff("test_end", "train_end"))
                    .select(*SERIES, "horizon"))
    train = split.where(F.col("part") == "train").join(horizons, SERIES)
    raw = additive_forecast(train, horizon_col="horizon")
    pred = raw.select(*SERIES, "forecast_date", F.greatest(F.lit(0.0), F.col("yhat")).alias("predicted"))
    if align == "position":
        step = F.row_number().over(Window.partitionBy(*SERIES).orderBy("forecast_date")).cast("int")
        pred = pred.withColumn("step", step).drop("forecast_date")
        joined = test.join(pred, SERIES + ["step"])
    elif align == "date":
        joined = test.join(pred.withColumnRenamed("forecast_date", "ds"), SERIES + ["ds"])
    else:
        raise ValueError(f"unknown alignment {align!r}")
    return joined.select(*SERIES, "step", "ds", F.col("y").alias("actual"), "predicted")


def forecast_mape(pairs: DataFrame, min_nonzero: int = 5) -> DataFrame:
    """100 x mean |a - p| / a over days with positive demand; short series dropped."""
    pos = F.col("actual") > 0
    return (pairs.groupBy(*SERIES)
                 .agg(F.count_if(pos).alias("nonzero_days"),
                      (F.avg(F.when(pos, F.abs(F.col("actual") - F.col("predicted")) / F.col("actual")))
                       * 100).alias("mape"))
                 .where(F.col("nonzero_days") >= min_nonzero))


def forecast_mase(pairs: DataFrame, naive: DataFrame) -> DataFrame:
    """MAE over all test days divided by the lag-7 naive MAE; null when that scale is 0."""
    mae = pairs.groupBy(*SERIES).agg(F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"))
    return (mae.join(naive, SERIES)
               .select(*SERIES, "mae", "naive_mae",
                       F.when(F.col("naive_mae") > 0, F.col("mae") / F.col("naive_mae")).alias("mase")))


def forecast_policy_stockouts(pairs: DataFrame, split: DataFrame, products: DataFrame,
                              lead: float = 7.0, safety: float = 1.1, cover: float = 14.0) -> DataFrame:
    """Replay the test days reordering ``cover`` days of the prediction when stock is low.

    Each day: s = max(0, s - actual); a stock-out at 0; then if
    s < predicted x lead x safety, add predicted x cover. Ordered fold over
    one series' test days as an ``aggregate`` over the sorted array.
    """
    st = series_stats(split, products).select(*SERIES, "start_stock")
    days = (pairs.groupBy(*SERIES)
                 .agg(F.array_sort(F.collect_list(F.struct("step", "actual", "predicted"))).alias("days")))

    def step(acc, row):
        s = F.greatest(F.lit(0.0), acc["s"] - row["actual"])
        cnt = acc["c"] + F.when(s == 0, 1).otherwise(0)
        s2 = F.when(s < row["predicted"] * lead * safety, s + row["predicted"] * cover).otherwise(s)
        return F.struct(s2.alias("s"), cnt.alias("c"))

    init = F.struct(F.col("start_stock").alias("s"), F.lit(0).alias("c"))
    return (days.join(st, SERIES)
                .withColumn("fold", F.aggregate("days", init, step))
                .select(*SERIES, "start_stock", F.col("fold.c").cast("int").alias("stockouts_forecast"),
                        F.col("fold.s").alias("end_stock")))


def backtest_results(mape: DataFrame, mase: DataFrame, fixed: DataFrame, policy: DataFrame,
                     products: DataFrame, zero_baseline: float | None = None) -> DataFrame:
    """Per-product table: category, rounded MAPE and MASE, stock-outs and reduction.

    Reduction is 100 x (fixed - forecast) / fixed, rounded to one place; it is
    null when the fixed policy had no stock-out unless ``zero_baseline`` is given.
    """
    cats = (products.groupBy("user_id", F.col("sku").alias("product_id"))
                    .agg(F.min("category").alias("category")))
    fixed_n = F.col("stockouts_fixed")
    reduction = F.when(fixed_n > 0, F.bround((fixed_n - F.col("stockouts_forecast")) / fixed_n * 100, 1))
    if zero_baseline is not None:
        reduction = F.coalesce(reduction, F.lit(float(zero_baseline)))
    return (mape.join(mase, SERIES, "left").join(fixed, SERIES).join(policy.drop("start_stock", "end_stock"), SERIES)
                .join(cats, SERIES, "left")
                .select(*SERIES, F.coalesce("category", F.lit("Other")).alias("category"),
                        F.bround("mape", 2).alias("mape"), F.bround("mase", 3).alias("mase"),
                        "stockouts_fixed", "stockouts_forecast", reduction.alias("stockout_reduction")))


def backtest_summary(results: DataFrame) -> DataFrame:
    """Unweighted means of the rounded metrics per tenant and category, and per tenant."""
    return (results.groupingSets([["user_id", "category"], ["user_id"]], "user_id", "category")
                   .agg(F.count(F.lit(1)).alias("products"), F.avg("mape").alias("mean_mape"),
                        F.avg("mase").alias("mean_mase"),
                        F.avg("stockout_reduction").alias("mean_stockout_reduction"),
                        F.grouping("category").alias("is_overall"))
                   .withColumn("is_overall", F.col("is_overall") == 1))


def accuracy_by_category(pairs: DataFrame, mape: DataFrame, mase: DataFrame, products: DataFrame) -> DataFrame:
    """Mean MAPE and MASE per tenant and category, each series weighted by the units it sold."""
    cats = products.groupBy("user_id", F.col("sku").alias("product_id")).agg(F.min("category").alias("category"))
    units = pairs.where(F.col("actual") > 0).groupBy(*SERIES).agg(F.sum("actual").alias("units"))
    weight = F.when(F.col("mase").isNotNull(), F.col("units"))
    return (mape.join(units, SERIES).join(mase.select(*SERIES, "mase"), SERIES, "left").join(cats, SERIES, "left")
                .groupBy("user_id", F.coalesce("category", F.lit("Other")).alias("category"))
                .agg(F.count(F.lit(1)).alias("products"), F.sum("units").cast("bigint").alias("units_sold"),
                     (F.sum(F.col("mape") * F.col("units")) / F.sum("units")).alias("weighted_mape"),
                     F.try_divide(F.sum(F.col("mase") * F.col("units")), F.sum(weight)).alias("weighted_mase")))
