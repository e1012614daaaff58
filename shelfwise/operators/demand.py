"""Demand series, history checks, train/test split and reorder-policy replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["user_id", "product_id"]


def demand_by_timestamp(sales: DataFrame) -> DataFrame:
    """Units per product and exact sale timestamp (the forecaster's raw grain)."""
    return (sales.groupBy("user_id", "product_id", F.col("timestamp").alias("ds"))
                 .agg(F.sum("quantity").cast("double").alias("y")))


def daily_demand(sales: DataFrame, fill_gaps: bool = False) -> DataFrame:
    """Units per product and UTC day.

    By default days without sales are absent, as the source's series are.
    ``fill_gaps=True`` adds those days with y = 0 between each series' first
    and last sale day (bounded by the number of calendar days per series),
    which keeps slow sellers' mean demand from being overstated.
    """
    daily = (sales.groupBy("user_id", "product_id", F.to_date("timestamp").alias("ds"))
                  .agg(F.sum("quantity").cast("double").alias("y")))
    if not fill_gaps:
        return daily
    spans = (daily.groupBy(*SERIES).agg(F.min("ds").alias("lo"), F.max("ds").alias("hi"))
                  .select(*SERIES, F.explode(F.sequence("lo", "hi")).alias("ds")))
    return (spans.join(daily, SERIES + ["ds"], "left")
                 .select(*SERIES, "ds", F.coalesce("y", F.lit(0.0)).alias("y")))


def series_eligibility(series: DataFrame, min_points: int = 10, min_days: int = 14) -> DataFrame:
    """Point count, whole days spanned and whether both reach their minimum."""
    span = F.floor((F.unix_micros(F.max("ds").cast("timestamp"))
                    - F.unix_micros(F.min("ds").cast("timestamp"))) / F.lit(86_400_000_000))
    return (series.groupBy(*SERIES)
                  .agg(F.count(F.lit(1)).alias("points"), span.cast("bigint").alias("span_days"))
                  .withColumn("eligible", (F.col("points") >= min_points) & (F.col("span_days") >= min_days)))


def train_test_split(daily: DataFrame, min_days: int = 60, train: float = 0.75) -> DataFrame:
    """First floor(train * n) observed days train, the rest test; short series dropped."""
    w = Window.partitionBy(*SERIES)
    rn = F.row_number().over(w.orderBy("ds"))
    n_train = F.floor(F.col("n") * F.lit(train))
    return (daily.withColumn("n", F.count(F.lit(1)).over(w))
                 .where(F.col("n") >= min_days)
                 .withColumn("rn", rn)
                 .withColumn("part", F.when(F.col("rn") <= n_train, "train").otherwise("test"))
                 .withColumn("step", F.when(F.col("part") == "train", F.col("rn"))
                                      .otherwise(F.col("rn") - n_train).cast("int"))
                 .select("user_id", "product_id", "ds", "y", "part", "step"))


def seasonal_naive_mae(split: DataFrame, season: int = 7) -> DataFrame:
    """Mean absolute change between training values ``season`` rows apart (mean y if too short)."""
    tr = split.where(F.col("part") == "train")
    w = Window.partitionBy(*SERIES).orderBy("step")
    diffs = tr.withColumn("d", F.abs(F.col("y") - F.lag("y", season).over(w)))
    return (diffs.groupBy(*SERIES)
                 .agg(F.count(F.lit(1)).cast("int").alias("train_rows"),
                      F.avg("d").alias("mae"), F.avg("y").alias("mean_y"))
                 .select(*SERIES, "train_rows",
                         F.when(F.col("train_rows") <= season, F.col("mean_y"))
                          .otherwise(F.col("mae")).alias("naive_mae")))


def series_stats(split: DataFrame, products: DataFrame) -> DataFrame:
    """Per series: mean train y, mean test y, opening stock and the ordered test rows."""
    stock = (products.groupBy("user_id", F.col("sku").alias("product_id"))
                     .agg(F.min("current_stock").alias("current_stock")))
    per = (split.groupBy(*SERIES)
                .agg(F.avg(F.when(F.col("part") == "train", F.col("y"))).alias("train_mean"),
                     F.avg(F.when(F.col("part") == "test", F.col("y"))).alias("test_mean"),
                     F.array_sort(F.collect_list(F.when(F.col("part") == "test",
                                                        F.struct("step", "y")))).alias("test")))
    return (per.join(stock, SERIES, "left")
               .withColumn("start_stock", F.coalesce(F.col("current_stock").cast("double"),
                                                     F.lit(30.0) * F.col("test_mean"))))


def fixed_policy_stockouts(split: DataFrame, products: DataFrame, lead: float = 7.0,
                           cover: float = 14.0) -> DataFrame:
    """Replay the test days under a fixed reorder rule and count stock-out days.

    Each day: s -= y; s = max(0, s); a stock-out when s == 0; then order
    ``cover`` days of mean training demand at once when s < ``lead`` days of it.
    The replay is an ordered fold over one series' test days (bounded by the
    number of calendar days), run as an ``aggregate`` over the sorted array.
    """
    st = series_stats(split, products)
    m = F.col("train_mean")

    def step(acc, row):
        s = F.greatest(F.lit(0.0), acc["s"] - row["y"])
        cnt = acc["c"] + F.when(s == 0, 1).otherwise(0)
        s2 = F.when(s < F.lit(lead) * m, s + F.lit(cover) * m).otherwise(s)
        return F.struct(s2.alias("s"), cnt.alias("c"))

    init = F.struct(F.col("start_stock").alias("s"), F.lit(0).alias("c"))
    out = st.withColumn("fold", F.aggregate("test", init, step))
    return out.select(*SERIES, "start_stock", m.alias("train_mean"),
                      F.col("fold.c").cast("int").alias("stockouts_fixed"),
                      F.col("fold.s").alias("end_stock"))


def reorder_suggestions(sales: DataFrame, products: DataFrame, as_of, window_days: int = 28,
                        lead: float = 7.0, cover: float = 14.0) -> DataFrame:
    """Products to reorder now under the fixed reorder rule.

    Mean daily demand is the units sold in the trailing ``window_days``
    (calendar days, so quiet days count as zero) divided by the window. A
    product whose stock is below ``lead`` days of that demand gets a
    suggested order of ``cover`` days of demand, less the stock on hand.
    """
    start = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {window_days} DAYS")
    demand = (sales.where((F.col("timestamp") >= start) & (F.col("timestamp") < F.lit(as_of).cast("timestamp_ntz")))
                   .groupBy("user_id", F.col("product_id").alias("sku"))
                   .agg((F.sum("quantity") / F.lit(float(window_days))).alias("daily_demand")))
    j = products.join(demand, ["user_id", "sku"], "inner")
    return (j.where((F.col("daily_demand") > 0) & (F.col("current_stock") < F.col("daily_demand") * lead))
             .select("user_id", "sku", "product_name", "current_stock", "daily_demand",
                     (F.col("current_stock") / F.col("daily_demand")).alias("days_of_cover"),
                     F.ceil(F.col("daily_demand") * cover - F.col("current_stock")).cast("bigint")
                      .alias("suggested_units")))
