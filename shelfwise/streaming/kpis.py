"""Dashboard figures kept current by the event stream.

A screen that asks every few seconds reads one small stored table. Each batch of the
ingest stream adds to it what the batch changed: the stock of the products it touched and
the recent sales it brought. The figures of a batch lie beside its other results and count
once the batch is committed, so a batch that is repeated after a failure replaces its own
figures. Where those of the batch before are missing, or were made for another time, they
are computed anew from the stored tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.expressions import AS_OF, as_of_lit
from shelfwise.operators.reports import kpi_summary
from shelfwise.session import folder_names
from shelfwise.streaming import ingest

LOW = 50


def kpis_anew(spark: SparkSession, tenants: DataFrame, products: DataFrame, sales: DataFrame, out: str, batch: int, as_of: dt.datetime) -> DataFrame:
    """The figures after a batch, from the whole stored tables."""
    if batch >= 0:
        streamed = spark.read.parquet(f"{out}/sales").where(F.col("batch") <= batch)
        sales = sales.select("user_id", "timestamp").unionByName(streamed.select("user_id", "timestamp"))
    return kpi_summary(tenants, ingest.stock_table(spark, products, out, batch), sales, as_of, LOW)


def changed_kpis(before: DataFrame, opening: DataFrame, changes: DataFrame, sales: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The figures ``before`` a batch brought up to date with the stock and sales that it changed."""
    was = opening.select("user_id", "sku", F.col("current_stock").alias("was"))
    low = lambda stock: (F.col(stock) < LOW).cast("int")
    stock = (changes.join(was, ["user_id", "sku"]).groupBy("user_id")
                    .agg(F.sum(F.col("current_stock") - F.col("was")).alias("units"), F.sum(low("current_stock") - low("was")).alias("low")))
    recent = (sales.where(F.col("timestamp") >= as_of_lit(as_of) - F.expr("INTERVAL 24 HOURS"))
                   .groupBy("user_id").agg(F.count(F.lit(1)).alias("sold")))
    plus = lambda figure, change: (F.col(figure) + F.coalesce(change, F.lit(0))).cast("bigint").alias(figure)
    return (before.join(stock, "user_id", "left").join(recent, "user_id", "left")
                  .select("user_id", "total_products", plus("total_units_in_stock", "units"), plus("sales_last_24h", "sold"), plus("low_stock_items", "low")))


def _folder(out: str, batch: int, as_of: dt.datetime) -> str:
    return f"{out}/kpis/{as_of:%Y%m%dT%H%M%S%f}/batch={batch}"


def stored_kpis(spark: SparkSession, out: str, batch: int, as_of: dt.datetime) -> DataFrame | None:
    """The figures of one batch, if they were stored for that time."""
    folder = _folder(out, batch, as_of)
    return spark.read.parquet(folder) if "_SUCCESS" in folder_names(spark, folder) else None


def live_kpis(spark: SparkSession, source: str | None, tenants: DataFrame, products: DataFrame, sales: DataFrame, out: str, checkpoint: str,
              as_of: dt.datetime | None = None, options: dict | None = None, fmt: str = "parquet") -> DataFrame:
    """Run the ingest stream over all available input with its KPI table, and return the latest figures.

    There is one row per tenant: products, units in stock, sales in the 24 hours before
    ``as_of`` or later, and products with little stock.
    """
    as_of = as_of or AS_OF

    def keep(batch: int, figures: DataFrame) -> None:
        figures.coalesce(1).write.mode("overwrite").parquet(_folder(out, batch, as_of))  # a row per tenant

    def update(batch: int, opening: DataFrame, changes: DataFrame, sold: DataFrame) -> None:
        before = stored_kpis(spark, out, batch - 1, as_of)
        if before is None:
            before = kpis_anew(spark, tenants, products, sales, out, batch - 1, as_of)
        keep(batch, changed_kpis(before, opening, changes, sold, as_of))

    ingest.ingest_stock_events(spark, source, products, out, checkpoint, options, fmt=fmt, also=update)
    last = ingest.last_committed(spark, out)
    if (latest := stored_kpis(spark, out, last, as_of)) is None:
        keep(last, kpis_anew(spark, tenants, products, sales, out, last, as_of))
        latest = stored_kpis(spark, out, last, as_of)
    return latest
