"""Money and stock over time: monthly margins, past closing stock, and repair of sales with misspelt SKUs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _folded(text: Column) -> Column:
    """Text without regard to case and surrounding spaces."""
    return F.trim(F.lower(text))


def _amount(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")


def monthly_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, cost and margin per tenant, month and category at catalog prices.

    Sales of products outside the catalog count under ``other`` as ``unpriced_units``.
    They are summed per product and month first, so a best seller joins as a few rows.
    """
    sold = (sales.groupBy("user_id", "product_id", F.trunc("timestamp", "month").alias("month"))
                 .agg(F.sum("quantity").alias("sold")))
    catalog = products.select("user_id", F.col("sku").alias("product_id"), "category", "sell_price", "cost_price")
    units = F.col("sold").cast("decimal(20,0)")
    return (sold.join(catalog, ["user_id", "product_id"], "left")
                .groupBy("user_id", "month", F.coalesce(_folded(F.col("category")), F.lit("other")).alias("category"))
                .agg(F.sum("sold").alias("units"),
                     F.sum(F.when(F.col("sell_price").isNull(), F.col("sold")).otherwise(0)).alias("unpriced_units"),
                     _amount(units * F.col("sell_price")).alias("revenue"),
                     _amount(units * F.col("cost_price")).alias("cost"))
                .withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(38,2)")))


def stock_history(products: DataFrame, movements: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Closing units, stock value and products out of stock per tenant and day.

    Today's figures are known, so each day's are today's less what later days changed.
    Only days on which a product moved are looked at one by one; every other day follows
    from running sums over a tenant's calendar, never from a row per product and day.
    """
    moved = (movements.where(F.col("created_at").isNotNull())
                      .groupBy("user_id", "sku", F.to_date("created_at").alias("ds"))
                      .agg(F.sum("quantity").alias("net")))
    later = Window.partitionBy("user_id", "sku").orderBy(F.desc("ds")).rowsBetween(Window.unboundedPreceding, -1)
    closing = F.col("current_stock") - F.coalesce(F.sum("net").over(later), F.lit(0))
    steps = (moved.join(products.select("user_id", "sku", "current_stock", "cost_price"), ["user_id", "sku"])
                  .withColumn("closing", closing)
                  .withColumn("emptied", (F.col("closing") <= 0).cast("int")
                              - (F.col("closing") - F.col("net") <= 0).cast("int")))
    after = F.lit(last) + F.expr("INTERVAL 1 DAY")
    changes = (steps.groupBy("user_id", F.least("ds", after.cast("date")).alias("ds"))
                    .agg(F.sum("net").alias("d_units"),
                         _amount(F.col("net").cast("decimal(20,0)") * F.col("cost_price")).alias("d_value"),
                         F.sum("emptied").alias("d_out")))
    today = products.groupBy("user_id").agg(
        F.sum("current_stock").alias("units"), _amount(F.col("current_stock") * F.col("cost_price")).alias("stock_value"),
        F.count_if(F.col("current_stock") <= 0).alias("out_of_stock"))
    days = today.withColumn("ds", F.explode(F.sequence(F.lit(first), after.cast("date"))))
    following = Window.partitionBy("user_id").orderBy(F.desc("ds")).rowsBetween(Window.unboundedPreceding, -1)

    def at_close(now: str, change: str, kind: str) -> Column:
        return (F.col(now) - F.coalesce(F.sum(change).over(following), F.lit(0))).cast(kind).alias(now)

    return (days.join(changes, ["user_id", "ds"], "left")
                .select("user_id", "ds", at_close("units", "d_units", "bigint"),
                        at_close("stock_value", "d_value", "decimal(38,2)"), at_close("out_of_stock", "d_out", "bigint"))
                .where(F.col("ds") <= F.lit(last)))


def unknown_sales_ids(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sold id that the tenant's catalog lacks, with the one SKU it must mean, if there is just one.

    An id means a SKU when both are equal but for case and surrounding spaces.
    """
    sold = (sales.groupBy("user_id", "product_id")
                 .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units")))
    unknown = sold.join(products.select("user_id", F.col("sku").alias("product_id")), ["user_id", "product_id"], "left_anti")
    meant = (products.groupBy("user_id", _folded(F.col("sku")).alias("folded"))
                     .agg(F.count(F.lit(1)).alias("candidates"), F.min("sku").alias("candidate")))
    return (unknown.withColumn("folded", _folded(F.col("product_id")))
                   .join(meant, ["user_id", "folded"], "left")
                   .select("user_id", "product_id",
                           F.when(F.col("candidates") == 1, "repaired").when(F.col("candidates") > 1, "ambiguous")
                            .otherwise("unknown").alias("outcome"),
                           F.when(F.col("candidates") == 1, F.col("candidate")).alias("sku"), "sales", "units"))


def repair_sales(sales: DataFrame, unknown: DataFrame) -> DataFrame:
    """All sales, with the ids that ``unknown_sales_ids`` could place replaced by their SKU."""
    repaired = unknown.where(F.col("outcome") == "repaired").select("user_id", "product_id", F.col("sku").alias("_sku"))
    return (sales.join(repaired, ["user_id", "product_id"], "left")
                 .withColumn("product_id", F.coalesce("_sku", "product_id"))
                 .select(*sales.columns))
