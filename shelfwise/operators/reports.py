"""Dashboard KPIs, sales reports and per-tenant top-k lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import as_of_lit, top_k
from shelfwise.operators.catalog import product_names


def active_tenant_rows(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Keep rows whose user_id is an active tenant (left semi join, rows unchanged)."""
    active = tenants.where(F.col("is_active")).select(F.col("id").alias("user_id"))
    return df.join(active, "user_id", "left_semi").select(*df.columns)


def kpi_summary(tenants: DataFrame, products: DataFrame, sales: DataFrame,
                as_of: dt.datetime | None = None, low: int = 50) -> DataFrame:
    """Per-tenant KPIs, zeros for tenants without data.

    Both fact tables are aggregated to one row per tenant before the join
    (partial aggregation runs map-side), so only per-tenant rows shuffle.
    """
    stock = (products.groupBy("user_id").agg(
        F.countDistinct("sku").alias("total_products"),
        F.sum("current_stock").cast("bigint").alias("total_units_in_stock"),
        F.count_if(F.col("current_stock") < low).alias("low_stock_items")))
    recent = (sales.where(F.col("timestamp") >= as_of_lit(as_of) - F.expr("INTERVAL 24 HOURS"))
                   .groupBy("user_id").agg(F.count(F.lit(1)).alias("sales_last_24h")))
    return (tenants.select(F.col("id").alias("user_id"))
            .join(stock, "user_id", "left")
            .join(recent, "user_id", "left")
            .select("user_id",
                    F.coalesce("total_products", F.lit(0)).cast("bigint").alias("total_products"),
                    F.coalesce("total_units_in_stock", F.lit(0)).cast("bigint").alias("total_units_in_stock"),
                    F.coalesce("sales_last_24h", F.lit(0)).cast("bigint").alias("sales_last_24h"),
                    F.coalesce("low_stock_items", F.lit(0)).cast("bigint").alias("low_stock_items")))


def sales_performance(sales: DataFrame) -> DataFrame:
    """Units, sale count and first/last sale per product; most units first per tenant."""
    return (sales.groupBy("user_id", "product_id").agg(
                F.sum("quantity").cast("bigint").alias("total_units_sold"),
                F.count(F.lit(1)).alias("transaction_count"),
                F.min("timestamp").alias("first_sale"),
                F.max("timestamp").alias("last_sale"))
            .orderBy("user_id", F.col("total_units_sold").desc(), "product_id"))


def top_sellers(sales: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Each tenant's k best products by units, with sale count and name.

    Aggregate first, rank, then join names onto at most k rows per tenant.
    """
    per_product = sales.groupBy("user_id", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_sold"),
        F.count(F.lit(1)).alias("transactions"))
    best = top_k(per_product, ["user_id"], [F.col("total_sold").desc(), F.col("product_id")], k)
    names = product_names(products).withColumnRenamed("sku", "product_id")
    return (best.join(names, ["user_id", "product_id"], "left")
                .select("user_id", F.col("rank").cast("int"), "product_id",
                        F.coalesce("product_name", "product_id").alias("product_name"),
                        "total_sold", "transactions"))


def top_shortages(products: DataFrame, k: int = 10) -> DataFrame:
    """Each tenant's k products furthest below their minimum stock."""
    short = (products.where(F.col("current_stock") < F.col("min_stock_level"))
                     .withColumn("shortage", F.col("min_stock_level") - F.col("current_stock")))
    return (top_k(short, ["user_id"], [F.col("shortage").desc(), F.col("sku")], k)
            .select("user_id", F.col("rank").cast("int"), "sku", "product_name", "current_stock",
                    "min_stock_level", "shortage"))


MOVEMENT_COLUMNS = ("id", "sku", "product_name", "movement_type", "quantity", "note",
                    "reference", "performed_by", "created_at")


def recent_movements(movements: DataFrame, k: int = 100) -> DataFrame:
    """Each tenant's k newest ledger rows: created_at descending (nulls last), then id."""
    ranked = top_k(movements, ["user_id"],
                   [F.col("created_at").desc_nulls_last(), F.col("id").desc()], k)
    return ranked.select("user_id", F.col("rank").cast("int"), *MOVEMENT_COLUMNS)


def largest_sales(sales: DataFrame, k: int = 5) -> DataFrame:
    """Each tenant's k largest single sales by quantity."""
    ranked = top_k(sales, ["user_id"],
                   [F.col("quantity").desc(), F.col("timestamp"), F.col("product_id"),
                    F.col("transaction_id")], k)
    return ranked.select("user_id", F.col("rank").cast("int"), "transaction_id", "product_id",
                         "quantity", "timestamp")


def sales_profile(sales: DataFrame) -> DataFrame:
    """Quantity range and mean, counts, product-days and date range per tenant.

    Distinct counts are computed as two-level aggregates (distinct keys first,
    then a count per tenant) so a hot tenant's distinct sets never sit in one
    aggregation buffer.
    """
    day = F.to_date("timestamp")
    base = sales.groupBy("user_id").agg(
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
        F.avg("quantity").cast("double").alias("mean_quantity"),
        F.count(F.lit(1)).alias("row_count"),
        F.to_date(F.min("timestamp")).alias("first_date"),
        F.to_date(F.max("timestamp")).alias("last_date"))
    product_days = (sales.select("user_id", "product_id", day.alias("ds")).distinct()
                         .groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("days"))
                         .groupBy("user_id").agg(F.count(F.lit(1)).alias("distinct_products"),
                                                 F.sum("days").cast("bigint").alias("product_days")))
    return (base.join(product_days, "user_id", "left")
                .select("user_id", "min_quantity", "max_quantity", "mean_quantity", "row_count",
                        "distinct_products", "product_days", "first_date", "last_date"))


def approx_daily_product_reach(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products sold per tenant and day (HyperLogLog++), exact sale count."""
    return (sales.groupBy("user_id", F.to_date("timestamp").alias("ds"))
                 .agg(F.approx_count_distinct("product_id", rsd).cast("bigint").alias("products_sold"),
                      F.count(F.lit(1)).alias("sales")))


def purchase_order_summary(orders: DataFrame, suppliers: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with supplier name and line count, newest first.

    Lines are counted per order before the join; orders whose supplier is
    unknown are left out (inner join on supplier id).
    """
    counts = items.groupBy("po_id").agg(F.count(F.lit(1)).alias("item_count"))
    names = suppliers.groupBy(F.col("id").alias("supplier_id")).agg(
        F.min("supplier_name").alias("supplier_name"))
    return (orders.join(names, "supplier_id", "inner")
                  .join(counts, orders["id"] == counts["po_id"], "left")
                  .select(orders["user_id"], orders["id"].alias("po_id"), "supplier_name", "status",
                          "total_amount", "expected_delivery", orders["created_at"],
                          F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"))
                  .orderBy(F.col("created_at").desc(), F.col("po_id").desc()))


def summary_report(tenants: DataFrame, products: DataFrame, sales: DataFrame,
                   as_of: dt.datetime | None = None, sellers: int = 5, shortages: int = 10) -> DataFrame:
    """One row per tenant: KPIs plus ranked best-seller and shortage lists.

    The lists are built from the top-k rows only (at most ``sellers`` and
    ``shortages`` per tenant), so the per-tenant arrays are bounded.
    """
    kpis = kpi_summary(tenants, products, sales, as_of)
    best = (top_sellers(sales, products, sellers)
            .groupBy("user_id")
            .agg(F.array_sort(F.collect_list(F.struct(
                "rank", "product_id", "product_name", "total_sold", "transactions"))).alias("l"))
            .select("user_id", F.transform("l", lambda s: F.struct(
                s["product_id"].alias("product_id"), s["product_name"].alias("product_name"),
                s["total_sold"].alias("total_sold"), s["transactions"].alias("transactions")))
                .alias("top_sellers")))
    short = (top_shortages(products, shortages)
             .groupBy("user_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "rank", "sku", "product_name", "current_stock", "min_stock_level", "shortage"))).alias("l"))
             .select("user_id", F.transform("l", lambda s: F.struct(
                 s["sku"].alias("sku"), s["product_name"].alias("product_name"),
                 s["current_stock"].alias("current_stock"),
                 s["min_stock_level"].alias("min_stock_level"),
                 s["shortage"].alias("shortage"))).alias("top_shortages")))
    empty_sellers = F.array().cast(
        "array<struct<product_id:string,product_name:string,total_sold:bigint,transactions:bigint>>")
    empty_short = F.array().cast(
        "array<struct<sku:string,product_name:string,current_stock:int,min_stock_level:int,shortage:int>>")
    return (kpis.join(best, "user_id", "left").join(short, "user_id", "left")
                .select("user_id", "total_products", "total_units_in_stock", "sales_last_24h",
                        "low_stock_items",
                        F.coalesce("top_sellers", empty_sellers).alias("top_sellers"),
                        F.coalesce("top_shortages", empty_short).alias("top_shortages")))


def summary_document(summary: DataFrame) -> DataFrame:
    """The rows of ``summary_report`` as readable text, one document per tenant."""
    def section(title: str, rows: str, none: str, line) -> list:
        listed = F.array_join(F.transform(rows, line), "\n")
        return [F.lit(f"\n{title}"), F.when(F.size(rows) > 0, listed).otherwise(none)]

    text = F.concat_ws(
        "\n",
        F.format_string("Inventory summary of tenant %d\n", "user_id"),
        F.format_string("Products: %d", "total_products"),
        F.format_string("Units in stock: %d", "total_units_in_stock"),
        F.format_string("Sales in the last 24 hours: %d", "sales_last_24h"),
        F.format_string("Low-stock items: %d", "low_stock_items"),
        *section("Best sellers", "top_sellers", "No sales yet.", lambda s, i: F.format_string(
            "%d. %s (%s): %d units in %d sales", i + 1, s["product_name"], s["product_id"], s["total_sold"], s["transactions"])),
        *section("Largest shortages", "top_shortages", "No shortages.", lambda s, i: F.format_string(
            "%d. %s (%s): %d in stock, %d below the minimum of %d", i + 1, s["product_name"], s["sku"],
            s["current_stock"], s["shortage"], s["min_stock_level"])))
    return summary.select("user_id", text.alias("document"))
