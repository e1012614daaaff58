"""Removal of closed and vanished tenants with everything that belongs to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The tables with rows of a tenant, and the name of their count in the result.
OWNED = {"products": "products", "suppliers": "suppliers", "purchase_orders": "orders", "sales_transactions": "sales",
         "stock_movements": "movements", "product_alerts": "alerts"}
COUNTS = ["products", "suppliers", "orders", "order_lines", "sales", "movements", "alerts"]


def _rows_per_tenant(tables: dict[str, DataFrame]) -> DataFrame:
    """How many rows each tenant has in every table; one scan of each table's tenant column."""
    lines = (tables["purchase_order_items"].select("po_id").join(tables["purchase_orders"].select("user_id", F.col("id").alias("po_id")).distinct(), "po_id"))
    owned = {**{column: tables[name] for name, column in OWNED.items()}, "order_lines": lines}
    counted = [df.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).withColumn("column", F.lit(column))
               for column, df in owned.items()]
    return reduce(DataFrame.unionByName, counted).groupBy("user_id").agg(*[F.sum(F.when(F.col("column") == c, F.col("n")).otherwise(0)).alias(c) for c in COUNTS])


def plan_erasure(tables: dict[str, DataFrame]) -> DataFrame:
    """Each tenant due for erasure, whether it can go, and the rows that go with it.

    Due are tenants marked inactive and ids that own rows but are no tenant. One whose
    suppliers stand in orders of others is blocked and keeps everything.
    """
    tenants, orders, suppliers = tables["tenants"], tables["purchase_orders"], tables["suppliers"]
    rows = _rows_per_tenant(tables)
    closed = tenants.where(~F.col("is_active") & F.col("id").isNotNull()).select(F.col("id").alias("user_id"))
    vanished = rows.select("user_id").join(tenants.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    used = orders.select("supplier_id", F.col("user_id").alias("buyer")).distinct()
    shared = (suppliers.select("user_id", F.col("id").alias("supplier_id")).join(used, "supplier_id")
                       .where(F.col("buyer") != F.col("user_id")).select("user_id").distinct().withColumn("shared", F.lit(True)))
    blocked = F.coalesce("shared", F.lit(False))
    return (closed.union(vanished).distinct().join(rows, "user_id", "left").join(shared, "user_id", "left")
                  .select("user_id", F.when(blocked, "blocked").otherwise("erased").alias("outcome"),
                          *[F.when(blocked, 0).otherwise(F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in COUNTS]))


def without_tenants(tables: dict[str, DataFrame], erased: DataFrame) -> dict[str, DataFrame]:
    """All tables without the rows of the tenants in ``user_id``."""
    gone = erased.select("user_id")
    orders = tables["purchase_orders"].join(gone, "user_id", "left_semi").select(F.col("id").alias("po_id"))
    kept = {name: tables[name].join(gone, "user_id", "left_anti").select(*tables[name].columns) for name in OWNED}
    lines, tenants = tables["purchase_order_items"], tables["tenants"]
    return {**kept, "tenants": tenants.join(gone.withColumnRenamed("user_id", "id"), "id", "left_anti").select(*tenants.columns),
            "purchase_order_items": lines.join(orders, "po_id", "left_anti").select(*lines.columns)}
