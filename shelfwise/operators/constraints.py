"""Declared-constraint checks for tables stored without enforcement.

Keys, uniqueness, references, required columns, text lengths and allowed
values are checked with grouped counts and anti joins; each violating row
and rule gives one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIMARY_KEYS = {
    "tenants": ["id"], "products": ["user_id", "sku"], "suppliers": ["id"], "purchase_orders": ["id"],
    "purchase_order_items": ["id"], "stock_movements": ["id"], "product_alerts": ["id"],
    "sales_transactions": ["transaction_id"],
}
TENANT_REFERENCES = ["products", "suppliers", "purchase_orders", "sales_transactions", "stock_movements",
                     "product_alerts"]
REQUIRED = {
    "tenants": ["id", "username"],
    "products": ["cost_price", "current_stock", "min_stock_level", "product_name", "sell_price", "sku", "user_id"],
    "suppliers": ["id", "supplier_name", "user_id"],
    "purchase_orders": ["id", "supplier_id", "user_id"],
    "purchase_order_items": ["id", "po_id", "quantity", "sku", "unit_price"],
    "sales_transactions": ["product_id", "quantity", "timestamp", "transaction_id", "user_id"],
    "stock_movements": ["id", "movement_type", "quantity", "sku", "user_id"],
    "product_alerts": ["alert_message", "alert_type", "id", "product_id", "user_id"],
}
# Maximum text lengths declared for the stored columns.
MAX_LENGTHS = {
    "sku": 50, "product_id": 50, "product_name": 150, "supplier_name": 150, "category": 80,
    "warehouse": 80, "movement_type": 30, "alert_message": 255,
}
ORDER_STATUSES = ["pending", "received", "cancelled"]


def _key_text(df: DataFrame, cols: list[str]):
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _rows(df: DataFrame, table: str, rule: str, column: str, key_cols: list[str]) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.lit(column).alias("column_name"), _key_text(df, key_cols).alias("row_key"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violating key and rule over the given tables (repeated rows report once)."""
    out = []
    for name, key in PRIMARY_KEYS.items():
        df = tables[name]
        dup = df.dropna(subset=key).groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        out.append(_rows(dup, name, "primary_key", ",".join(key), key))
    t = tables["tenants"]
    dup_user = t.groupBy("username").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    out.append(_rows(t.join(dup_user.drop("n"), "username", "left_semi"), "tenants", "unique", "username", ["id"]))
    ids = t.select(F.col("id").alias("user_id")).distinct()
    for name in TENANT_REFERENCES:
        df = tables[name]
        bad = df.where(F.col("user_id").isNotNull()).join(ids, "user_id", "left_anti")
        out.append(_rows(bad, name, "foreign_key", "user_id", PRIMARY_KEYS[name]))
    sup = tables["suppliers"].select(F.col("id").alias("supplier_id")).distinct()
    po = tables["purchase_orders"]
    out.append(_rows(po.where(F.col("supplier_id").isNotNull()).join(sup, "supplier_id", "left_anti"),
                     "purchase_orders", "foreign_key", "supplier_id", ["id"]))
    po_ids = po.select(F.col("id").alias("po_id")).distinct()
    items = tables["purchase_order_items"]
    out.append(_rows(items.where(F.col("po_id").isNotNull()).join(po_ids, "po_id", "left_anti"),
                     "purchase_order_items", "foreign_key", "po_id", ["id"]))
    for name, key in PRIMARY_KEYS.items():
        df = tables[name]
        checks = [F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("col")))
                  for c in REQUIRED.get(name, [])]
        checks += [F.when(F.char_length(c) > limit, F.struct(F.lit("length").alias("rule"), F.lit(c).alias("col")))
                   for c, limit in MAX_LENGTHS.items() if c in df.columns]
        # one scan per table: every failing (rule, column) of a row becomes one output row
        hits = df.select(_key_text(df, key).alias("row_key"),
                         F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("h"))
        out.append(hits.select(F.lit(name).alias("table_name"), F.col("h.rule").alias("rule"),
                               F.col("h.col").alias("column_name"), "row_key"))
    out.append(_rows(po.where(~F.col("status").isin(ORDER_STATUSES)),
                     "purchase_orders", "enum", "status", ["id"]))
    return reduce(DataFrame.unionByName, out).distinct()
