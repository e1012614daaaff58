"""Jobs applying the request log to the catalog, suppliers, orders and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog_log as CL
from shelfwise.operators import changes as C
from shelfwise.operators import constraints as CV
from shelfwise.session import run_dir
from shelfwise.sources import sinks
from shelfwise.sources.tables import Tables

CATALOG_KINDS = {"product_create", "product_bulk", "product_csv", "product_update", "product_delete"}

DELETE_PRODUCTS_SQL = """
SELECT p.user_id, p.sku, p.product_name, p.current_stock FROM products p
WHERE NOT EXISTS (
  SELECT 1 FROM change_requests r
  WHERE r.kind = 'product_delete' AND r.user_id = p.user_id
    AND json_extract_string(try_cast(r.payload AS JSON), '$.sku') = p.sku
    AND json_type(try_cast(r.payload AS JSON), '$.sku') = 'VARCHAR')
"""


def delete_products_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Catalog after delete requests, written as the new catalog."""
    t = Tables(spark, root)
    kept = C.delete_products(t.products, t.change_requests)
    sinks.write_table(kept, out or run_dir(spark, "products"))
    return kept.select("user_id", "sku", "product_name", "current_stock")


def update_products_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.update_products(t.products, t.change_requests)


CONSOLIDATE_PO_LINES_SQL = """
WITH l AS (
  SELECT i.po_id, o.user_id, i.sku, SUM(i.quantity)::BIGINT AS quantity, MIN(c.cost) AS unit_cost
  FROM purchase_order_items i
  JOIN (SELECT DISTINCT id, user_id FROM purchase_orders) o ON o.id = i.po_id
  JOIN (SELECT user_id, sku, MIN(cost_price) AS cost FROM products GROUP BY 1, 2) c
    ON c.user_id = o.user_id AND c.sku = i.sku
  WHERE i.quantity >= 1 GROUP BY 1, 2, 3)
SELECT po_id, user_id, sku, quantity, unit_cost, CAST(quantity * unit_cost AS DECIMAL(38,2)) AS line_total,
       CAST(SUM(quantity * unit_cost) OVER (PARTITION BY po_id) AS DECIMAL(38,2)) AS order_total
FROM l
"""


def consolidate_po_lines_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.consolidate_po_lines(t.purchase_order_items, t.purchase_orders, t.products)


def add_suppliers_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New suppliers from create requests, appended to the suppliers table."""
    t = Tables(spark, root)
    new = C.add_suppliers(t.change_requests)
    last = t.suppliers.agg(F.max("id")).first()[0] or 0
    added = new.withColumn("id", F.col("request_id") + last).drop("request_id")
    sinks.write_table(t.suppliers.unionByName(added), out or run_dir(spark, "suppliers"))
    return new


def delete_suppliers_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    outcomes, kept = C.delete_suppliers(t.suppliers, t.purchase_orders, t.change_requests)
    sinks.write_table(kept, out or run_dir(spark, "suppliers"))
    return outcomes


def create_purchase_orders_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    orders, items = t.purchase_orders, t.purchase_order_items
    last_order, last_line = (df.agg(F.max("id")).first()[0] or 0 for df in (orders, items))
    outcomes, headers, lines = C.create_purchase_orders(t.suppliers, t.change_requests, last_order, last_line)
    base = out or run_dir(spark, "purchase_orders_created")
    sinks.write_table(orders.unionByName(headers), f"{base}/purchase_orders")
    sinks.write_table(items.unionByName(lines), f"{base}/purchase_order_items")
    return outcomes


def receive_purchase_orders_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    outcomes, orders, products, moves = C.receive_purchase_orders(
        t.purchase_orders, t.purchase_order_items, t.products, t.tenants, t.change_requests)
    base = out or run_dir(spark, "purchase_orders_received")
    sinks.write_table(orders, f"{base}/purchase_orders")
    sinks.write_table(products, f"{base}/products")
    sinks.write_table(C.append_movements(t.stock_movements, moves), f"{base}/stock_movements")
    return outcomes


def constraint_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking declared keys, references, required columns, lengths and allowed values."""
    t = Tables(spark, root)
    names = ["tenants", "products", "suppliers", "purchase_orders", "purchase_order_items",
             "sales_transactions", "stock_movements", "product_alerts"]
    return CV.constraint_violations({n: t.read(n) for n in names})


def read_product_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows of every product CSV upload in the request log."""
    return CL.read_product_csv(Tables(spark, root).change_requests).drop("requested_at")


def _replay(spark: SparkSession, root: str, kinds: set[str], name: str, out: str | None):
    t = Tables(spark, root)
    final, outcomes = CL.replay_catalog(t.products, t.change_requests, kinds)
    base = out or run_dir(spark, name)
    sinks.write_table(final, f"{base}/products", partition_by=["user_id"])
    sinks.write_table(outcomes.drop("product_name"), f"{base}/outcomes")
    products = spark.read.parquet(f"{base}/products").withColumn("user_id", F.col("user_id").cast("bigint"))
    return products, spark.read.parquet(f"{base}/outcomes")


def import_products_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Single and bulk product creation; the catalog is written with the inserted products."""
    _, outcomes = _replay(spark, root, {"product_create", "product_bulk"}, "import_products", out)
    return outcomes.select("request_id", F.col("position").cast("int"), "user_id", "sku", "outcome")


def product_csv_import_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """CSV uploads parsed and bulk-inserted, skipping duplicate SKUs."""
    _, outcomes = _replay(spark, root, {"product_csv"}, "product_csv_import", out)
    return outcomes.select("request_id", F.col("position").cast("int").alias("line"), "user_id", "sku", "outcome")


def catalog_changes_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The final catalog after replaying every catalog request in order."""
    final, _ = _replay(spark, root, CATALOG_KINDS, "catalog_changes", out)
    return final.select(*C.PRODUCT_COLUMNS)


def catalog_changes_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """What became of every item of every catalog request, replayed in order."""
    t = Tables(spark, root)
    _, outcomes = CL.replay_catalog(t.products, t.change_requests, CATALOG_KINDS)
    kinds = t.change_requests.select("request_id", "kind").dropDuplicates(["request_id"])
    return outcomes.join(kinds, "request_id").select("request_id", "position", "user_id", "kind", "sku", "outcome")


def adjust_stock_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Manual stock adjustments: outcomes returned; catalog and ledger rows written."""
    t = Tables(spark, root)
    outcomes, products, moves = C.adjust_stock(t.products, t.tenants, t.change_requests)
    base = out or run_dir(spark, "adjust_stock")
    sinks.write_table(products, f"{base}/products")
    sinks.write_table(C.append_movements(t.stock_movements, moves), f"{base}/stock_movements")
    return outcomes
