"""Report and screen jobs over the catalog, sales, ledger and purchasing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog, reports
from shelfwise.session import run_dir
from shelfwise.sources import sinks
from shelfwise.sources.tables import Tables, read_table

# ---------------------------------------------------------------- KPIs

KPI_SUMMARY_SQL = """
SELECT t.id AS user_id,
       COALESCE(p.total_products, 0)::BIGINT AS total_products,
       COALESCE(p.total_units, 0)::BIGINT AS total_units_in_stock,
       COALESCE(s.n, 0)::BIGINT AS sales_last_24h,
       COALESCE(p.low_items, 0)::BIGINT AS low_stock_items
FROM tenants t
LEFT JOIN (SELECT user_id, COUNT(DISTINCT sku) AS total_products,
                  SUM(current_stock) AS total_units,
                  COUNT(*) FILTER (WHERE current_stock < 50) AS low_items
           FROM products GROUP BY user_id) p ON p.user_id = t.id
LEFT JOIN (SELECT user_id, COUNT(*) AS n FROM sales_transactions
           WHERE "timestamp" >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 24 HOUR
           GROUP BY user_id) s ON s.user_id = t.id
"""


def kpi_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard KPIs for every tenant, inactive ones and empty ones included."""
    t = Tables(spark, root)
    return reports.kpi_summary(t.tenants, t.products, t.sales_transactions)


SALES_PERFORMANCE_SQL = """
SELECT user_id, product_id, SUM(quantity)::BIGINT AS total_units_sold,
       COUNT(*)::BIGINT AS transaction_count, MIN("timestamp") AS first_sale,
       MAX("timestamp") AS last_sale
FROM sales_transactions GROUP BY user_id, product_id
"""


def sales_performance_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-product sales report, also written as one CSV per tenant."""
    df = sinks.stored(reports.sales_performance(read_table(spark, root, "sales_transactions")),
                      run_dir(spark, "sales_performance_rows"))
    sinks.write_report_csv(df, out or run_dir(spark, "sales_performance"),
                           order=[F.col("total_units_sold").desc(), "product_id"])
    return df


TOP_SELLERS_SQL = """
WITH agg AS (
  SELECT user_id, product_id, SUM(quantity)::BIGINT AS total_sold, COUNT(*)::BIGINT AS transactions
  FROM sales_transactions GROUP BY user_id, product_id),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY total_sold DESC, product_id) AS rnk
  FROM agg),
names AS (SELECT user_id, sku, MIN(product_name) AS product_name FROM products GROUP BY user_id, sku)
SELECT r.user_id, r.rnk::INTEGER AS rank, r.product_id,
       COALESCE(n.product_name, r.product_id) AS product_name, r.total_sold, r.transactions
FROM ranked r LEFT JOIN names n ON n.user_id = r.user_id AND n.sku = r.product_id
WHERE r.rnk <= 5
"""


def top_sellers_job(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's five best-selling products by units."""
    t = Tables(spark, root)
    return reports.top_sellers(t.sales_transactions, t.products, 5)


TOP_SHORTAGES_SQL = """
SELECT * FROM (
  SELECT user_id,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY min_stock_level - current_stock DESC, sku)::INTEGER AS rank,
         sku, product_name, current_stock, min_stock_level,
         (min_stock_level - current_stock)::INTEGER AS shortage
  FROM products WHERE current_stock < min_stock_level) WHERE rank <= 10
"""


def top_shortages_job(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's ten products furthest below their minimum stock."""
    return reports.top_shortages(read_table(spark, root, "products"), 10)


_MOVEMENTS_RANKED_SQL = """
SELECT * FROM (
  SELECT user_id,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id DESC)::INTEGER AS rank,
         id, sku, product_name, movement_type, quantity, note, reference, performed_by, created_at
  FROM stock_movements) WHERE rank <= {k}
"""
RECENT_MOVEMENTS_SQL = _MOVEMENTS_RANKED_SQL.format(k=100)
MOVEMENTS_REPORT_SQL = _MOVEMENTS_RANKED_SQL.format(k=1000)


def recent_movements_job(spark: SparkSession, root: str) -> DataFrame:
    """The 100 newest ledger rows of each tenant."""
    return reports.recent_movements(read_table(spark, root, "stock_movements"), 100)


def movements_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each tenant's 1,000 newest ledger rows, also written as a CSV file per tenant."""
    df = sinks.stored(reports.recent_movements(read_table(spark, root, "stock_movements"), 1000),
                      run_dir(spark, "movements_report_rows"))
    sinks.write_report_csv(df, out or run_dir(spark, "movements_report"), order=["rank"])
    return df


LARGEST_SALES_SQL = """
SELECT * FROM (
  SELECT user_id,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY quantity DESC, "timestamp", product_id, transaction_id)::INTEGER AS rank,
         transaction_id, product_id, quantity, "timestamp"
  FROM sales_transactions) WHERE rank <= 5
"""


def largest_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """The five largest single sales of each tenant."""
    return reports.largest_sales(read_table(spark, root, "sales_transactions"), 5)


SALES_PROFILE_SQL = """
SELECT user_id, MIN(quantity) AS min_quantity, MAX(quantity) AS max_quantity,
       AVG(quantity)::DOUBLE AS mean_quantity, COUNT(*)::BIGINT AS row_count,
       COUNT(DISTINCT product_id)::BIGINT AS distinct_products,
       COUNT(DISTINCT (product_id, CAST("timestamp" AS DATE)))::BIGINT AS product_days,
       CAST(MIN("timestamp") AS DATE) AS first_date, CAST(MAX("timestamp") AS DATE) AS last_date
FROM sales_transactions GROUP BY user_id
"""


def sales_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Profile of each tenant's sales history."""
    return reports.sales_profile(read_table(spark, root, "sales_transactions"))


def approx_daily_product_reach_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct products sold per tenant and day."""
    return reports.approx_daily_product_reach(read_table(spark, root, "sales_transactions"))


PURCHASE_ORDER_SUMMARY_SQL = """
SELECT o.user_id, o.id AS po_id, s.supplier_name, o.status, o.total_amount, o.expected_delivery,
       o.created_at, COALESCE(i.n, 0)::BIGINT AS item_count
FROM purchase_orders o
JOIN (SELECT id, MIN(supplier_name) AS supplier_name FROM suppliers GROUP BY id) s ON s.id = o.supplier_id
LEFT JOIN (SELECT po_id, COUNT(*) AS n FROM purchase_order_items GROUP BY po_id) i ON i.po_id = o.id
"""


def purchase_order_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Purchase orders with supplier name and line count, newest first."""
    t = Tables(spark, root)
    return reports.purchase_order_summary(t.purchase_orders, t.suppliers, t.purchase_order_items)


def summary_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """KPIs, best sellers and largest shortages per tenant, also written as one text document each."""
    t = Tables(spark, root)
    base = out or run_dir(spark, "summary_report")
    df = sinks.stored(reports.summary_report(t.tenants, t.products, t.sales_transactions), f"{base}/rows")
    sinks.write_documents(reports.summary_document(df), f"{base}/documents")
    return df


# ---------------------------------------------------------------- scans

TENANT_TABLE_SCAN_SQL = """
SELECT transaction_id, user_id, product_id, quantity, "timestamp"
FROM sales_transactions WHERE user_id IN (1, 2, 3)
"""


def tenant_table_scan_job(spark: SparkSession, root: str, tenants=(1, 2, 3)) -> DataFrame:
    """Typed scan of the sales table limited to a set of tenants (pushed into the scan)."""
    return read_table(spark, root, "sales_transactions", tenants=tenants)


ACTIVE_TENANT_ROWS_SQL = """
SELECT s.* FROM sales_transactions s
WHERE s.user_id IN (SELECT id FROM tenants WHERE is_active)
"""


def active_tenant_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales of active tenants only."""
    t = Tables(spark, root)
    return reports.active_tenant_rows(t.sales_transactions, t.tenants)


# ---------------------------------------------------------------- catalog screens

INVENTORY_VIEW_SQL = """
SELECT user_id, sku AS product_id, current_stock AS stock_level, updated_at AS last_updated FROM products
"""


def inventory_view_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.inventory_view(read_table(spark, root, "products"))


STOCK_BANDS_SQL = """
SELECT user_id, sku, current_stock AS stock_level,
       CASE WHEN current_stock < 50 THEN 'low' WHEN current_stock < 100 THEN 'medium' ELSE 'high' END AS band
FROM products
"""


def stock_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.stock_bands(read_table(spark, root, "products"))


PRODUCT_STATUS_SQL = """
SELECT user_id, sku,
       CASE WHEN current_stock = 0 THEN 'Out of Stock'
            WHEN current_stock < min_stock_level THEN 'Low Stock' ELSE 'Active' END AS status,
       CAST(cost_price * current_stock AS DECIMAL(21,2)) AS stock_value
FROM products
"""


def product_status_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_status(read_table(spark, root, "products"))


SEARCH_PRODUCTS_SQL = """
SELECT * FROM (
  SELECT 1 AS filter_set, user_id, sku, product_name, current_stock, min_stock_level FROM products
  WHERE lower(sku) LIKE '%ka%' OR lower(product_name) LIKE '%ka%'
  UNION ALL
  SELECT 2, user_id, sku, product_name, current_stock, min_stock_level FROM products
  WHERE lower(category) = 'snacks' AND current_stock > 0 AND current_stock < min_stock_level
  UNION ALL
  SELECT 3, user_id, sku, product_name, current_stock, min_stock_level FROM products
  WHERE lower(warehouse) = 'wh-north' AND current_stock = 0
  UNION ALL
  SELECT 4, user_id, sku, product_name, current_stock, min_stock_level FROM products
  WHERE (lower(sku) LIKE '%ka%' OR lower(product_name) LIKE '%ka%') AND lower(category) = 'snacks'
        AND current_stock >= min_stock_level AND current_stock > 0)
"""


def search_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Four saved catalog searches over one scan of the catalog."""
    return catalog.search_products_sets(read_table(spark, root, "products"))


INVENTORY_VALUATION_SQL = """
SELECT user_id, sku, product_name, category, current_stock, cost_price,
       CAST(ROUND(cost_price * current_stock, 2) AS DECIMAL(21,2)) AS total_value
FROM products
"""


def inventory_valuation_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stock valuation per product, also written as one CSV per tenant."""
    df = catalog.inventory_valuation(read_table(spark, root, "products"))
    sinks.write_report_csv(df, out or run_dir(spark, "inventory_valuation"),
                           order=[F.col("total_value").desc(), "sku"])
    return df


LOW_STOCK_REPORT_SQL = """
SELECT user_id, sku, product_name, category, warehouse, current_stock, min_stock_level,
       min_stock_level - current_stock AS shortage
FROM products WHERE current_stock < min_stock_level
"""


def low_stock_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Products below their minimum with the shortage, also written as one CSV per tenant."""
    df = catalog.low_stock_report(read_table(spark, root, "products"))
    sinks.write_report_csv(df, out or run_dir(spark, "low_stock_report"),
                           order=[F.col("shortage").desc(), "sku"])
    return df


IN_STOCK_PRODUCTS_SQL = """
SELECT user_id, sku AS product_id, current_stock AS stock_level FROM products WHERE current_stock > 0
"""


def in_stock_products_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.in_stock_products(catalog.inventory_view(read_table(spark, root, "products")))


INVENTORY_ENRICHED_SQL = """
SELECT i.user_id, i.sku AS product_id, COALESCE(n.product_name, i.sku) AS product_name,
       i.current_stock AS stock_level
FROM products i
LEFT JOIN (SELECT user_id, sku, MIN(product_name) AS product_name FROM products GROUP BY user_id, sku) n
  ON n.user_id = i.user_id AND n.sku = i.sku
"""


def inventory_enriched_job(spark: SparkSession, root: str) -> DataFrame:
    products = read_table(spark, root, "products")
    return catalog.inventory_enriched(catalog.inventory_view(products), products)


CATALOG_PAGE_SQL = """
WITH ranked AS (
  SELECT user_id, sku, product_name, current_stock,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY lower(sku), sku) AS position,
         GREATEST(1, CEIL(COUNT(*) OVER (PARTITION BY user_id) / 10.0))::INTEGER AS total_pages
  FROM products)
SELECT user_id, position::INTEGER AS position, sku, product_name, current_stock,
       LEAST(9, total_pages)::INTEGER AS shown_page, total_pages
FROM ranked
WHERE position BETWEEN (LEAST(9, total_pages) - 1) * 10 + 1 AND LEAST(9, total_pages) * 10
"""


def catalog_page_job(spark: SparkSession, root: str, page: int = 9, size: int = 10) -> DataFrame:
    """One page of the SKU-sorted catalog per tenant, with the page count."""
    return catalog.catalog_page(read_table(spark, root, "products"), page, size)


SORTED_SUPPLIERS_SQL = """
SELECT user_id, id, supplier_name,
       ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY lower(supplier_name), id)::INTEGER AS position
FROM suppliers
"""


SORTED_INVENTORY_SQL = """
SELECT user_id, sku AS product_id, current_stock AS stock_level,
       row_number() OVER (PARTITION BY user_id ORDER BY lower(trim(sku, ' ')), sku)::INTEGER AS by_id_asc,
       row_number() OVER (PARTITION BY user_id ORDER BY lower(trim(sku, ' ')) DESC, sku)::INTEGER AS by_id_desc,
       row_number() OVER (PARTITION BY user_id ORDER BY current_stock, sku)::INTEGER AS by_stock_asc,
       row_number() OVER (PARTITION BY user_id ORDER BY current_stock DESC, sku)::INTEGER AS by_stock_desc
FROM products
"""


def sorted_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """The inventory screen's stock list in each of its four sort orders."""
    return catalog.sorted_inventory(Tables(spark, root).products)


def sorted_suppliers_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.sorted_suppliers(read_table(spark, root, "suppliers"))


def catalog_export_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quoted CSV export of the catalog, one file per tenant with products."""
    rows = catalog.export_rows(read_table(spark, root, "products"))
    sinks.write_quoted_csv(rows, out or run_dir(spark, "catalog_export"),
                           header=catalog.EXPORT_HEADER, order=["sku"])
    return rows
