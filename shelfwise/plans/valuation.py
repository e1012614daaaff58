"""Jobs on margins, past stock and sales whose product ids miss the catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import valuation as V
from shelfwise.session import run_dir
from shelfwise.sources import sinks
from shelfwise.sources.tables import Tables

MONTHLY_MARGIN_SQL = """
SELECT s.user_id, CAST(date_trunc('month', s."timestamp") AS DATE) AS month,
       COALESCE(trim(lower(p.category), ' '), 'other') AS category,
       SUM(s.quantity)::BIGINT AS units,
       COALESCE(SUM(s.quantity) FILTER (WHERE p.sku IS NULL), 0)::BIGINT AS unpriced_units,
       COALESCE(SUM(s.quantity * p.sell_price), 0)::DECIMAL(38,2) AS revenue,
       COALESCE(SUM(s.quantity * p.cost_price), 0)::DECIMAL(38,2) AS cost,
       COALESCE(SUM(s.quantity * (p.sell_price - p.cost_price)), 0)::DECIMAL(38,2) AS margin
FROM sales_transactions s LEFT JOIN products p ON p.user_id = s.user_id AND p.sku = s.product_id
GROUP BY 1, 2, 3
"""


def monthly_margin_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost and margin per tenant, month and category."""
    t = Tables(spark, root)
    return V.monthly_margin(t.sales_transactions, t.products)


STOCK_HISTORY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS ds FROM range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY) r(d)),
moved AS (SELECT user_id, sku, CAST(created_at AS DATE) AS ds, SUM(quantity) AS net
          FROM stock_movements WHERE created_at IS NOT NULL GROUP BY 1, 2, 3),
closing AS (
  SELECT p.user_id, d.ds, p.sku, p.cost_price, p.current_stock - COALESCE(SUM(m.net), 0) AS stock
  FROM products p CROSS JOIN days d
  LEFT JOIN moved m ON m.user_id = p.user_id AND m.sku = p.sku AND m.ds > d.ds
  GROUP BY p.user_id, d.ds, p.sku, p.cost_price, p.current_stock)
SELECT user_id, ds, SUM(stock)::BIGINT AS units, SUM(stock * cost_price)::DECIMAL(38,2) AS stock_value,
       COUNT(*) FILTER (WHERE stock <= 0) AS out_of_stock
FROM closing GROUP BY 1, 2
"""


def stock_history_job(spark: SparkSession, root: str, first: dt.date = dt.date(2026, 1, 1),
                      last: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Closing stock of every past day per tenant."""
    t = Tables(spark, root)
    return V.stock_history(t.products, t.stock_movements, first, last)


SALES_SKU_REPAIR_SQL = """
WITH sold AS (SELECT user_id, product_id, COUNT(*) AS sales, SUM(quantity)::BIGINT AS units
              FROM sales_transactions GROUP BY 1, 2),
unknown AS (SELECT * FROM sold s WHERE NOT EXISTS
            (SELECT 1 FROM products p WHERE p.user_id = s.user_id AND p.sku = s.product_id))
SELECT u.user_id, u.product_id,
       CASE COUNT(p.sku) WHEN 0 THEN 'unknown' WHEN 1 THEN 'repaired' ELSE 'ambiguous' END AS outcome,
       CASE WHEN COUNT(p.sku) = 1 THEN MIN(p.sku) END AS sku, u.sales, u.units
FROM unknown u LEFT JOIN products p
  ON p.user_id = u.user_id AND trim(lower(p.sku), ' ') = trim(lower(u.product_id), ' ')
GROUP BY u.user_id, u.product_id, u.sales, u.units
"""


def sales_sku_repair_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ids that miss the catalog and what became of them; the sales table is written with repaired ids."""
    t = Tables(spark, root)
    base = out or run_dir(spark, "sales_sku_repair")
    unknown = sinks.stored(V.unknown_sales_ids(t.sales_transactions, t.products), f"{base}/unknown_ids")
    sinks.write_table(V.repair_sales(t.sales_transactions, unknown), f"{base}/sales_transactions")
    return unknown
