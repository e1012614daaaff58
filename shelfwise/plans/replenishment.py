"""Jobs on purchasing, the age of stock and times without stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.expressions import AS_OF
from shelfwise.operators import events as ev
from shelfwise.operators import replenishment as R
from shelfwise.session import run_dir
from shelfwise.sources import sinks
from shelfwise.sources.tables import Tables

PURCHASE_PLAN_SQL = """
WITH sold AS (SELECT user_id, product_id AS sku, SUM(quantity) AS sold FROM sales_transactions
              WHERE "timestamp" >= TIMESTAMP '2026-06-03 00:00:00' GROUP BY 1, 2 HAVING SUM(quantity) > 0),
coming AS (SELECT o.user_id, i.sku, SUM(i.quantity) AS coming FROM purchase_order_items i
           JOIN purchase_orders o ON o.id = i.po_id WHERE o.status = 'pending' GROUP BY 1, 2),
placed AS (SELECT o.user_id, i.sku, s.id AS supplier_id, s.lead_time_days,
                  ROW_NUMBER() OVER (PARTITION BY o.user_id, i.sku ORDER BY o.created_at DESC NULLS LAST, o.id DESC) AS k
           FROM purchase_order_items i JOIN purchase_orders o ON o.id = i.po_id
           JOIN suppliers s ON s.id = o.supplier_id AND s.user_id = o.user_id),
short AS (SELECT p.user_id, p.sku, l.supplier_id, COALESCE(c.coming, 0)::BIGINT AS on_order, ((s.sold + 1) // 2)::BIGINT AS quantity,
                 p.cost_price AS unit_cost
          FROM products p JOIN tenants t ON t.id = p.user_id AND t.is_active
          JOIN sold s ON s.user_id = p.user_id AND s.sku = p.sku
          LEFT JOIN coming c ON c.user_id = p.user_id AND c.sku = p.sku
          LEFT JOIN placed l ON l.user_id = p.user_id AND l.sku = p.sku AND l.k = 1
          WHERE (p.current_stock + COALESCE(c.coming, 0)) * 280 < s.sold * COALESCE(l.lead_time_days, 7) * 11)
SELECT user_id, sku, supplier_id, on_order, quantity, unit_cost, (quantity * unit_cost)::DECIMAL(38,2) AS line_total,
       CASE WHEN supplier_id IS NOT NULL
            THEN SUM(quantity * unit_cost) OVER (PARTITION BY user_id, supplier_id) END::DECIMAL(38,2) AS order_total
FROM short
"""


def purchase_plan_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Products to buy now. Writes the draft orders, their lines, and apart from them the lines without a supplier."""
    t, base = Tables(spark, root), out or run_dir(spark, "purchase_plan")
    plan = sinks.stored(R.purchase_plan(t.products, t.tenants, t.sales_transactions, t.purchase_orders, t.purchase_order_items, t.suppliers), f"{base}/plan")
    orders = sinks.stored(R.draft_orders(plan), f"{base}/draft_orders")
    sinks.write_table(plan.where("supplier_id is not null"), f"{base}/draft_order_lines")
    sinks.write_table(plan.where("supplier_id is null"), f"{base}/without_supplier")
    return plan.join(orders.drop("lines"), ["user_id", "supplier_id"], "left").select(*plan.columns, "order_total")


STOCK_AGEING_SQL = """
WITH receipts AS (
  SELECT p.user_id, p.sku, m.quantity, date_diff('day', CAST(m.created_at AS DATE), DATE '2026-07-01') AS age,
         p.current_stock - COALESCE(SUM(m.quantity) OVER (PARTITION BY p.user_id, p.sku ORDER BY m.created_at DESC NULLS LAST, m.id DESC
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS open
  FROM products p JOIN stock_movements m ON m.user_id = p.user_id AND m.sku = p.sku AND m.quantity > 0),
held AS (SELECT user_id, sku, age, GREATEST(0, LEAST(quantity, open)) AS units FROM receipts),
aged AS (SELECT p.user_id, p.sku, p.current_stock, p.cost_price,
                COALESCE(SUM(h.units) FILTER (WHERE h.age <= 30), 0)::BIGINT AS units_30,
                COALESCE(SUM(h.units) FILTER (WHERE h.age BETWEEN 31 AND 60), 0)::BIGINT AS units_60,
                COALESCE(SUM(h.units) FILTER (WHERE h.age BETWEEN 61 AND 90), 0)::BIGINT AS units_90,
                COALESCE(SUM(h.units) FILTER (WHERE h.age > 90), 0)::BIGINT AS units_older
         FROM products p LEFT JOIN held h ON h.user_id = p.user_id AND h.sku = p.sku WHERE p.current_stock > 0 GROUP BY ALL)
SELECT user_id, sku, units_30, units_60, units_90, units_older,
       (current_stock - units_30 - units_60 - units_90 - units_older)::BIGINT AS units_unknown,
       (units_older * cost_price)::DECIMAL(38,2) AS older_value
FROM aged
"""


def stock_ageing_job(spark: SparkSession, root: str) -> DataFrame:
    """How long the stock on hand has been lying, per product."""
    t = Tables(spark, root)
    return R.stock_ageing(t.products, t.stock_movements, AS_OF.date())


def stockout_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    """Every period without stock in the event feed, per product, with the sales and units that found none."""
    t = Tables(spark, root)
    ledger = ev.stock_ledger(ev.prepared_events(t.stock_events), t.products, order=["seq", "received_at"])
    return R.stockout_episodes(ledger, t.products)
