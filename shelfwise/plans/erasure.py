"""The job that removes closed and vanished tenants from all tables at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import erasure as E
from shelfwise.session import folder_names, run_dir
from shelfwise.sources import sinks
from shelfwise.sources.tables import Tables, table_path

NAMES = ("tenants", "purchase_order_items", *E.OWNED)

TENANT_ERASURE_SQL = """
WITH owned AS (
  SELECT user_id, 'products' AS t FROM products UNION ALL SELECT user_id, 'suppliers' FROM suppliers
  UNION ALL SELECT user_id, 'orders' FROM purchase_orders UNION ALL SELECT user_id, 'sales' FROM sales_transactions
  UNION ALL SELECT user_id, 'movements' FROM stock_movements UNION ALL SELECT user_id, 'alerts' FROM product_alerts
  UNION ALL SELECT o.user_id, 'order_lines' FROM purchase_order_items i JOIN purchase_orders o ON o.id = i.po_id),
due AS (SELECT id AS user_id FROM tenants WHERE NOT is_active
        UNION SELECT user_id FROM owned WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM tenants WHERE id IS NOT NULL)),
judged AS (SELECT user_id, EXISTS (SELECT 1 FROM suppliers s JOIN purchase_orders o ON o.supplier_id = s.id
                                   WHERE s.user_id = due.user_id AND o.user_id <> due.user_id) AS blocked FROM due)
SELECT j.user_id, CASE WHEN j.blocked THEN 'blocked' ELSE 'erased' END AS outcome,
       COUNT(*) FILTER (WHERE t = 'products') AS products, COUNT(*) FILTER (WHERE t = 'suppliers') AS suppliers,
       COUNT(*) FILTER (WHERE t = 'orders') AS orders, COUNT(*) FILTER (WHERE t = 'order_lines') AS order_lines,
       COUNT(*) FILTER (WHERE t = 'sales') AS sales, COUNT(*) FILTER (WHERE t = 'movements') AS movements,
       COUNT(*) FILTER (WHERE t = 'alerts') AS alerts
FROM judged j LEFT JOIN owned o ON o.user_id = j.user_id AND NOT j.blocked GROUP BY j.user_id, j.blocked
"""


def latest_root(spark: SparkSession, out: str, root: str) -> str:
    """The folder with the tables that the last finished run left in ``out``, or ``root`` before the first."""
    runs = sorted((int(name.split("=")[1]) for name in folder_names(spark, out) if name.startswith("run=")), reverse=True)
    return next((f"{out}/run={n}" for n in runs if "_SUCCESS" in folder_names(spark, f"{out}/run={n}/erased_tenants")), root)


def tenant_erasure_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove tenants that are due from all tables; returns one row for each, also for those that must stay.

    All eight tables are written to a new folder, which serves as the ``root`` of other jobs.
    The list of erased tenants is written there last and makes the run count, so no failure
    leaves a tenant erased from some tables only. The next run with the same ``out`` starts
    from there.
    """
    out = out or run_dir(spark, "tenant_erasure")
    source = Tables(spark, latest_root(spark, out, root))
    tables = {name: source.read(name) for name in NAMES}
    folder = f"{out}/run={1 + max((int(n.split('=')[1]) for n in folder_names(spark, out) if n.startswith('run=')), default=0)}"
    plan = sinks.stored(E.plan_erasure(tables), f"{folder}/plan")
    for name, kept in E.without_tenants(tables, plan.where(F.col("outcome") == "erased")).items():
        sinks.write_table(kept, table_path(folder, name))
    return sinks.stored(plan, f"{folder}/erased_tenants")
