"""Times without stock against a plain loop; drafts and erasure by what they leave behind."""

import shutil
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfwise.operators import events as ev
from shelfwise.operators import replenishment as R
from shelfwise.plans import erasure, replenishment
from shelfwise.sources.tables import Tables
from tests.oracle import rows_of, sql_rows


def episodes_by_loop(stock, events):
    """Episodes of one product as ``[started, ended, missed sales, missed units]``."""
    found = [[None, None, 0, 0]] if stock <= 0 else []
    for _, at, kind, quantity in sorted(events):
        before, stock = stock, max(0, stock - quantity) if kind == "sale" else stock + quantity
        if before > 0 >= stock:
            found.append([at, None, 0, 0])
        missed = max(0, quantity - max(0, before)) if kind == "sale" else 0
        if missed:
            found[-1][2] += 1
            found[-1][3] += missed
        if before <= 0 < stock:
            found[-1][1] = at
    return found


def test_stockout_episodes(spark, small_root):
    t = Tables(spark, small_root)
    products = t.products.withColumn("current_stock", F.expr("case when hash(sku) % 5 = 0 then -3 else current_stock % 40 end").cast("int"))
    events = ev.prepared_events(t.stock_events)
    history = defaultdict(list)
    for r in ev.applied_events(events, products).collect():
        history[r.user_id, r.product_id].append((r.seq, r.received_at, r.kind, r.quantity))
    expected = {}
    for p in products.collect():
        for i, e in enumerate(episodes_by_loop(p.current_stock, history[p.user_id, p.sku]), 1):
            expected[p.user_id, p.sku, i] = tuple(e)
    assert any(e[3] for e in expected.values()) and any(e[0] is None for e in expected.values())
    ledger = ev.stock_ledger(events, products, order=["seq", "received_at"])
    for chunk in (1 << 20, 50):
        got = R.stockout_episodes(ledger, products, chunk).collect()
        assert {tuple(r[:3]): tuple(r[3:]) for r in got} == expected and len(got) == len(expected)


def test_draft_orders_hold_every_line(spark, small_root, tmp_path):
    for name in ("tenants", "sales_transactions", "purchase_orders", "purchase_order_items", "suppliers"):
        shutil.copy(f"{small_root}/{name}.parquet", tmp_path)
    products = pq.read_table(f"{small_root}/products.parquet")
    stock = pa.array([i % 7 for i in range(len(products))], pa.int32())  # little stock, made up so that there is something to buy
    pq.write_table(products.set_column(products.column_names.index("current_stock"), "current_stock", stock), tmp_path / "products.parquet")
    root = str(tmp_path)
    plan = replenishment.purchase_plan_job(spark, root, f"{root}/out/plan")
    cols, expected = sql_rows(root, replenishment.PURCHASE_PLAN_SQL)
    assert plan.columns == cols and rows_of(plan) == expected
    lines, apart, orders = (spark.read.parquet(f"{root}/out/plan/{n}") for n in ("draft_order_lines", "without_supplier", "draft_orders"))
    assert lines.count() > 0 and apart.count() > 0 and lines.count() + apart.count() == len(expected)
    assert orders.agg(F.sum("order_total")).first()[0] == lines.agg(F.sum("line_total")).first()[0]
    assert orders.count() == lines.select("user_id", "supplier_id").distinct().count()


def test_erased_tenants_leave_no_rows(spark, small_root, tmp_path):
    out = str(tmp_path / "erasure")
    rows = {r.user_id: r for r in erasure.tenant_erasure_job(spark, small_root, out).collect()}
    gone = [i for i, r in rows.items() if r.outcome == "erased"]
    assert gone
    folder = erasure.latest_root(spark, out, small_root)
    before, after = Tables(spark, small_root), Tables(spark, folder)
    for name, column in erasure.E.OWNED.items():
        left = after.read(name)
        assert left.where(F.col("user_id").isin(gone)).count() == 0
        assert before.read(name).count() - left.count() == sum(r[column] for r in rows.values())
        assert left.exceptAll(before.read(name)).count() == 0
    assert before.purchase_order_items.count() - after.purchase_order_items.count() == sum(r.order_lines for r in rows.values())
    assert after.tenants.where(F.col("id").isin(gone)).count() == 0

    # A run that broke off before its last table doesn't count.
    after.tenants.limit(0).write.parquet(f"{out}/run=2/tenants.parquet")
    assert erasure.latest_root(spark, out, small_root) == folder
    again = erasure.tenant_erasure_job(spark, small_root, out).collect()
    assert {r.user_id for r in again} == set(rows) - set(gone)
