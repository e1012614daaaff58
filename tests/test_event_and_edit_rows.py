"""Ledger rows of events, rejected messages and catalog edits against plain loops."""

import json
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shelfwise.operators import events as ev
from shelfwise.operators.changes import update_products
from shelfwise.plans import events as jobs
from shelfwise.sources.tables import SCHEMAS, Tables


def test_movements_of_events(spark, small_root):
    t = Tables(spark, small_root)
    names = {(p.user_id, p.sku): p.product_name for p in t.products.collect()}
    expected = {}
    for e in ev.prepared_events(t.stock_events).where("kind in ('sale', 'restock')").collect():
        if (e.user_id, e.product_id) in names:
            sale = e.kind == "sale"
            expected[e.seq] = (e.user_id, e.product_id, names[e.user_id, e.product_id], "out" if sale else "in", -e.quantity if sale else e.quantity, e.event_time)
    got = jobs.event_movements_job(spark, small_root).collect()
    assert {r.seq: (r.user_id, r.sku, r.product_name, r.movement_type, r.quantity, r.created_at) for r in got} == expected
    assert len(got) == len(expected) > 0


def test_rejected_messages_are_kept_as_received(spark, small_root, tmp_path):
    out = str(tmp_path / "rejected")
    got = jobs.rejected_events_job(spark, small_root, out)
    raw = {(r.seq, r.received_at, r.value) for r in Tables(spark, small_root).stock_events.collect()}
    judged = jobs.validate_stock_events_job(spark, small_root).where("not is_valid")
    assert {(r.seq, r.reject_reason) for r in got.collect()} == {(r.seq, r.reject_reason) for r in judged.collect()}
    assert got.count() == spark.read.parquet(out).count() > 0
    assert {(r.seq, r.received_at, r.value) for r in got.collect()} <= raw


@pytest.mark.parametrize("known", [True, False])
def test_the_last_valid_edit_counts(spark, small_root, known):
    product = Tables(spark, small_root).products.limit(1).collect()[0]
    fields = {"sku": product.sku if known else "no such product", "product_name": "New", "category": "Toys", "warehouse": None, "cost_price": 1.005, "sell_price": "x",
              "current_stock": 5, "min_stock_level": 2, "description": "made up"}
    edits = [{**fields, "sell_price": 3, "product_name": "First"}, {**fields, "sell_price": 2.5}, fields, {**fields, "sell_price": 9, "sku": None}]
    log = [(i, product.user_id, "product_update", product.updated_at, json.dumps(e)) for i, e in enumerate(edits)]
    log += [(9, product.user_id + 1, "product_update", None, json.dumps(edits[0])), (10, product.user_id, "product_update", None, "{")]
    products = spark.createDataFrame([product], SCHEMAS["products"])
    got = update_products(products, spark.createDataFrame(log, SCHEMAS["change_requests"])).collect()
    if not known:
        assert got == [product]
        return
    [row] = got
    cents = Decimal("1.005").quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert (row.product_name, row.category, row.warehouse, row.cost_price, row.sell_price, row.current_stock, row.min_stock_level, row.description) == (
        "New", "Toys", None, cents, Decimal("2.50"), 5, 2, "made up")
    assert row.created_at == product.created_at
