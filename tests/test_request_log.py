"""The request log gives the same tables in one run or several, and nothing twice."""

import json

import pytest

from shelfwise.plans.request_log import apply_request_log, request_log_replay_job
from shelfwise.sources.tables import SCHEMAS, Tables
from tests.conftest import data_root

COMPARED = {"products": None, "product_alerts": None, "suppliers": "id", "purchase_orders": "id",
            "stock_movements": "id", "purchase_order_items": ("id", "po_id")}


def contents(spark, run, name):
    df = Tables(spark, run).read(name)
    drop = COMPARED[name] or ()
    return sorted(map(repr, df.drop(*([drop] if isinstance(drop, str) else drop)).collect()))


@pytest.mark.parametrize("scale", ["odd"])
def test_cut_log_gives_the_same_tables(spark, tmp_path, scale):
    root = data_root(scale)
    log = Tables(spark, root).change_requests
    whole = apply_request_log(spark, root, log, str(tmp_path / "whole"))
    middle = log.approxQuantile("request_id", [0.5], 0.0)[0]
    apply_request_log(spark, root, log.where(log.request_id <= middle), str(tmp_path / "cut"))
    cut = apply_request_log(spark, root, log, str(tmp_path / "cut"))
    again = apply_request_log(spark, root, log, str(tmp_path / "cut"))
    for name in COMPARED:
        assert contents(spark, cut, name) == contents(spark, whole, name), name
        assert contents(spark, again, name) == contents(spark, cut, name), name


def test_requests_see_what_earlier_ones_left(spark, tmp_path):
    # requests made up for the test
    def order(supplier):
        return {"supplier_id": supplier, "items": [{"sku": "A", "qty": 2, "unit_price": 1.5}]}

    def adjust(kind, quantity, sku="N"):
        return {"sku": sku, "movement_type": kind, "quantity": quantity, "note": "n"}

    new = {"sku": "N", "product_name": "New", "cost_price": 1, "sell_price": 2, "current_stock": 5}
    requests = [("stock_adjustment", adjust("in", 1)), ("product_create", new), ("stock_adjustment", adjust("out", 4)),
                ("stock_adjustment", adjust("out", 4)), ("po_receive", {"po_id": 7}), ("stock_adjustment", adjust("out", 4)),
                ("po_create", order(1)), ("supplier_delete", {"supplier_id": 1}), ("supplier_delete", {"supplier_id": 2}),
                ("po_create", order(2)), ("po_receive", {"po_id": 7}), ("product_delete", {"sku": "N"}),
                ("product_create", new)]
    when = "timestamp_ntz'2026-06-01 10:00:00'"
    tables = {
        "change_requests": (f"request_id, 1L user_id, kind, {when} requested_at, payload", [
            (i, k, json.dumps(p)) for i, (k, p) in enumerate(requests, 1)], "request_id long, kind string, payload string"),
        "tenants": ("id, 'ann' username", [(1,)], "id long"),
        "suppliers": ("id, 1L user_id, 'S' supplier_name", [(1,), (2,)], "id long"),
        "purchase_orders": ("id, 1L user_id, 9L supplier_id, 'pending' status", [(7,)], "id long"),
        "purchase_order_items": ("id, 7L po_id, 'N' sku, 3 quantity, 1BD unit_price", [(1,)], "id long"),
        "products": ("1L user_id, sku, 'Old' product_name, 1 current_stock, 1BD cost_price, 1BD sell_price, 0 min_stock_level",
                     [("A",)], "sku string"),
        "stock_movements": ("id", [], "id long"), "product_alerts": ("id", [], "id long"),
    }
    for name, (columns, rows, schema) in tables.items():
        given = spark.createDataFrame(rows, schema).selectExpr(*columns.split(", "))
        empty = spark.createDataFrame([], SCHEMAS[name])
        typed = given.select(*[given[c].cast(SCHEMAS[name][c].dataType) for c in given.columns])
        empty.unionByName(typed, allowMissingColumns=True).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    rows = request_log_replay_job(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert {(r.sku, r.product_name, r.current_stock, r.movements) for r in rows} == {("A", "Old", 1, 0), ("N", "New", 5, 3)}
    done = spark.read.parquet(str(tmp_path / "out" / "run=1" / "request_outcomes.parquet")).orderBy("request_id").collect()
    assert [r.outcome for r in done] == [
        "unknown_sku", "inserted", "accepted", "negative_stock", "received", "accepted", "created", "in_use", "deleted",
        "unknown_supplier", "not_pending", "deleted", "inserted"]
