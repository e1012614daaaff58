"""Set-based request merges equal a request-by-request loop over the same log."""

import json

import pandas as pd
import pytest

from shelfwise.operators import alerts as AL
from shelfwise.operators import changes as C
from shelfwise.sources.tables import Tables
from tests.conftest import data_root


def _load(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


def _payloads(root, kind):
    req = _load(root, "change_requests")
    req = req[req.kind == kind].sort_values("request_id")
    out = []
    for r in req.itertuples():
        try:
            o = json.loads(r.payload)
        except (TypeError, ValueError):
            o = None
        out.append((r.request_id, r.user_id, o if isinstance(o, dict) else None))
    return out


def _int(o, k):
    v = (o or {}).get(k)
    return v if isinstance(v, int) and not isinstance(v, bool) else None


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_adjust_stock_loop(spark, scale):
    root = data_root(scale)
    t = Tables(spark, root)
    got = {r.request_id: (r.outcome, r.delta, r.new_stock)
           for r in C.adjust_stock(t.products, t.tenants, t.change_requests)[0].collect()}
    prods = _load(root, "products")
    stock = prods.groupby(["user_id", "sku"]).current_stock.min().to_dict()
    for rid, user, o in _payloads(root, "stock_adjustment"):
        sku = (o or {}).get("sku")
        mt = (o or {}).get("movement_type")
        q = _int(o, "quantity")
        if o is None or not isinstance(sku, str) or not isinstance(mt, str) or q is None \
                or not isinstance(o.get("note"), str):
            assert got[rid][0] == "invalid"
            continue
        if (user, sku) not in stock:
            assert got[rid][0] == "unknown_sku"
            continue
        d = q if mt in ("in", "return") else -q
        new = stock[(user, sku)] + d
        if new < 0:
            assert got[rid][0] == "negative_stock"
        else:
            stock[(user, sku)] = new
            assert got[rid] == ("accepted", d, new)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dismiss_loop(spark, scale):
    root = data_root(scale)
    t = Tables(spark, root)
    got = {r.request_id: r.outcome for r in AL.dismiss_alerts(t.product_alerts, t.change_requests)[0].collect()}
    alerts = _load(root, "product_alerts")
    active = {(r.id, r.user_id): bool(r.is_active) for r in alerts.itertuples() if r.is_active is not None}
    for rid, user, o in _payloads(root, "alert_dismiss"):
        key = (_int(o, "alert_id"), user)
        if active.get(key):
            active[key] = False
            assert got[rid] == "dismissed"
        else:
            assert got[rid] == "not_found"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delete_suppliers_loop(spark, scale):
    root = data_root(scale)
    t = Tables(spark, root)
    got = {r.request_id: r.outcome
           for r in C.delete_suppliers(t.suppliers, t.purchase_orders, t.change_requests)[0].collect()}
    sup = _load(root, "suppliers").groupby("id").user_id.first().to_dict()
    used = set(_load(root, "purchase_orders").supplier_id)
    for rid, user, o in _payloads(root, "supplier_delete"):
        sid = _int(o, "supplier_id")
        if sid in sup and sup[sid] == user:
            if sid in used:
                assert got[rid] == "in_use"
            else:
                del sup[sid]
                assert got[rid] == "deleted"
        else:
            assert got[rid] == "not_found"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_receive_orders_loop(spark, scale):
    root = data_root(scale)
    t = Tables(spark, root)
    got = {r.request_id: (r.outcome, r.lines) for r in C.receive_purchase_orders(
        t.purchase_orders, t.purchase_order_items, t.products, t.tenants, t.change_requests)[0].collect()}
    orders = _load(root, "purchase_orders").groupby("id").agg({"user_id": "first", "status": "first"})
    status = {i: (r.user_id, r.status) for i, r in orders.iterrows()}
    lines = _load(root, "purchase_order_items").groupby("po_id").size().to_dict()
    for rid, user, o in _payloads(root, "po_receive"):
        pid = _int(o, "po_id")
        if pid not in status or status[pid][0] != user:
            assert got[rid][0] == "not_found"
        elif status[pid][1] != "pending":
            assert got[rid] == ("not_pending", 0)
        else:
            status[pid] = (user, "received")
            assert got[rid] == ("received", lines.get(pid, 0))
