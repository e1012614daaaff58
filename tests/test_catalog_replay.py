"""The catalog request replay equals a request-by-request loop over the same log."""

import datetime as dt
import json

import pandas as pd
import pytest

from shelfwise.operators import catalog_log as CL
from shelfwise.sources.tables import SCHEMAS, Tables
from tests.conftest import data_root

REQUIRED = ("sku", "product_name", "cost_price", "sell_price")


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _ok(item):
    return isinstance(item, dict) and all(
        (_num(item.get(k)) if k.endswith("price") else isinstance(item.get(k), str)) for k in REQUIRED)


def loop_replay(root, csv_rows):
    """Plain replay of creates, bulk and CSV imports, edits and deletes; returns (keys, outcomes)."""
    prods = pd.read_parquet(f"{root}/products.parquet")
    state = {}
    for r in prods.itertuples():
        state.setdefault(r.user_id, {})[r.sku] = {"current_stock": r.current_stock, "product_name": r.product_name}
    req = pd.read_parquet(f"{root}/change_requests.parquet").sort_values("request_id")
    csv_by_req = {}
    for r in csv_rows:
        csv_by_req.setdefault(r.request_id, []).append(r)
    outcomes = {}
    for r in req.itertuples():
        cat = state.setdefault(r.user_id, {})
        try:
            o = json.loads(r.payload)
        except (TypeError, ValueError):
            o = None
        if r.kind == "product_create":
            if not _ok(o):
                outcomes[(r.request_id, 1)] = "invalid"
            elif o["sku"] in cat:
                outcomes[(r.request_id, 1)] = "duplicate"
            else:
                cat[o["sku"]] = {"current_stock": o.get("current_stock") or 0, "product_name": o["product_name"]}
                outcomes[(r.request_id, 1)] = "inserted"
        elif r.kind == "product_bulk":
            items = o.get("products") if isinstance(o, dict) else None
            if items == []:
                continue
            if not isinstance(items, list) or not all(_ok(i) for i in items):
                for i in range(max(len(items) if isinstance(items, list) else 0, 1)):
                    outcomes[(r.request_id, i + 1)] = "invalid"
                continue
            skip = o.get("skip_duplicates", True)
            skip = True if skip is None else skip
            if not skip:
                seen, dup = set(), False
                for i in items:
                    dup = dup or i["sku"] in cat or i["sku"] in seen
                    seen.add(i["sku"])
                if dup:
                    for k in range(len(items)):
                        outcomes[(r.request_id, k + 1)] = "aborted"
                    continue
            for k, i in enumerate(items, start=1):
                if i["sku"] in cat:
                    outcomes[(r.request_id, k)] = "skipped"
                else:
                    cat[i["sku"]] = {"current_stock": i.get("current_stock") or 0,
                                     "product_name": i["product_name"]}
                    outcomes[(r.request_id, k)] = "inserted"
        elif r.kind == "product_csv":
            for row in csv_by_req.get(r.request_id, []):
                if row.sku in cat:
                    outcomes[(r.request_id, row.line)] = "skipped"
                else:
                    cat[row.sku] = {"current_stock": row.current_stock or 0, "product_name": row.product_name}
                    outcomes[(r.request_id, row.line)] = "inserted"
        elif r.kind == "product_update":
            ok = _ok(o) and isinstance(o.get("current_stock"), int) and isinstance(o.get("min_stock_level"), int)
            if ok and o["sku"] in cat:
                cat[o["sku"]] = {"current_stock": o["current_stock"], "product_name": o["product_name"]}
                outcomes[(r.request_id, 1)] = "updated"
            else:
                outcomes[(r.request_id, 1)] = "not_found" if ok else "invalid"
        elif r.kind == "product_delete":
            sku = o.get("sku") if isinstance(o, dict) else None
            if isinstance(sku, str) and sku in cat:
                del cat[sku]
                outcomes[(r.request_id, 1)] = "deleted"
            else:
                outcomes[(r.request_id, 1)] = "not_found" if isinstance(sku, str) else "invalid"
    keys = {(u, s): (v["current_stock"], v["product_name"]) for u, c in state.items() for s, v in c.items()}
    return keys, outcomes


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_changes_loop(spark, scale):
    root = data_root(scale)
    t = Tables(spark, root)
    csv_rows = CL.read_product_csv(t.change_requests).collect()
    want_keys, want_out = loop_replay(root, csv_rows)
    kinds = {"product_create", "product_bulk", "product_csv", "product_update", "product_delete"}
    final, outcomes = CL.replay_catalog(t.products, t.change_requests, kinds)
    got_keys = {(r.user_id, r.sku): (r.current_stock, r.product_name) for r in final.collect()}
    assert got_keys == want_keys
    got_out = {(r.request_id, r.position): r.outcome for r in outcomes.collect()}
    assert got_out == want_out



def test_csv_files_match_upload_parsing(spark, tmp_path):
    from shelfwise.sources.external import read_product_csv_files

    # a made-up upload with CRLF endings, a blank line, quoted commas, padding and bad numbers
    text = ('sku,product_name,category,warehouse,cost_price,sell_price,current_stock,min_stock_level\r\n'
            ' A-1 , "Tea, green" ,Drinks,, 1.50,2.5,12abc,3\r\n'
            '\r\n'
            ',no sku,,,1,1,1,1\r\n'
            'B-2,"Say ""hi""",,,1.234,2,7\r\n')
    f = tmp_path / "upload.csv"
    f.write_bytes(text.encode())
    rows = read_product_csv_files(spark, str(f), 4).orderBy("line").collect()
    assert [(r.line, r.sku, r.product_name) for r in rows] == [(1, "A-1", "Tea, green"), (3, "B-2", 'Say "hi"')]
    a, b = rows
    assert (str(a.cost_price), str(a.sell_price), a.current_stock, a.min_stock_level) == ("1.50", "2.50", None, 3)
    assert (a.warehouse, b.cost_price, b.current_stock, b.min_stock_level) == ("", None, 7, None)


def test_only_linked_imports_replay_together(spark):
    chain = [(1, i, sku) for i in range(30) for sku in (f"S{i}", f"S{i + 1}")]
    imports = spark.createDataFrame([*chain, (1, 90, "A"), (1, 90, "B"), (2, 91, "S3"), (2, 91, "A")], "user_id long, request_id long, sku string")
    groups = {}
    for r in CL.coupled_skus(imports).collect():
        groups.setdefault(r.together, set()).add((r.user_id, r.sku))
    assert sorted(groups.values(), key=len) in ([{(1, "A"), (1, "B")}, {(2, "S3"), (2, "A")}, {(1, f"S{i}") for i in range(31)}],
                                                [{(2, "S3"), (2, "A")}, {(1, "A"), (1, "B")}, {(1, f"S{i}") for i in range(31)}])


def test_a_bulk_request_without_items_gives_no_outcome(spark):
    # Payloads made up for the test.
    when = dt.datetime(2026, 5, 1)
    requests = spark.createDataFrame([(1, 1, "product_bulk", when, '{"products": []}'), (2, 1, "product_bulk", when, '{"products": 5}'), (3, 1, "product_bulk", when, "{")],
                                     SCHEMAS["change_requests"])
    _, outcomes = CL.replay_catalog(spark.createDataFrame([], SCHEMAS["products"]), requests, {"product_bulk"})
    assert sorted((r.request_id, r.position, r.outcome) for r in outcomes.collect()) == [(2, 1, "invalid"), (3, 1, "invalid")]
