"""External sync rules on small hand-built tables (made-up tenants, SKUs and connections)."""

import datetime as dt
import json
from decimal import Decimal

from shelfwise.operators import sync as S
from shelfwise.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 6, 1)


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i + 1, u, "connection_create", T0, json.dumps(p)) for i, (u, p) in enumerate(rows)],
        SCHEMAS["change_requests"])


def _conn(name, ok=True, host="h1", db_type="mysql"):
    # connection settings made up for the test
    return {"connection_name": name, "db_type": db_type, "db_host": host, "db_port": 3306, "db_name": "d",
            "test_ok": ok}


def test_sources_first_success_wins(spark):
    req = _requests(spark, [(1, _conn("a", ok=False)), (1, _conn("b")), (1, _conn("a", host="h2")),
                            (1, _conn("b", host="h3", db_type="postgres")), (2, _conn("x", ok=False))])
    rows = [tuple(r) for r in S.sync_sources(req).collect()]
    assert rows == [(1, "b", "mysql", "h3", 3306, "d", 2)]


def test_sales_and_inventory_merge(spark):
    sales = spark.createDataFrame(
        [(1, 1, "A", 2, T0), (2, 1, "B", 1, T0), (3, 2, "A", 5, T0), (4, 3, "C", 1, T0)],
        SCHEMAS["sales_transactions"])
    snap = spark.createDataFrame(
        [(1, 10, "A", 7, T0), (1, 11, None, 1, T0), (3, 12, "C", None, T0)], SCHEMAS["external_sales"])
    merged, bad = S.sync_sales(sales, snap)
    got = sorted((r.user_id, r.origin, r.source_id) for r in merged.collect())
    assert got == [(1, "external", 10), (2, "kept", 3), (3, "kept", 4)]
    assert sorted(r.id for r in bad.collect()) == [11, 12]

    # An id may repeat in a snapshot: the row that lacks a quantity is still set aside.
    twice = spark.createDataFrame([(1, 10, "A", 7, T0), (1, 10, "A", None, T0)], SCHEMAS["external_sales"])
    merged, bad = S.sync_sales(sales, twice)
    assert merged.where("origin = 'external'").count() == bad.count() == 1

    one, two = Decimal("1.00"), Decimal("2.00")
    cat = spark.createDataFrame(
        [(1, "A", "a", None, None, one, two, 5, 1, None, T0, T0),
         (1, "B", "b", None, None, one, two, 6, 1, None, T0, T0),
         (2, "A", "a2", None, None, one, two, 9, 1, None, T0, T0)], SCHEMAS["products"])
    inv = spark.createDataFrame([(1, "A", 40, T0), (1, "EXT-1", 3, T0), (2, "A", None, T0)],
                                SCHEMAS["external_inventory"])
    out, bad_inv = S.sync_inventory(cat, inv)
    got = sorted((r.user_id, r.sku, r.product_name, r.current_stock, r.origin) for r in out.collect())
    assert got == [(1, "A", "a", 40, "matched"), (1, "B", "b", 0, "zeroed"),
                   (1, "EXT-1", "Ext Prod EXT-1", 3, "added"), (2, "A", "a2", 9, "untouched")]
    assert bad_inv.count() == 1
