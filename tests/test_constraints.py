"""Each declared rule fires on a hand-built violating row (made-up tenants and SKUs)."""

import datetime as dt
from decimal import Decimal

from shelfwise.operators.constraints import constraint_violations
from shelfwise.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)
D1 = Decimal("1.00")


def test_rules_fire(spark):
    def mk(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    tables = {
        "tenants": mk("tenants", [(1, "ann", None, True, T0), (2, "ann", None, True, T0)]),
        "products": mk("products", [(1, "A", "x" * 151, "c", "w", D1, D1, 1, 1, None, T0, T0),
                                    (1, "A", "ok", "c", "w", D1, D1, 1, 1, None, T0, T0),
                                    (9, "B", None, "c", "w", D1, D1, 1, 1, None, T0, T0)]),
        "suppliers": mk("suppliers", [(1, 1, "s", None, None, None, None, None, T0)]),
        "purchase_orders": mk("purchase_orders", [(1, 1, 1, "pending", D1, None, T0),
                                                  (2, 1, 77, "partial", D1, None, T0)]),
        "purchase_order_items": mk("purchase_order_items", [(1, 5, "A", 1, D1)]),
        "sales_transactions": mk("sales_transactions", [(1, 1, "A", 1, T0), (1, 1, "A", 2, T0)]),
        "stock_movements": mk("stock_movements", [(1, 1, "A", None, "x" * 31, 1, None, None, None, T0)]),
        "product_alerts": mk("product_alerts", [(1, 1, "A", "LOW_STOCK", "m", None, T0, True)]),
    }
    got = {(r.table_name, r.rule, r.column_name, r.row_key) for r in constraint_violations(tables).collect()}
    assert ("tenants", "unique", "username", "1") in got
    assert ("tenants", "unique", "username", "2") in got
    assert ("products", "primary_key", "user_id,sku", "1,A") in got
    assert ("products", "length", "product_name", "1,A") in got
    assert ("products", "foreign_key", "user_id", "9,B") in got
    assert ("products", "not_null", "product_name", "9,B") in got
    assert ("purchase_orders", "foreign_key", "supplier_id", "2") in got
    assert ("purchase_orders", "enum", "status", "2") in got
    assert ("purchase_order_items", "foreign_key", "po_id", "1") in got
    assert ("sales_transactions", "primary_key", "transaction_id", "1") in got
    assert ("stock_movements", "length", "movement_type", "1") in got
    assert not any(r[0] == "product_alerts" for r in got)
