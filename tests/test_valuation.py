"""Repaired sales keep every row and need no second repair."""

from shelfwise.operators import valuation as V


def test_repair_replaces_only_clear_cases(spark):
    products = spark.createDataFrame([(1, "Ab-1"), (1, "x"), (1, "X"), (2, "ab-2")], "user_id long, sku string")
    # product ids misspelt for the test
    sales = spark.createDataFrame(
        [(1, 1, " AB-1", 2), (2, 1, " AB-1", 2), (3, 1, "X ", 1), (4, 1, "X", 1), (5, 1, "ab-2", 4), (6, 2, "ab-2", 4)],
        "transaction_id long, user_id long, product_id string, quantity int")
    unknown = V.unknown_sales_ids(sales, products)
    assert {(r.product_id, r.outcome, r.sku, r.sales, r.units) for r in unknown.collect()} == {
        (" AB-1", "repaired", "Ab-1", 2, 4), ("X ", "ambiguous", None, 1, 1), ("ab-2", "unknown", None, 1, 4)}
    fixed = V.repair_sales(sales, unknown)
    assert fixed.columns == sales.columns
    assert [r.product_id for r in fixed.orderBy("transaction_id").collect()] == ["Ab-1", "Ab-1", "X ", "X", "ab-2", "ab-2"]
    assert V.unknown_sales_ids(fixed, products).where("outcome = 'repaired'").isEmpty()
