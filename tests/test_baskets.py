"""Baskets of a large tenant are made by many tasks, and their pairs need no more room than the basket."""

import re

from shelfwise.operators import baskets as B
from shelfwise.sources.tables import Tables


def test_sales_are_grouped_by_tenant_and_time(spark, small_root):
    t = Tables(spark, small_root)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = B.time_baskets(t.sales_transactions, t.tenants)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"hashpartitioning\(user_id#\d+L, bin_start", plan)


def test_pairs_of_frequent_products(spark):
    # made-up baskets of one tenant; with a support of a half, c is too rare
    rows = [(1, 1, ["a", "b", "c"]), (1, 2, ["a", "b"]), (1, 3, ["b", "d"]), (1, 4, ["a", "d"])]
    found = B.frequent_itemsets(spark.createDataFrame(rows, "user_id long, bin_start long, products array<string>"), 0.5).collect()
    assert {(*r["items"], r.n) for r in found} == {("a", 3), ("b", 3), ("d", 2), ("a", "b", 2)}


def test_tasks_that_count_pairs_grow_with_the_pairs(spark, monkeypatch):
    # one made-up basket of 100 products has 4,950 pairs
    baskets = spark.createDataFrame([(1, 1, [f"p{i:03}" for i in range(100)])], "user_id long, bin_start long, products array<string>")
    monkeypatch.setattr(B, "PAIRS_OF_A_TASK", 100, raising=False)
    found = B.frequent_itemsets(baskets)
    assert re.search(r"hashpartitioning\(user_id#\d+L, a#\d+L, b#\d+L, 50\)", found._jdf.queryExecution().executedPlan().toString())
    assert found.count() == 100 + 4950
