"""Rules from combinations of products against a plain search over small made-up baskets."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import baskets as B
from shelfwise.operators import bundles


def plain_rules(rows, support_inv):
    by_tenant = defaultdict(list)
    for tenant, _, products in rows:
        by_tenant[tenant].append(frozenset(products))
    rules = set()
    for tenant, sets in by_tenant.items():
        total = len(sets)
        closed = set(sets)
        while more := {a & b for a in closed for b in set(sets)} - closed:
            closed |= more
        count = lambda x: sum(x <= s for s in sets)
        for bundle in closed:
            n = count(bundle)
            if len(bundle) < 3 or n * support_inv < total:
                continue
            for b in bundle:
                given = count(bundle - {b})
                if n * 5 > given and n * total >= given * count({b}):
                    rules.add((tenant, tuple(sorted(bundle - {b})), b, n, round(n / total, 9), round(n / given, 9), round(n / given * total / count({b}), 9)))
    return rules


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    names = [f"P-{i}" for i in range(14)] + ["é", "a,b"]
    rows = []
    for tenant, size in ((1, 120), (2, 40), (3, 1), (4, 3)):
        for i in range(size):
            products = set(draw.choices(names, weights=range(1, 17), k=draw.randrange(1, 7)))
            if draw.random() < 0.3:
                products |= {"P-1", "P-2", "P-3", "é"}
            rows.append((tenant, dt.datetime(2026, 5, 1) + dt.timedelta(minutes=5 * i), sorted(products)))
    return rows


@pytest.mark.parametrize("support_inv, entries", [(1000, 10_000), (20, 5)])
def test_rules_equal_a_plain_search(spark, rows, support_inv, entries):
    baskets = spark.createDataFrame(rows, "user_id long, bin_start timestamp_ntz, products array<string>")
    got = bundles.multi_product_rules(baskets, support_inv, entries=entries).collect()
    found = {(r.user_id, tuple(r.antecedents), r.consequent, r.baskets, round(r.support, 9), round(r.confidence, 9), round(r.lift, 9)) for r in got}
    assert len(found) == len(got) and found == plain_rules(rows, support_inv) and len(got) > 50


def test_long_rules_are_shown_with_names(spark, rows):
    baskets = spark.createDataFrame(rows, "user_id long, bin_start timestamp_ntz, products array<string>").where("user_id = 1")
    rules = bundles.multi_product_rules(baskets, 10).where(F.array_contains("antecedents", "é") & (F.size("antecedents") == 3))
    rules = rules.select("user_id", F.monotonically_increasing_id().alias("rank"), F.array_join("antecedents", ",").alias("antecedents"),
                         F.col("consequent").alias("consequents"), "confidence")
    products = spark.createDataFrame([(1, "P-1", "Tea"), (1, "é", "Milk")], "user_id long, sku string, product_name string")
    shown = {(r.antecedent_names, r.consequent_names) for r in B.rules_with_names(rules, products).collect()}
    assert ("Tea, P-2, Milk", "P-3") in shown


def test_no_baskets(spark):
    assert bundles.multi_product_rules(spark.createDataFrame([], "user_id long, bin_start timestamp_ntz, products array<string>")).count() == 0
