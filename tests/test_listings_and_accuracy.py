"""Sorted stock lists, the ledger by broker time, weighted accuracy and request outcomes."""

from collections import Counter, defaultdict

import pandas as pd
import pytest

from shelfwise.operators import events as ev
from shelfwise.plans import changes, demand, reports
from shelfwise.plans import events as jobs
from shelfwise.sources.tables import read_table


def test_sorted_inventory(spark, small_root):
    got = reports.sorted_inventory_job(spark, small_root).collect()
    by_tenant = defaultdict(list)
    for r in got:
        by_tenant[r.user_id].append(r)
    for rows in by_tenant.values():
        plain = lambda r: r.product_id.strip(" ").lower()
        for name, key, falls in (("by_id_asc", plain, False), ("by_id_desc", plain, True), ("by_stock_asc", lambda r: r.stock_level, False),
                                 ("by_stock_desc", lambda r: r.stock_level, True)):
            expected = sorted(sorted(rows, key=lambda r: r.product_id), key=key, reverse=falls)
            if falls:  # a reversed sort keeps ties in their order
                assert [key(r) for r in expected] == sorted(map(key, rows), reverse=True)
            assert [r[name] for r in expected] == list(range(1, len(rows) + 1))


def test_ledger_by_received_time(spark, small_root):
    raw = read_table(spark, small_root, "keyed_stock_events").dropDuplicates(["partition_no", "partition_offset"])
    events = ev.validate_events(ev.decode_events(raw)).where("kind in ('sale', 'restock')").collect()
    stock = {(p.user_id, p.sku): p.current_stock for p in read_table(spark, small_root, "products").collect()}
    expected = {}
    for e in sorted(events, key=lambda e: (e.received_at, e.partition_no, e.partition_offset)):
        key = (e.user_id, e.product_id)
        if key in stock:
            after = stock[key] + (e.quantity if e.kind == "restock" else -e.quantity)
            floored = e.kind == "sale" and after < 0
            stock[key] = max(0, after) if e.kind == "sale" else after
            expected[e.partition_no, e.partition_offset] = (stock[key], floored)
    got = {(r.partition_no, r.partition_offset): (r.stock_after, r.floored) for r in jobs.stock_ledger_by_received_time_job(spark, small_root).collect()}
    assert got and got == expected


def test_accuracy_weighs_series_by_units(spark):
    from shelfwise.operators import backtest

    pairs = spark.createDataFrame([(1, "A", 10.0), (1, "A", 0.0), (1, "B", 30.0), (1, "C", 5.0)], "user_id long, product_id string, actual double")
    mape = spark.createDataFrame([(1, "A", 40.0), (1, "B", 20.0), (1, "C", 7.0)], "user_id long, product_id string, mape double")
    mase = spark.createDataFrame([(1, "A", 2.0), (1, "B", None), (1, "C", None)], "user_id long, product_id string, mase double")
    products = spark.createDataFrame([(1, "A", "x"), (1, "B", "x")], "user_id long, sku string, category string")
    got = {r.category: (r.products, r.units_sold, r.weighted_mape, r.weighted_mase) for r in backtest.accuracy_by_category(pairs, mape, mase, products).collect()}
    assert got == {"x": (2, 40, pytest.approx(25.0), pytest.approx(2.0)), "Other": (1, 5, pytest.approx(7.0), None)}


def test_accuracy_job_covers_every_series(spark, small_root):
    got = demand.forecast_accuracy_by_category_job(spark, small_root).toPandas()
    assert got["products"].sum() == demand.forecast_mape_job(spark, small_root).count()
    assert not pd.DataFrame(got).duplicated(["user_id", "category"]).any()


def test_request_outcomes(spark, small_root):
    got = changes.catalog_changes_outcomes_job(spark, small_root).collect()
    assert got and max(Counter((r.request_id, r.position) for r in got).values()) == 1
    allowed = {"product_update": {"updated", "not_found", "invalid"}, "product_delete": {"deleted", "not_found", "invalid"}}
    created = {"inserted", "duplicate", "skipped", "aborted", "invalid"}
    assert all(r.outcome in allowed.get(r.kind, created) for r in got)


def test_summary_documents_are_written_per_tenant(spark, small_root, tmp_path):
    from shelfwise.plans.reports import summary_report_job

    rows = summary_report_job(spark, small_root, str(tmp_path / "out")).collect()
    for r in rows:
        (part,) = (tmp_path / "out" / "documents" / f"user_id={r.user_id}").glob("part-*")
        text = part.read_text()
        assert f"Units in stock: {r.total_units_in_stock}\n" in text
        assert all(f"({s.product_id}): {s.total_sold} units" in text for s in r.top_sellers)
        assert text.count("below the minimum") == len(r.top_shortages)
        assert ("No sales yet." in text) == (not r.top_sellers)
