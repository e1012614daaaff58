"""Change jobs leave whole tables, with new rows under ids of their own."""

import pytest

from shelfwise.plans import changes
from shelfwise.sources.tables import read_table


@pytest.mark.parametrize("job, accepted, folder, table", [
    (changes.adjust_stock_job, "accepted", "stock_movements", "stock_movements"),
    (changes.create_purchase_orders_job, "created", "purchase_orders", "purchase_orders"),
])
def test_new_rows_are_appended(spark, small_root, tmp_path, job, accepted, folder, table):
    outcomes = job(spark, small_root, str(tmp_path / "out")).where(f"outcome = '{accepted}'").count()
    before, after = read_table(spark, small_root, table), spark.read.parquet(str(tmp_path / "out" / folder))
    assert outcomes and after.count() == before.count() + outcomes
    assert after.select("id").distinct().count() == after.count()
    assert before.exceptAll(after.select(before.columns)).isEmpty()


def test_received_lines_and_new_order_lines(spark, small_root, tmp_path):
    received = changes.receive_purchase_orders_job(spark, small_root, str(tmp_path / "a")).where("outcome = 'received'")
    before, after = read_table(spark, small_root, "stock_movements"), spark.read.parquet(str(tmp_path / "a" / "stock_movements"))
    assert after.count() == before.count() + (received.agg({"lines": "sum"}).first()[0] or 0)
    changes.create_purchase_orders_job(spark, small_root, str(tmp_path / "b"))
    lines = spark.read.parquet(str(tmp_path / "b" / "purchase_order_items"))
    assert lines.select("id").distinct().count() == lines.count()


def test_suppliers_stay(spark, small_root, tmp_path):
    new = changes.add_suppliers_job(spark, small_root, str(tmp_path / "out")).count()
    before, after = read_table(spark, small_root, "suppliers"), spark.read.parquet(str(tmp_path / "out"))
    assert new and after.count() == before.count() + new == after.select("id").distinct().count()
