"""A keyed feed read in pieces gives the ledger of the whole feed."""

import pandas as pd
import pytest

from shelfwise.operators import events as ev
from shelfwise.plans.events import stock_ledger_by_received_time_job
from shelfwise.sources.tables import read_table, table_path
from shelfwise.streaming import ingest
from shelfwise.streaming.keyed_ledger import keyed_ledger_stream
from tests.oracle import rows_of


def test_partitions_read_at_different_speeds(spark, small_root, tmp_path):
    feed = pd.read_parquet(table_path(small_root, "keyed_stock_events"))
    folder = tmp_path / "feed"
    folder.mkdir()
    # Even partitions run ahead: each piece has more of them than of the odd ones.
    even = feed["partition_no"] % 2 == 0
    share = feed.groupby("partition_no").cumcount() / feed.groupby("partition_no")["value"].transform("size")
    piece = (share * 4).astype(int) + (~even).astype(int)
    products = read_table(spark, small_root, "products")
    want = stock_ledger_by_received_time_job(spark, small_root)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ck")
    for i in range(5):
        feed[piece == i].to_parquet(folder / f"part-{i}.parquet", index=False)
        if i:  # the first piece has even partitions only
            got = keyed_ledger_stream(spark, str(folder), products, out, ckpt, slack="40 days")
    assert rows_of(got.select(*want.columns)) == rows_of(want)
    assert ingest.committed_table(spark, out, "ledger").count() > 0


def test_older_events_than_applied_ones_are_an_error(spark, small_root, tmp_path):
    feed = pd.read_parquet(table_path(small_root, "keyed_stock_events")).sort_values("received_at")
    folder = tmp_path / "feed"
    folder.mkdir()
    products = read_table(spark, small_root, "products")
    args = (spark, str(folder), products, str(tmp_path / "out"), str(tmp_path / "ck"))
    feed.iloc[len(feed) // 2:].to_parquet(folder / "part-0.parquet", index=False)
    keyed_ledger_stream(*args)
    feed.iloc[:len(feed) // 2].to_parquet(folder / "part-1.parquet", index=False)
    with pytest.raises(Exception, match="older ones"):
        keyed_ledger_stream(*args)


def test_the_catalog_is_not_sent_whole_to_every_executor(spark, small_root, tmp_path):
    events = ev.prepared_events(read_table(spark, small_root, "stock_events"))
    opening = ingest.opening_stock(spark, read_table(spark, small_root, "products"), str(tmp_path), -1)
    plan = ev.applied_events(events, opening)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
