"""Streams equal their batch twins and resume from checkpoints without repeats."""

import datetime as dt
import json
import os
import shutil

from pyspark.sql import functions as F

from shelfwise.operators import events as ev
from shelfwise.sources.tables import SCHEMAS, read_table, table_path
from shelfwise.streaming import feed, ingest, kpis
from tests.oracle import rows_of


def _copy_feed(tmp_path, root):
    folder = tmp_path / "feed"
    folder.mkdir()
    shutil.copy(table_path(root, "stock_events"), folder / "part-0.parquet")
    return str(folder)


def test_sales_stream_restart(spark, small_root, tmp_path):
    src = _copy_feed(tmp_path, small_root)
    out, ckpt = str(tmp_path / "sales"), str(tmp_path / "ckpt")
    first = feed.streaming_sales_feed(spark, src, out, ckpt).count()
    again = feed.streaming_sales_feed(spark, src, out, ckpt)
    assert again.count() == first
    batch = ev.sales_from_events(ev.prepared_events(read_table(spark, small_root, "stock_events")))
    assert rows_of(again.select(*batch.columns)) == rows_of(batch)
    assert again.groupBy("seq").count().where(F.col("count") > 1).count() == 0


def test_stock_state_equals_batch(spark, small_root, tmp_path):
    src = _copy_feed(tmp_path, small_root)
    products = read_table(spark, small_root, "products")
    got = feed.stock_level_stream(spark, src, products, str(tmp_path / "lv"), str(tmp_path / "ck"))
    want = ev.final_stock(ev.prepared_events(read_table(spark, small_root, "stock_events")), products)
    assert rows_of(got) == rows_of(want.select(*got.columns))


def test_ingest_restart_no_double_writes(spark, small_root, tmp_path):
    src = _copy_feed(tmp_path, small_root)
    products = read_table(spark, small_root, "products")
    out, ckpt = str(tmp_path / "ing"), str(tmp_path / "ck")
    first = rows_of(ingest.ingest_stock_events(spark, src, products, out, ckpt))
    second = rows_of(ingest.ingest_stock_events(spark, src, products, out, ckpt))
    assert first == second
    events = ev.prepared_events(read_table(spark, small_root, "stock_events"))
    want = ev.final_stock(events, products)
    stock = {(r.user_id, r.sku): r.stock_level for r in want.collect()}
    assert {(u, s): c for u, s, c, _ in first} == stock
    moves = ingest.committed_table(spark, out, "movements")
    assert moves.count() == ev.event_movements(events, products).count()
    assert os.path.isdir(out)


def _split_feed(tmp_path, root, parts=3):
    import pandas as pd

    folder = tmp_path / "split"
    folder.mkdir()
    df = pd.read_parquet(table_path(root, "stock_events"))
    size = len(df) // parts + 1
    for i in range(parts):
        df.iloc[i * size:(i + 1) * size].to_parquet(folder / f"part-{i}.parquet", index=False)
    return str(folder)


def test_many_batches_equal_batch(spark, small_root, tmp_path):
    src = _split_feed(tmp_path, small_root)
    opts = {"maxFilesPerTrigger": "1"}
    products = read_table(spark, small_root, "products")
    events = ev.prepared_events(read_table(spark, small_root, "stock_events"))
    want = ev.final_stock(events, products)
    got = feed.stock_level_stream(spark, src, products, str(tmp_path / "lv"), str(tmp_path / "ck1"), opts)
    assert rows_of(got) == rows_of(want.select(*got.columns))
    out = str(tmp_path / "ing")
    stock = ingest.ingest_stock_events(spark, src, products, out, str(tmp_path / "ck2"), opts, compact_every=2)
    assert os.path.isdir(os.path.join(out, "snapshot", "batch=1"))
    assert {(r.user_id, r.sku): r.current_stock for r in stock.collect()} == \
        {(r.user_id, r.sku): r.stock_level for r in want.collect()}
    assert ingest.committed_table(spark, out, "sales").count() == ev.sales_from_events(events).count()


def test_kpis_after_every_batch_and_a_restart(spark, small_root, tmp_path):
    src, later = _split_feed(tmp_path, small_root), tmp_path / "part-2.parquet"
    shutil.move(f"{src}/part-2.parquet", later)
    tables = [read_table(spark, small_root, t) for t in ("tenants", "products", "sales_transactions")]
    out, ckpt, as_of = str(tmp_path / "out"), str(tmp_path / "ck"), dt.datetime(2026, 4, 1)
    for files in (2, 3):
        got = kpis.live_kpis(spark, src, *tables, out, ckpt, as_of, {"maxFilesPerTrigger": "1"})
        assert ingest.last_committed(spark, out) == files - 1
        for batch in range(files):
            assert rows_of(kpis.stored_kpis(spark, out, batch, as_of)) == rows_of(kpis.kpis_anew(spark, *tables, out, batch, as_of))
        if files == 2:
            shutil.copy(later, src)
    assert got.count() == tables[0].count() and got.agg(F.sum("sales_last_24h")).first()[0] > tables[2].where("timestamp >= '2026-03-31'").count()
    # Asking for another time computes the figures anew.
    now = kpis.live_kpis(spark, src, *tables, out, ckpt)
    assert rows_of(now) == rows_of(kpis.kpis_anew(spark, *tables, out, 2, kpis.AS_OF)) != rows_of(got)


def test_stock_state_does_not_grow_with_messages(spark, small_root, tmp_path):
    src = _split_feed(tmp_path, small_root)
    products = read_table(spark, small_root, "products")
    got = feed.stock_level_stream(spark, src, products, str(tmp_path / "lv"), str(tmp_path / "ck"), {"maxFilesPerTrigger": "1"})
    again = feed.stock_level_stream(spark, src, products, str(tmp_path / "lv"), str(tmp_path / "ck"))
    assert rows_of(got) == rows_of(again)
    kept = sum(spark.read.format("statestore").load(f"{tmp_path}/ck/{part}").count() for part in ("events", "levels"))
    assert kept < 2 * got.where("events_applied > 0").count() + 100


def test_seen_positions_are_kept_as_ranges():
    import pandas as pd

    from shelfwise.streaming.feed import _first_deliveries

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def deliver(*positions):
        pdf = pd.DataFrame({"seq": positions, "partition": 0, "block": 0, "position": positions})
        return [s for out in _first_deliveries((0, 0), iter([pdf]), state) for s in out["seq"]]

    state = State()
    assert deliver(5, 3, 4, 3) == [5, 3, 4] and state.get == ([3, 5],)
    assert deliver(4, 9, 2, 5) == [9, 2] and state.get == ([2, 5, 9, 9],)
    assert deliver(*range(12)) == [0, 1, 6, 7, 8, 10, 11] and state.get == ([0, 11],)
    assert deliver(0, 11) == [] and state.get == ([0, 11],)


def test_stock_levels_tell_short_rows_apart(spark, tmp_path, monkeypatch):
    # Made-up messages of a tenant whose id has no exact fraction, a redelivery and one that can't be read.
    user, told_apart, distinct = 2 ** 53 + 1, [], feed.distinct_feed
    sale = json.dumps({"user_id": user, "product_id": "A", "quantity": 3, "transaction_type": "SALE", "timestamp": "2026-01-01T00:00:00Z"})
    at = dt.datetime(2026, 1, 1)
    spark.createDataFrame([(1, at, sale), (1, at, sale), (2, at, "{"), (3, at, sale)], SCHEMAS["stock_events"]).coalesce(1).write.parquet(f"{tmp_path}/in")
    row = {f.name: None for f in SCHEMAS["products"]} | {"user_id": user, "sku": "A", "product_name": "a", "current_stock": 10}
    products = spark.createDataFrame([tuple(row.values())], SCHEMAS["products"])
    monkeypatch.setattr(feed, "distinct_feed", lambda stream, **k: told_apart.extend(stream.columns) or distinct(stream, **k))
    levels = feed.stock_level_stream(spark, f"{tmp_path}/in", products, f"{tmp_path}/out", f"{tmp_path}/checkpoint").collect()
    assert [(r.user_id, r.stock_level, r.events_applied) for r in levels] == [(user, 4, 2)]
    assert "value" not in told_apart
