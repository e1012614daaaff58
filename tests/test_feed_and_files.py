"""Feeds kept as folders or on other storage, and files that keep their values."""

import csv
import datetime as dt
import glob

from pyspark.sql import functions as F

from shelfwise.operators import events as ev
from shelfwise.operators import sync
from shelfwise.operators.catalog_log import read_product_csv
from shelfwise.sources import sinks
from shelfwise.sources.tables import SCHEMAS, read_table
from shelfwise.streaming import feed, ingest


def _events(spark, root):
    return read_table(spark, root, "stock_events").limit(900)


def test_feed_in_a_folder_of_files(spark, tmp_path, small_root):
    source = str(tmp_path / "stock_events.parquet")
    _events(spark, small_root).repartition(4).write.parquet(source)
    got = feed.raw_event_feed(spark, source, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert got.count() == spark.read.parquet(source).select("seq").distinct().count()


def test_ingest_on_a_path_with_a_scheme(spark, tmp_path, small_root):
    _events(spark, small_root).repartition(3).write.parquet(str(tmp_path / "in"))
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.own.link./data", f"file://{tmp_path}")
    products = read_table(spark, small_root, "products")
    out = "viewfs://own/data/out"
    got = ingest.ingest_stock_events(spark, "viewfs://own/data/in", products, out, "viewfs://own/data/ckpt",
                                     options={"maxFilesPerTrigger": 1}, compact_every=2)
    events = ev.prepared_events(spark.read.parquet(str(tmp_path / "in")))
    sold = ev.sales_from_events(events).count()
    assert sold and ingest.committed_table(spark, out, "sales").count() == sold
    assert got.count() == ev.catalog_keys(products).count()
    assert ingest._batches(spark, f"{out}/snapshot") == [1]


def test_broker_numbers_differ_across_partitions(spark):
    rows = spark.createDataFrame([(0, 5), (1, 5), (1, 6)], "p int, o long")
    got = [r[0] for r in rows.select(feed.broker_seq(F.col("p"), F.col("o"))).collect()]
    assert len(set(got)) == 3 and got[1] < got[2]


def test_messages_that_are_not_one_object(spark):
    # Messages made up for the test.
    good = '{"user_id": 1, "product_id": "A", "quantity": 2, "transaction_type": "SALE", "timestamp": "2026-01-02T03:04:05Z"}'
    values = [good, good + " junk", good + "," + good, "[1]", '{"user_id": 1, "user_id": 7}', good.replace("2026-01-02T03:04:05Z", "12:30"), None]
    rows = spark.createDataFrame([(i, dt.datetime(2026, 1, 3), v) for i, v in enumerate(values)], SCHEMAS["stock_events"])
    got = {r.seq: r for r in ev.decode_events(rows).collect()}
    assert [got[i].parse_ok for i in range(7)] == [True, False, False, False, True, True, False]
    assert got[4].user_id == 7 and got[5].event_time is None and got[0].event_time == dt.datetime(2026, 1, 2, 3, 4, 5)


def test_lag_statistics_of_an_empty_feed(spark):
    rows = spark.createDataFrame([], SCHEMAS["stock_events"])
    assert ev.ingest_lag_stats(ev.decode_events(rows)).first().n == 0


def test_stock_without_a_time_is_matched(spark, small_root):
    products = read_table(spark, small_root, "products").limit(1)
    p = products.first()
    snapshot = spark.createDataFrame([(p.user_id, p.sku, 368, None)], SCHEMAS["external_inventory"])
    row = sync.sync_inventory(products, snapshot)[0].first()
    assert (row.origin, row.current_stock) == ("matched", 368)


def test_csv_files_keep_values(spark, tmp_path):
    when = dt.datetime(2026, 1, 2, 3, 4, 5, 678901)
    texts = [" padded ", 'a "quoted" name', "one, two", "two\nlines", ""]
    rows = spark.createDataFrame([(1, i, t, when) for i, t in enumerate(texts)], "user_id long, i int, name string, at timestamp_ntz")
    sinks.write_report_csv(rows, str(tmp_path / "report"), ["i"])
    sinks.write_quoted_csv(rows.select("user_id", F.col("i").cast("string").alias("i"), "name"), str(tmp_path / "quoted"), ["I", "Name"], ["i"])
    for folder in ("report", "quoted"):
        [path] = glob.glob(f"{tmp_path}/{folder}/user_id=1/*.csv")
        with open(path, newline="") as f:
            got = list(csv.reader(f))[1:]
        assert [r[1] for r in got] == texts
        assert folder == "quoted" or got[0][2] == "2026-01-02T03:04:05.678901"


def test_product_csv_with_a_stray_quote(spark):
    # An upload made up for the test.
    payload = 'sku,name,category,warehouse,cost,sell,stock,min\nS-1,Pipe 5" long,Tools,,1.50,2,3,4\n"S-2","A, ""B""",,W,1,2,3,4'
    rows = spark.createDataFrame([(1, 1, "product_csv", dt.datetime(2026, 1, 1), payload)], SCHEMAS["change_requests"])
    got = [(r.sku, r.product_name, r.category, r.warehouse) for r in read_product_csv(rows).orderBy("line").collect()]
    assert got == [("S-1", 'Pipe 5" long', "Tools", ""), ("S-2", 'A, "B"', "", "W")]


def test_ledger_is_the_same_however_it_is_cut(spark, small_root):
    events = ev.prepared_events(read_table(spark, small_root, "stock_events"))
    products = read_table(spark, small_root, "products")
    rows = [sorted(tuple(r) for r in ev.stock_ledger(events, products, chunk).select("seq", "stock_after", "floored").collect())
            for chunk in (64, 1 << 20)]
    assert rows[0] and rows[0] == rows[1]
