"""Jobs that run again on the tables an earlier run left."""

from shelfwise.plans import forecast, refresh, sync
from shelfwise.sources.store import Store


def _rows(df):
    return sorted(map(str, df.collect()))


def test_a_second_sync_leaves_the_same_tables(spark, small_root, tmp_path):
    out = str(tmp_path / "store")
    store = Store(spark, out, small_root)
    first = sync.external_data_sync_job(spark, small_root, out).collect()
    tables = [_rows(store.read(t)) for t in ("sales_transactions", "products")]
    second = sync.external_data_sync_job(spark, small_root, out).collect()
    assert tables == [_rows(store.read(t)) for t in ("sales_transactions", "products")]
    assert {r.user_id: r.products_matched + r.products_added for r in first} == {r.user_id: r.products_matched for r in second}


def test_refresh_cycles_continue_one_store(spark, small_root, tmp_path):
    out = str(tmp_path / "store")
    first = refresh.refresh_cycle(spark, small_root, 5, out).toPandas().set_index("user_id").sort_index()
    second = refresh.refresh_cycle(spark, small_root, 6, out).toPandas().set_index("user_id").sort_index()
    assert first["rules"].sum() >= 0 and "rules" not in second
    assert first["forecast_rows"].equals(second["forecast_rows"]) and first["alerts"].equals(second["alerts"])
    rows = forecast.product_forecast_job(spark, small_root, stored=f"{out}/forecast_predictions").collect()
    assert len({(r.user_id, r.product_id) for r in rows}) == 1 and [r.forecast_date for r in rows] == sorted(r.forecast_date for r in rows)


def test_an_unfinished_version_is_not_read(spark, small_root, tmp_path):
    store = Store(spark, str(tmp_path), small_root)
    rows = store.read("tenants").limit(3)
    store.write("tenants", rows)
    (tmp_path / "tenants" / "version=2").mkdir()
    assert store.read("tenants").count() == 3
    assert store.write("tenants", store.read("tenants").limit(2)).count() == 2 == store.read("tenants").count()
