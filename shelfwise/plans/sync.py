"""External-data sync jobs: choose sources, read snapshots, replace sales, align stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import sync as S
from shelfwise.session import run_dir
from shelfwise.sources import sinks
from shelfwise.sources.store import Store
from shelfwise.sources.tables import Tables


def sync_sources_job(spark: SparkSession, root: str) -> DataFrame:
    return S.sync_sources(Tables(spark, root).change_requests)


def _snapshots(t: Tables):
    return S.read_external_snapshot(S.sync_sources(t.change_requests), t.external_sales, t.external_inventory)


def read_external_snapshot_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sales snapshot rows of synced tenants; the stock snapshot is written as a second output."""
    t = Tables(spark, root)
    sales, inventory = _snapshots(t)
    sinks.write_table(inventory, out or run_dir(spark, "external_inventory_snapshot"))
    return sales.select("user_id", "id", "product_id", "quantity", "timestamp")


def sync_sales_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    sales, _ = _snapshots(t)
    merged, bad = S.sync_sales(t.sales_transactions, sales)
    base = out or run_dir(spark, "sync_sales")
    sinks.write_table(bad, f"{base}/quarantine")
    return sinks.stored(merged, f"{base}/sales_transactions", ["user_id"]).select(*merged.columns)


def sync_inventory_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    _, inventory = _snapshots(t)
    merged, bad = S.sync_inventory(t.products, inventory)
    base = out or run_dir(spark, "sync_inventory")
    sinks.write_table(bad, f"{base}/quarantine")
    merged = sinks.stored(merged, f"{base}/synced_products")
    sinks.write_table(merged.drop("origin"), f"{base}/products", partition_by=["user_id"])
    return merged.select("user_id", "sku", "product_name", "current_stock", "origin")


def sync_store(store: Store) -> DataFrame:
    """Bring a store's sales and catalog in line with the tenants' own databases; count rows per tenant.

    The counts are taken from the written tables. Syncing the same snapshots again leaves the same tables.
    """
    requests = store.read("change_requests")
    sources = S.sync_sources(requests)
    sales_snap, inv_snap = S.read_external_snapshot(sources, store.read("external_sales"), store.read("external_inventory"))
    sales, bad_sales = S.sync_sales(store.read("sales_transactions"), sales_snap)
    products, bad_stock = S.sync_inventory(store.read("products"), inv_snap)
    # A tenant with usable snapshot rows has exactly those as its sales, so their number is that of the rows written.
    replaced = sales_snap.where(S.is_usable_sale()).select("user_id").distinct()
    sales = store.write("sales_transactions", sales.withColumnRenamed("source_id", "transaction_id").drop("origin"))
    products = store.write("synced_products", products)
    store.write("products", products.drop("origin"))
    bad_sales, bad_stock = store.write("quarantine_sales", bad_sales), store.write("quarantine_stock", bad_stock)
    s_counts = sales.join(replaced, "user_id", "left_semi").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sales_rows_written"))
    q_sales = bad_sales.groupBy("user_id").agg(F.count(F.lit(1)).alias("sales_rows_quarantined"))
    p_counts = products.groupBy("user_id").agg(
        F.count_if(F.col("origin") == "matched").alias("products_matched"),
        F.count_if(F.col("origin") == "zeroed").alias("products_zeroed"),
        F.count_if(F.col("origin") == "added").alias("products_added"))
    q_stock = bad_stock.groupBy("user_id").agg(F.count(F.lit(1)).alias("stock_rows_quarantined"))
    cols = ["sales_rows_written", "sales_rows_quarantined", "products_matched", "products_zeroed",
            "products_added", "stock_rows_quarantined"]
    j = (sources.select("user_id").join(s_counts, "user_id", "left").join(q_sales, "user_id", "left")
                .join(p_counts, "user_id", "left").join(q_stock, "user_id", "left"))
    return j.select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def external_data_sync_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole sync: per synced tenant, rows written, quarantined, matched, zeroed and added.

    A later run with the same ``out`` starts from the tables that this one leaves there.
    """
    return sync_store(Store(spark, out or run_dir(spark, "external_sync"), root))
