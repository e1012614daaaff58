"""External-database sync: source selection, snapshot reads, sales replacement, stock alignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import json_bool, json_int, json_string
from shelfwise.operators.changes import requests_of


def stored_connections(requests: DataFrame) -> DataFrame:
    """Connections as stored by successful create requests, one per (tenant, name).

    The first success creates the connection (and fixes db_type); later
    successes with the same name replace host, port and database name.
    """
    v = F.col("v")
    ok = (requests_of(requests, "connection_create")
          .select("request_id", "user_id",
                  json_string(v, "connection_name").alias("connection_name"),
                  json_string(v, "db_type").alias("db_type"),
                  json_string(v, "db_host").alias("db_host"),
                  json_int(v, "db_port", "int").alias("db_port"),
                  json_string(v, "db_name").alias("db_name"),
                  json_bool(v, "test_ok").alias("test_ok"))
          .where(F.coalesce("test_ok", F.lit(False)) & F.col("connection_name").isNotNull()))
    return (ok.groupBy("user_id", "connection_name")
              .agg(F.min("request_id").alias("first_request"),
                   F.min_by("db_type", "request_id").alias("db_type"),
                   F.max_by(F.struct("db_host", "db_port", "db_name"), "request_id").alias("last"))
              .select("user_id", "connection_name", "first_request", "db_type",
                      "last.db_host", "last.db_port", "last.db_name"))


def sync_sources(requests: DataFrame) -> DataFrame:
    """Per tenant with a stored connection: the chosen one (earliest created) and the count."""
    conns = stored_connections(requests)
    w = Window.partitionBy("user_id")
    return (conns.withColumn("connections", F.count(F.lit(1)).over(w))
                 .withColumn("rn", F.row_number().over(w.orderBy("first_request")))
                 .where(F.col("rn") == 1)
                 .select("user_id", "connection_name", "db_type", "db_host", "db_port", "db_name",
                         F.col("connections").cast("bigint")))


def read_external_snapshot(sources: DataFrame, external_sales: DataFrame,
                           external_inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales and stock snapshots of tenants with a stored connection, all rows unchanged."""
    tenants = sources.select("user_id")
    return (external_sales.join(tenants, "user_id", "left_semi"),
            external_inventory.join(tenants, "user_id", "left_semi"))


def is_usable_sale() -> Column:
    """Whether a snapshot row has all the columns that stored sales require."""
    return F.col("product_id").isNotNull() & F.col("quantity").isNotNull() & F.col("timestamp").isNotNull()


def sync_sales(sales: DataFrame, snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A tenant with usable snapshot rows gets exactly those as its sales; others keep theirs.

    Returns the merged sales (with origin and source id) and the quarantined
    snapshot rows that lack a required column.
    """
    usable, bad = snapshot.where(is_usable_sale()), snapshot.where(~is_usable_sale())
    synced = usable.select("user_id").distinct()
    kept = (sales.join(synced, "user_id", "left_anti")
                 .select("user_id", F.col("transaction_id").alias("source_id"), F.lit("kept").alias("origin"),
                         "product_id", "quantity", "timestamp"))
    new = usable.select("user_id", F.col("id").alias("source_id"), F.lit("external").alias("origin"),
                        "product_id", "quantity", "timestamp")
    return kept.unionByName(new), bad


def sync_inventory(products: DataFrame, snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Align synced tenants' stock with their snapshot: match, zero the missing, add the unknown.

    One full outer join on the product key, with a per-tenant flag telling
    whether the tenant has a usable snapshot at all.
    """
    usable = (snapshot.where(F.col("stock_level").isNotNull())
                      .groupBy("user_id", F.col("product_id").alias("sku"))
                      .agg(F.max("stock_level").alias("snap_stock")))
    bad = snapshot.where(F.col("stock_level").isNull())
    synced = usable.select("user_id").distinct().withColumn("synced", F.lit(True))
    j = (products.withColumn("in_catalog", F.lit(True))
                 .join(usable, ["user_id", "sku"], "full_outer")
                 .join(synced, "user_id", "left"))
    is_synced = F.coalesce("synced", F.lit(False))
    origin = (F.when(~is_synced, "untouched")
               .when(F.col("in_catalog") & F.col("snap_stock").isNotNull(), "matched")
               .when(F.col("in_catalog"), "zeroed")
               .otherwise("added"))
    out = j.select(
        "user_id", "sku",
        F.when(origin == "added", F.concat(F.lit("Ext Prod "), F.col("sku"))).otherwise(F.col("product_name"))
         .alias("product_name"),
        F.when(origin == "added", F.lit(None)).otherwise(F.col("category")).cast("string").alias("category"),
        F.when(origin == "added", F.lit(None)).otherwise(F.col("warehouse")).cast("string").alias("warehouse"),
        F.coalesce("cost_price", F.lit(0).cast("decimal(10,2)")).alias("cost_price"),
        F.coalesce("sell_price", F.lit(0).cast("decimal(10,2)")).alias("sell_price"),
        F.when(origin == "matched", F.col("snap_stock")).when(origin == "zeroed", F.lit(0))
         .when(origin == "added", F.col("snap_stock")).otherwise(F.col("current_stock")).cast("int")
         .alias("current_stock"),
        F.coalesce("min_stock_level", F.lit(0)).alias("min_stock_level"),
        "description", "created_at", "updated_at", origin.alias("origin"))
    return out, bad
