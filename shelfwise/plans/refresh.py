"""The periodic refresh and the per-tenant replacement write it relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.expressions import as_of_lit
from shelfwise.operators import alerts as AL
from shelfwise.operators import baskets as B
from shelfwise.operators import demand as D
from shelfwise.operators import forecast as FC
from shelfwise.operators.reports import active_tenant_rows
from shelfwise.plans.baskets import mined_rules
from shelfwise.plans.sync import sync_store
from shelfwise.session import run_dir
from shelfwise.sources import sinks
from shelfwise.sources.store import Store
from shelfwise.sources.tables import Tables


def replace_tenant_rows_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the alerts table per tenant, then replace the tenants that have new low-stock alerts.

    Tenants without a new alert keep their stored rows untouched.
    """
    t = Tables(spark, root)
    path = out or run_dir(spark, "replace_tenant_rows")
    sinks.replace_tenant_rows(t.product_alerts, path)
    new = AL.low_stock_alerts(t.products, t.tenants).select(
        F.xxhash64("user_id", "product_id", "alert_type").alias("id"), "user_id", "product_id", "alert_type",
        "alert_message", "severity", as_of_lit().alias("created_at"), "is_active")
    sinks.replace_tenant_rows(new, path)
    rows = sinks.tenant_rows(spark, path)
    return rows.select(*[c for c in rows.columns if c != "user_id"], "user_id")


def refresh_cycle(spark: SparkSession, root: str, cycle: int, out: str) -> DataFrame:
    """One refresh cycle over all tenants; rules are mined on every fifth cycle.

    Sync external data, forecast synced daily demand of active tenants,
    store forecasts per tenant, refresh stock-out and low-stock alerts, and
    (every fifth cycle) mine and store co-purchase rules. Returns one row per
    tenant with what was written. The next cycle on the same ``out`` starts from the
    tables that this one leaves there.
    """
    store = Store(spark, out, root)
    sync_store(store)
    tenants, sales, products = store.read("tenants"), store.read("sales_transactions"), store.read("products")

    daily = D.daily_demand(active_tenant_rows(sales, tenants))
    forecast = FC.finalize_forecast(FC.additive_forecast(daily))
    sinks.replace_tenant_rows(forecast, f"{out}/forecast_predictions")
    stored = sinks.tenant_rows(spark, f"{out}/forecast_predictions")
    new_alerts = (AL.stockout_alerts(FC.stockout_dates(stored, products)).drop("stockout_date")
                  .unionByName(AL.low_stock_alerts(products, tenants)))
    processed = tenants.where(F.col("is_active")).select(F.col("id").alias("user_id"))
    alerts = store.write("product_alerts", AL.refresh_alerts(store.read("product_alerts"), new_alerts, processed))
    counts = [stored.groupBy("user_id").agg(F.count(F.lit(1)).alias("forecast_rows")),
              alerts.where(F.col("alert_type").isin(AL.REFRESHED_TYPES))
                   .groupBy("user_id").agg(F.count(F.lit(1)).alias("alerts"))]
    if cycle % 5 == 0:
        rules = store.write("mined_rules", B.select_rules(mined_rules(sales, tenants)).withColumn("created_at", as_of_lit()))
        sinks.replace_tenant_rows(rules, f"{out}/association_rules")
        counts.append(rules.groupBy("user_id").agg(F.count(F.lit(1)).alias("rules")))
    result = tenants.select(F.col("id").alias("user_id"))
    for c in counts:
        result = result.join(c, "user_id", "left")
    return result.fillna(0).withColumn("cycle", F.lit(cycle))


def scheduled_refresh_job(spark: SparkSession, root: str, out: str | None = None, cycle: int = 5) -> DataFrame:
    """Entry point of the periodic refresh: one full cycle (rules included on every fifth)."""
    return refresh_cycle(spark, root, cycle, out or run_dir(spark, "scheduled_refresh"))
