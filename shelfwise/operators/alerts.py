"""Stock alerts: low stock, predicted stock-outs, refresh, screen order and dismissal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import AS_OF, as_of_lit, json_int, number_within
from shelfwise.operators.reports import active_tenant_rows
from shelfwise.session import decided

ALERT_COLUMNS = ["id", "user_id", "product_id", "alert_type", "alert_message", "severity",
                 "created_at", "is_active"]
REFRESHED_TYPES = ["PREDICTED_STOCK_OUT", "LOW_STOCK"]


def low_stock_alerts(products: DataFrame, tenants: DataFrame) -> DataFrame:
    """LOW_STOCK alerts for active tenants' products with 0 <= stock < minimum."""
    p = active_tenant_rows(products, tenants)
    out = F.col("current_stock") == 0
    msg = F.when(out, F.format_string("%s is OUT OF STOCK (min: %d units).",
                                      "product_name", "min_stock_level")) \
           .otherwise(F.format_string("%s is low: %d units left, %d below minimum.", "product_name",
                                      "current_stock", F.col("min_stock_level") - F.col("current_stock")))
    return (p.where((F.col("current_stock") >= 0) & (F.col("current_stock") < F.col("min_stock_level")))
             .select("user_id", F.col("sku").alias("product_id"), F.lit("LOW_STOCK").alias("alert_type"),
                     msg.alias("alert_message"),
                     F.when(out, "critical").otherwise("warning").alias("severity"),
                     F.lit(True).alias("is_active")))


def stockout_alerts(stockouts: DataFrame, today: dt.date | None = None) -> DataFrame:
    """Critical alerts for predicted stock-out dates today or later."""
    today = today or AS_OF.date()
    n = F.datediff("stockout_date", F.lit(today))
    return (stockouts.where(n >= 0)
                     .select("user_id", "product_id", "stockout_date",
                             F.lit("PREDICTED_STOCK_OUT").alias("alert_type"),
                             F.lit("critical").alias("severity"),
                             F.format_string("Predicted to stock out in %d days.", n).alias("alert_message"),
                             F.lit(True).alias("is_active")))


def refresh_alerts(old: DataFrame, new_alerts: DataFrame, processed_tenants: DataFrame,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """Replace each processed tenant's stock-out and low-stock alerts with the new sets.

    Other alert types and other tenants' alerts stay, whatever their ids, and new alerts of
    other tenants are left out. New alerts get a deterministic id from their natural key
    and the refresh time.
    """
    processed = processed_tenants.select("user_id").distinct()
    of_processed = old.join(processed.withColumn("processed", F.lit(True)), "user_id", "left")
    kept = of_processed.where(F.col("processed").isNull() | ~F.coalesce(F.col("alert_type").isin(REFRESHED_TYPES), F.lit(False)))
    fresh = new_alerts.join(processed, "user_id", "left_semi").select(
        F.xxhash64("user_id", "product_id", "alert_type", as_of_lit(as_of)).alias("id"),
        "user_id", "product_id", "alert_type", "alert_message", "severity",
        as_of_lit(as_of).alias("created_at"), F.lit(True).alias("is_active"))
    return kept.select(*ALERT_COLUMNS).unionByName(fresh)


SEVERITY_RANK = {"critical": 0, "warning": 1, "info": 2}


def active_alerts(alerts: DataFrame, critical_first: bool = False) -> DataFrame:
    """Active alerts per tenant in screen order: severity text descending, then newest.

    Comparing severity as text puts 'warning' before 'critical', as the
    screen does; ``critical_first=True`` orders critical, warning, info
    instead. Positions are numbered with a range-partitioned sort, so a
    tenant with many alerts is spread over several tasks.
    """
    if critical_first:
        rank = F.coalesce(*[F.when(F.col("severity") == k, F.lit(v)) for k, v in SEVERITY_RANK.items()],
                          F.lit(len(SEVERITY_RANK)))
        first = rank.asc()
    else:
        first = F.col("severity").desc_nulls_last()
    order = [first, F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    active = alerts.where(F.coalesce("is_active", F.lit(False)))
    return (number_within(active, ["user_id"], order)
            .select("user_id", "position", "id", "product_id", "alert_type", "alert_message", "severity",
                    "created_at"))


def dismiss_alerts(alerts: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply dismiss requests in request order; return (outcomes, updated alerts).

    Only the first request of the owner that finds an active alert dismisses
    it; every later request on that alert finds it inactive. This is a
    window over requests per alert id, not a sequential loop.
    """
    v = F.try_parse_json("payload")
    req = (requests.where(F.col("kind") == "alert_dismiss")
                   .select("request_id", "user_id", json_int(v, "alert_id").alias("alert_id")))
    owner = alerts.groupBy("id").agg(F.first("user_id").alias("owner"),
                                     F.max(F.coalesce("is_active", F.lit(False)).cast("int")).alias("active"))
    matched = req.join(owner, req["alert_id"] == owner["id"], "left")
    hit = (F.col("owner") == F.col("user_id")) & (F.col("active") == 1)
    w = Window.partitionBy("alert_id").orderBy("request_id")
    first_hit = F.min(F.when(hit, F.col("request_id"))).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    outcomes = decided(matched.withColumn("first_hit", first_hit)
                              .select("request_id", "alert_id",
                                      F.when(hit & (F.col("request_id") == F.col("first_hit")), "dismissed")
                                       .otherwise("not_found").alias("outcome")))
    dismissed = outcomes.where(F.col("outcome") == "dismissed").select(F.col("alert_id").alias("id")).distinct()
    updated = (alerts.join(dismissed.withColumn("d", F.lit(True)), "id", "left")
                     .withColumn("is_active", F.when(F.col("d"), F.lit(False)).otherwise(F.col("is_active")))
                     .select(*ALERT_COLUMNS))
    return outcomes, updated
