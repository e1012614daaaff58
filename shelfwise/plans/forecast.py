"""Forecast and alert jobs: daily demand of active tenants to stored forecasts and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import alerts as AL
from shelfwise.operators import demand as D
from shelfwise.operators import forecast as FC
from shelfwise.operators.reports import active_tenant_rows
from shelfwise.session import run_dir
from shelfwise.sources import sinks
from shelfwise.sources.tables import Tables


def active_daily(t: Tables) -> DataFrame:
    return D.daily_demand(active_tenant_rows(t.sales_transactions, t.tenants))


LINEAR_WEEKDAY_FORECAST_SQL = """
WITH d AS (
  SELECT user_id, product_id, CAST("timestamp" AS DATE) AS ds, SUM(quantity)::DOUBLE AS y
  FROM sales_transactions WHERE user_id IN (SELECT id FROM tenants WHERE is_active) GROUP BY 1, 2, 3),
r AS (SELECT *, (ds - DATE '1970-01-01')::DOUBLE AS x, dayofweek(ds) AS wd FROM d),
fit AS (SELECT user_id, product_id, COUNT(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a,
               MAX(ds) AS last_ds FROM r GROUP BY 1, 2 HAVING COUNT(*) >= 2),
res AS (SELECT r.*, f.a, f.b, r.y - (f.a + f.b * r.x) AS e FROM r JOIN fit f USING (user_id, product_id)),
wk AS (SELECT user_id, product_id, wd, AVG(e) AS w FROM res GROUP BY 1, 2, 3),
sp AS (SELECT res.user_id, res.product_id, stddev_pop(res.e - wk.w) AS s
       FROM res JOIN wk USING (user_id, product_id, wd) GROUP BY 1, 2),
fut AS (SELECT f.user_id, f.product_id, f.a, f.b, sp.s, CAST(f.last_ds + INTERVAL (h) DAY AS DATE) AS forecast_date
        FROM fit f JOIN sp USING (user_id, product_id), range(1, 31) t(h)),
y AS (SELECT fut.*, fut.a + fut.b * (forecast_date - DATE '1970-01-01') + COALESCE(wk.w, 0) AS yhat
      FROM fut LEFT JOIN wk ON wk.user_id = fut.user_id AND wk.product_id = fut.product_id
                             AND wk.wd = dayofweek(fut.forecast_date))
SELECT user_id, product_id, forecast_date, yhat,
       round_even(GREATEST(0, yhat), 0)::INTEGER AS predicted_units,
       GREATEST(0, yhat - 1.2816 * s) AS confidence_low, GREATEST(0, yhat + 1.2816 * s) AS confidence_high
FROM y
"""


def linear_weekday_forecast_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stand-in forecast for active tenants' products, stored per tenant."""
    fc = sinks.stored(FC.linear_weekday_forecast(active_daily(Tables(spark, root))), run_dir(spark, "forecast_rows"))
    sinks.replace_tenant_rows(fc, out or run_dir(spark, "forecast_predictions"))
    return fc


PREDICTED_STOCKOUT_ALERTS_SQL = """
WITH f AS (""" + LINEAR_WEEKDAY_FORECAST_SQL + """),
p AS (SELECT user_id, sku AS product_id, MIN(current_stock) AS stock FROM products GROUP BY 1, 2),
c AS (SELECT f.user_id, f.product_id, f.forecast_date, p.stock,
             SUM(f.predicted_units) OVER (PARTITION BY f.user_id, f.product_id ORDER BY f.forecast_date
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM f JOIN p USING (user_id, product_id)),
d AS (SELECT user_id, product_id, MIN(forecast_date) AS stockout_date FROM c WHERE cum >= stock GROUP BY 1, 2)
SELECT user_id, product_id, stockout_date, 'PREDICTED_STOCK_OUT' AS alert_type, 'critical' AS severity,
       'Predicted to stock out in ' || (stockout_date - DATE '2026-07-01') || ' days.' AS alert_message,
       TRUE AS is_active
FROM d WHERE stockout_date - DATE '2026-07-01' >= 0
"""


def predicted_stockout_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Stock-out alerts from the stand-in forecast."""
    t = Tables(spark, root)
    fc = FC.linear_weekday_forecast(active_daily(t))
    return AL.stockout_alerts(FC.stockout_dates(fc, t.products))


LOW_STOCK_ALERTS_SQL = """
SELECT p.user_id, p.sku AS product_id, 'LOW_STOCK' AS alert_type,
       CASE WHEN current_stock = 0 THEN product_name || ' is OUT OF STOCK (min: ' || min_stock_level || ' units).'
            ELSE product_name || ' is low: ' || current_stock || ' units left, '
                 || (min_stock_level - current_stock) || ' below minimum.' END AS alert_message,
       CASE WHEN current_stock = 0 THEN 'critical' ELSE 'warning' END AS severity, TRUE AS is_active
FROM products p WHERE p.user_id IN (SELECT id FROM tenants WHERE is_active)
  AND current_stock >= 0 AND current_stock < min_stock_level
"""


def low_stock_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return AL.low_stock_alerts(t.products, t.tenants)


def forecast_demand_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw forecast of the units of one sale time, 30 days after each product's last sale.

    It learns from exact sale times, so it knows the time of day, and predicts for that of
    the last sale. Stored forecasts count the units of whole days instead.
    """
    t = Tables(spark, root)
    return FC.forecast_demand(D.demand_by_timestamp(active_tenant_rows(t.sales_transactions, t.tenants)), 30, "additive")


def finalize_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored predictions of the units of each day, 30 days after each product's last day with sales."""
    return FC.finalize_forecast(FC.forecast_demand(active_daily(Tables(spark, root)), 30, "additive"))


def product_forecast_job(spark: SparkSession, root: str, user_id: int | None = None, product_id: str | None = None,
                         stored: str | None = None) -> DataFrame:
    """One product's stored forecast: dates and predicted units in date order.

    ``stored`` is the folder of a forecast refresh; without it the forecasts are made and
    stored first. Without a product it is the one expected to sell most.
    """
    if stored is None:
        stored = run_dir(spark, "forecast_predictions")
        sinks.replace_tenant_rows(finalize_forecast_job(spark, root), stored)
    forecasts = sinks.tenant_rows(spark, stored)
    if product_id is None:
        top = (forecasts.groupBy("user_id", "product_id").agg(F.sum("predicted_units").alias("units"))
                        .orderBy(F.desc("units"), "user_id", "product_id").first())
        user_id, product_id = (top.user_id, top.product_id) if top else (None, None)
    return (forecasts.where((F.col("user_id") == F.lit(user_id)) & (F.col("product_id") == F.lit(product_id)))
                     .select("user_id", "product_id", "forecast_date", "predicted_units").orderBy("forecast_date"))


def stockout_dates_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return FC.stockout_dates(finalize_forecast_job(spark, root), t.products)


def stockout_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return AL.stockout_alerts(stockout_dates_job(spark, root))


def _new_alerts(t: Tables, forecast: DataFrame) -> DataFrame:
    predicted = AL.stockout_alerts(FC.stockout_dates(forecast, t.products)).drop("stockout_date")
    low = AL.low_stock_alerts(t.products, t.tenants)
    return predicted.unionByName(low)


def alert_refresh_job(spark: SparkSession, root: str, model: str = "additive") -> DataFrame:
    """Alerts table after replacing processed tenants' stock-out and low-stock alerts."""
    t = Tables(spark, root)
    fc = FC.finalize_forecast(FC.additive_forecast(active_daily(t))) if model == "additive" \
        else FC.linear_weekday_forecast(active_daily(t))
    processed = t.tenants.where(F.col("is_active")).select(F.col("id").alias("user_id"))
    return AL.refresh_alerts(t.product_alerts, _new_alerts(t, fc), processed)


def demand_forecast_refresh_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole forecast job: forecast active tenants, store per tenant, then refresh alerts."""
    t = Tables(spark, root)
    base = out or run_dir(spark, "forecast_refresh")
    fc = FC.finalize_forecast(FC.additive_forecast(active_daily(t)))
    path = sinks.replace_tenant_rows(fc, f"{base}/forecast_predictions")
    stored = sinks.tenant_rows(spark, path)
    processed = t.tenants.where(F.col("is_active")).select(F.col("id").alias("user_id"))
    alerts = AL.refresh_alerts(t.product_alerts, _new_alerts(t, stored), processed)
    sinks.write_table(alerts, f"{base}/product_alerts")
    return spark.read.parquet(f"{base}/product_alerts")


ACTIVE_ALERTS_SQL = """
SELECT user_id,
       ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY severity DESC NULLS LAST, created_at DESC, id DESC)::INTEGER AS position,
       id, product_id, alert_type, alert_message, severity, created_at
FROM product_alerts WHERE is_active
"""


def active_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return AL.active_alerts(Tables(spark, root).product_alerts)


def dismiss_alerts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply dismiss requests; write the alerts table with flags cleared; return outcomes."""
    t = Tables(spark, root)
    outcomes, updated = AL.dismiss_alerts(t.product_alerts, t.change_requests)
    sinks.write_table(updated, out or run_dir(spark, "product_alerts"))
    return outcomes
