"""What to buy, what lies too long, and when products were out of stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import as_of_lit
from shelfwise.operators.events import catalog_keys
from shelfwise.session import work_dir

KEY = ["user_id", "sku"]
#: Days of past sales that demand is taken from, and days of demand that an order covers.
DEMAND_DAYS, ORDER_DAYS = 28, 14
#: Lead time of products whose supplier is unknown or states none.
USUAL_LEAD_DAYS = 7
#: The last day of each age group of stock; older units form a group of their own.
AGES = (30, 60, 90)


def usual_suppliers(orders: DataFrame, lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The supplier of each product's newest order: ``user_id, sku, supplier_id, lead``.

    Only suppliers of the same tenant count. Orders without a time count as the oldest.
    """
    own = suppliers.select("user_id", F.col("id").alias("supplier_id"), "lead_time_days")
    placed = orders.join(own, ["user_id", "supplier_id"]).select("user_id", F.col("id").alias("po_id"), "created_at", "supplier_id", "lead_time_days")
    return (lines.select("po_id", "sku").join(placed, "po_id").groupBy(*KEY)
                 .agg(F.max_by(F.struct("supplier_id", "lead_time_days"), F.struct("created_at", "po_id")).alias("last"))
                 .select(*KEY, "last.supplier_id", F.coalesce("last.lead_time_days", F.lit(USUAL_LEAD_DAYS)).alias("lead")))


def purchase_plan(products: DataFrame, tenants: DataFrame, sales: DataFrame, orders: DataFrame, lines: DataFrame, suppliers: DataFrame,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """Products of active tenants whose stock and pending orders won't last their supplier's lead time.

    Demand is that of the last 28 days, with a tenth on top. An order covers two weeks of
    it. Sales and order lines are summed per product before anything is joined.
    """
    active = tenants.where(F.col("is_active")).select(F.col("id").alias("user_id"))
    sold = (sales.where(F.col("timestamp") >= as_of_lit(as_of) - F.expr(f"INTERVAL {DEMAND_DAYS} DAYS"))
                 .groupBy("user_id", F.col("product_id").alias("sku")).agg(F.sum("quantity").alias("sold")).where(F.col("sold") > 0))
    pending = orders.where(F.col("status") == "pending").select("user_id", F.col("id").alias("po_id"))
    coming = lines.join(pending, "po_id").groupBy(*KEY).agg(F.sum("quantity").alias("coming"))
    stock = products.join(active, "user_id", "left_semi").select(*KEY, "current_stock", F.col("cost_price").alias("unit_cost"))
    known = (stock.join(sold, KEY).join(coming, KEY, "left").join(usual_suppliers(orders, lines, suppliers), KEY, "left")
                  .withColumn("on_order", F.coalesce("coming", F.lit(0)).cast("bigint")).withColumn("lead", F.coalesce("lead", F.lit(USUAL_LEAD_DAYS))))
    # Both sides of stock < sold / 28 * lead * 1.1 are multiplied by 280, so whole numbers decide.
    short = (F.col("current_stock") + F.col("on_order")) * (10 * DEMAND_DAYS) < F.col("sold") * F.col("lead") * 11
    quantity = F.ceil(F.col("sold") * ORDER_DAYS / DEMAND_DAYS).cast("bigint")
    return (known.where(short).withColumn("quantity", quantity)
                 .select(*KEY, "supplier_id", "on_order", "quantity", "unit_cost",
                         (F.col("quantity").cast("decimal(20,0)") * F.col("unit_cost")).cast("decimal(38,2)").alias("line_total")))


def draft_orders(plan: DataFrame) -> DataFrame:
    """One order per tenant and supplier: ``user_id, supplier_id, lines, order_total``."""
    return (plan.where(F.col("supplier_id").isNotNull()).groupBy("user_id", "supplier_id")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_total").cast("decimal(38,2)").alias("order_total")))


def stock_ageing(products: DataFrame, movements: DataFrame, today: dt.date) -> DataFrame:
    """How many units of each product in stock came in how long ago, if the oldest leave first.

    What is in stock came with the newest receipts. Each age group therefore holds its own
    receipts up to what the younger ones leave of the stock, so sums per group are enough
    and no receipts are put in order.
    """
    age = F.date_diff(F.lit(today), F.to_date("created_at"))
    bounds = [None, *AGES, None]

    def within(low: int | None, high: int | None) -> Column:
        return (F.lit(True) if low is None else age > low) & (age.isNotNull() if high is None else age <= high)

    names = [*(f"units_{a}" for a in AGES), "units_older"]
    received = (movements.where(F.col("quantity") > 0).groupBy(*KEY)
                         .agg(*[F.sum(F.when(within(low, high), F.col("quantity"))).alias(f"in_{n}") for n, low, high in zip(names, bounds, bounds[1:], strict=False)]))
    aged = products.where(F.col("current_stock") > 0).join(received, KEY, "left").withColumn("left", F.col("current_stock").cast("bigint"))
    for name in names:
        aged = aged.withColumn(name, F.least("left", F.coalesce(f"in_{name}", F.lit(0)))).withColumn("left", F.col("left") - F.col(name))
    return aged.select(*KEY, *names, F.col("left").alias("units_unknown"),
                       (F.col("units_older").cast("decimal(20,0)") * F.col("cost_price")).cast("decimal(38,2)").alias("older_value"))


def stockout_episodes(ledger: DataFrame, products: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Every period in which a product had no stock, with the sales that missed some.

    ``ledger`` is a stock ledger with ``seq`` and ``received_at``. A product that starts
    without stock starts an episode without a time. Episodes are numbered by a running
    count of their starts, taken in ranges of ``chunk`` messages and then over the ranges,
    so a product with very many events is spread over many tasks.
    """
    before, after = F.col("stock_before"), F.col("stock_after")
    missed = F.when(F.col("kind") == "sale", F.greatest(F.lit(0), F.col("quantity") - F.greatest(F.lit(0), before))).otherwise(0).cast("bigint")
    events = ledger.where((before <= 0) | (after <= 0)).select(
        *KEY, "seq", "received_at", (before > 0).alias("starts"), (after > 0).alias("ends"), missed.alias("missed"))
    opening = (catalog_keys(products).where(F.col("opening_stock") <= 0)
               .select(*KEY, F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
                       F.lit(True).alias("starts"), F.lit(False).alias("ends"), F.lit(0).cast("bigint").alias("missed")))
    work_dir(ledger.sparkSession)
    started = F.sum(F.col("starts").cast("int"))
    running = Window.partitionBy(*KEY, "chunk").orderBy(F.asc_nulls_first("seq")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (events.unionByName(opening).withColumn("chunk", F.coalesce(F.floor(F.col("seq") / chunk), F.lit(-1)))
                   .withColumn("number", started.over(running)).checkpoint(eager=True))
    earlier = Window.partitionBy(*KEY).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.groupBy(*KEY, "chunk").agg(started.alias("n")).select(*KEY, "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return (local.join(offsets, [*KEY, "chunk"]).groupBy(*KEY, (F.col("number") + F.col("offset")).cast("int").alias("episode"))
                 .agg(F.max(F.when(F.col("starts"), F.col("received_at"))).alias("started_at"),
                      F.max(F.when(F.col("ends"), F.col("received_at"))).alias("ended_at"),
                      F.count_if(F.col("missed") > 0).alias("missed_sales"), F.sum("missed").alias("missed_units")))
