"""The whole request log applied to one lasting set of tables.

A request sees the tables as the earlier ones left them. Stock depends on every
catalog edit, adjustment and receipt of a product, so these are replayed in one pass per
product. Suppliers, orders and alerts depend on few facts (which came first: the order
for a supplier or its deletion?), so joins decide them.

Each run writes a full set of tables beside the last one and counts once its outcomes,
written last, are complete. The next run starts there and leaves out requests that have
an outcome, so a run that was lost halfway is simply repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.expressions import json_int
from shelfwise.operators import alerts as AL
from shelfwise.operators import catalog_log as CL
from shelfwise.operators import changes as C
from shelfwise.plans.changes import CATALOG_KINDS
from shelfwise.session import folder_names, run_dir
from shelfwise.sources import sinks
from shelfwise.sources.tables import Tables, table_path

#: New rows get ids from here on, far above ids in use, so that no request names one by chance.
FIRST_NEW_ID = 10**12


def _runs(spark: SparkSession, out: str) -> list[int]:
    return sorted(int(f.split("=")[1]) for f in folder_names(spark, out) if f.startswith("run="))


def _last_finished(spark: SparkSession, out: str) -> str | None:
    done = [f"{out}/run={n}" for n in _runs(spark, out)
            if "_SUCCESS" in folder_names(spark, table_path(f"{out}/run={n}", "request_outcomes"))]
    return done[-1] if done else None


def _last_id(table: DataFrame, log: DataFrame, **named: str) -> int:
    """The highest id stored or named in requests (kind=field), or the one before the first new id."""
    ids = table.select("id")
    for kind, field in named.items():
        ids = ids.unionByName(C.requests_of(log, kind).select(json_int(F.col("v"), field).alias("id")).where(F.col("id") < 2**60))
    return max(ids.agg(F.max("id")).first()[0] or 0, FIRST_NEW_ID - 1)


def orders_and_suppliers(suppliers: DataFrame, orders: DataFrame, log: DataFrame, last_order: int, last_line: int):
    """New orders and supplier deletions in request order.

    An order keeps its supplier from then on, and a deletion that comes first turns later
    orders away. Returns (order outcomes, new orders, new lines, deletion outcomes, suppliers left).
    """
    outcomes, heads, lines = C.create_purchase_orders(suppliers, log, last_order, last_line)
    first_order = heads.groupBy("supplier_id").agg((F.min("id") - last_order).alias("ordered_by"))
    deleted = C.delete_suppliers(suppliers, orders, log)[0].where(F.col("outcome") == "deleted")
    gone = (deleted.select("supplier_id", "request_id").join(first_order, "supplier_id")
                   .where(F.col("request_id") < F.col("ordered_by")).select("supplier_id"))
    refused = heads.join(gone, "supplier_id", "left_semi").select(F.col("id").alias("po_id"))
    heads = heads.join(gone, "supplier_id", "left_anti").select(heads.columns)
    lines = lines.join(refused, "po_id", "left_anti")
    late = refused.select((F.col("po_id") - last_order).alias("request_id"), F.lit("unknown_supplier").alias("late"))
    outcomes = outcomes.join(late, "request_id", "left").withColumn("outcome", F.coalesce("late", "outcome")).drop("late")
    deletions, left = C.delete_suppliers(suppliers, orders.unionByName(heads), log)
    return outcomes, heads, lines, deletions, left


def apply_request_log(spark: SparkSession, root: str, log: DataFrame, out: str) -> str:
    """Apply the requests that have no outcome yet to the tables kept under ``out``; return the run's folder.

    The first run starts from the tables under ``root``.
    """
    before = _last_finished(spark, out)
    run = f"{out}/run={max(_runs(spark, out), default=0) + 1}"
    t, tenants = Tables(spark, before or root), Tables(spark, root).tenants

    def write(name: str, df: DataFrame) -> DataFrame:
        return sinks.stored(df, table_path(run, name))

    earlier = spark.read.parquet(table_path(before, "request_outcomes")) if before else None
    if earlier is not None:
        log = log.join(earlier.select("request_id"), "request_id", "left_anti")

    last_order = _last_id(t.purchase_orders, log, po_receive="po_id")
    ordered, heads, lines, deletions, suppliers = orders_and_suppliers(
        t.suppliers, t.purchase_orders, log, last_order, _last_id(t.purchase_order_items, log))
    last_supplier = _last_id(t.suppliers, log, po_create="supplier_id", supplier_delete="supplier_id")
    added = C.add_suppliers(log)
    write("suppliers", suppliers.unionByName(added.withColumn("id", F.col("request_id") + last_supplier).drop("request_id")))

    received, orders, _, receipt_moves = C.receive_purchase_orders(
        t.purchase_orders, t.purchase_order_items, t.products, tenants, log)
    write("purchase_orders", orders.unionByName(heads))
    write("purchase_order_items", t.purchase_order_items.unionByName(lines))

    alert_outcomes, alerts = AL.dismiss_alerts(t.product_alerts, log)
    write("product_alerts", alerts)

    adjustments = C.adjustment_requests(log)
    gains = (received.where(F.col("outcome") == "received").join(t.purchase_order_items, "po_id")
                     .join(log.select("request_id", "user_id"), "request_id")
                     .groupBy("user_id", "request_id", "sku").agg(F.sum("quantity").cast("int").alias("quantity"))
                     .withColumn("op", F.lit("receive")).withColumn("valid", F.lit(True)))
    stock_changes = (adjustments.withColumn("op", F.lit("adjust"))
                                .select("user_id", "request_id", "op", "valid", "sku", F.col("delta").alias("quantity"))
                                .unionByName(gains))
    products, items = CL.replay_catalog(t.products, log, CATALOG_KINDS, stock_changes)
    write("products", products)

    accepted = items.where(F.col("outcome") == "accepted").select("request_id", "product_name")
    names = tenants.select(F.col("id").alias("user_id"), F.col("username").alias("performed_by"))
    moves = (adjustments.join(accepted, "request_id").join(names, "user_id", "left")
                        .select("user_id", "sku", "product_name", "movement_type", F.col("delta").alias("quantity"), "note",
                                "reference", "performed_by", F.col("requested_at").alias("created_at")))
    ledger = t.stock_movements
    write("stock_movements", C.append_movements(ledger, moves.unionByName(receipt_moves)))

    single = [ordered, deletions, received, alert_outcomes, added.withColumn("outcome", F.lit("created"))]
    outcomes = reduce(DataFrame.unionByName, [
        items.join(log.where(F.col("kind") == "po_receive"), "request_id", "left_anti").select("request_id", "position", "outcome"),
        *[df.select("request_id", F.lit(1).alias("position"), "outcome") for df in single]])
    write("request_outcomes", outcomes if earlier is None else earlier.unionByName(outcomes))
    return run


def request_log_replay_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Final catalog after the full request log, with the number of ledger rows that the log added per product."""
    run = apply_request_log(spark, root, Tables(spark, root).change_requests, out or run_dir(spark, "request_log"))
    first, last = Tables(spark, root), Tables(spark, run)
    entries = (last.stock_movements.select("user_id", "sku", F.lit(1).alias("n"))
                   .unionByName(first.stock_movements.select("user_id", "sku", F.lit(-1).alias("n"))))
    added = entries.groupBy("user_id", "sku").agg(F.sum("n").alias("movements"))
    return (last.products.join(added, ["user_id", "sku"], "left")
                .select("user_id", "sku", "product_name", "current_stock", F.coalesce("movements", F.lit(0)).alias("movements")))
