"""Catalog, stock, supplier and purchasing changes applied as set-based merges.

Each kind of API request is a row of the request log. Instead of applying
requests one at a time, a whole log is merged into the current tables with
joins and windows; where an outcome depends on earlier requests on the same
key, a window over that key ordered by request id decides it.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import (
    is_json_object,
    json_bool,
    json_int,
    json_number,
    json_string,
    money,
)
from shelfwise.session import decided

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRODUCT_COLUMNS = ["user_id", "sku", "product_name", "category", "warehouse", "cost_price", "sell_price",
                   "current_stock", "min_stock_level", "description", "created_at", "updated_at"]


def requests_of(requests: DataFrame, kind: str) -> DataFrame:
    """Requests of one kind with the payload parsed once as a VARIANT column ``v``."""
    return (requests.where(F.col("kind") == kind)
                    .withColumn("v", F.try_parse_json("payload"))
                    .withColumn("parse_ok", is_json_object(F.col("v"))))


def delete_products(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Catalog without the products named by delete requests of their own tenant."""
    dels = (requests_of(requests, "product_delete")
            .select("user_id", json_string(F.col("v"), "sku").alias("sku"))
            .where(F.col("sku").isNotNull()))
    return products.join(dels, ["user_id", "sku"], "left_anti")


def update_products(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Overwrite the eight editable fields from the latest valid edit per product."""
    v = F.col("v")
    edits = (requests_of(requests, "product_update")
             .select("request_id", "user_id", "requested_at", "parse_ok",
                     json_string(v, "sku").alias("sku"),
                     json_string(v, "product_name").alias("u_name"),
                     json_string(v, "category").alias("u_category"),
                     json_string(v, "warehouse").alias("u_warehouse"),
                     money(json_number(v, "cost_price")).alias("u_cost"),
                     money(json_number(v, "sell_price")).alias("u_sell"),
                     json_int(v, "current_stock", "int").alias("u_stock"),
                     json_int(v, "min_stock_level", "int").alias("u_min"),
                     json_string(v, "description").alias("u_description"))
             .where(F.col("parse_ok") & F.col("sku").isNotNull() & F.col("u_name").isNotNull()
                    & F.col("u_cost").isNotNull() & F.col("u_sell").isNotNull()
                    & F.col("u_stock").isNotNull() & F.col("u_min").isNotNull()))
    last = (edits.groupBy("user_id", "sku")
                 .agg(F.max_by(F.struct(*[c for c in edits.columns if c.startswith("u_")], "requested_at"),
                               "request_id").alias("e")))
    m = F.col("e").isNotNull()
    joined = products.join(last, ["user_id", "sku"], "left")

    def pick(new, old):
        return F.when(m, F.col(f"e.{new}")).otherwise(F.col(old)).alias(old)

    return joined.select("user_id", "sku", pick("u_name", "product_name"), pick("u_category", "category"),
                         pick("u_warehouse", "warehouse"), pick("u_cost", "cost_price"),
                         pick("u_sell", "sell_price"), pick("u_stock", "current_stock"),
                         pick("u_min", "min_stock_level"), pick("u_description", "description"),
                         "created_at", pick("requested_at", "updated_at"))


def consolidate_po_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines merged per (order, SKU), priced at catalog cost, with line and order totals."""
    cost = products.groupBy("user_id", "sku").agg(F.min("cost_price").alias("unit_cost"))
    lines = (items.where(F.col("quantity") >= 1)
                  .join(orders.select(F.col("id").alias("po_id"), "user_id").distinct(), "po_id")
                  .join(cost, ["user_id", "sku"])
                  .groupBy("po_id", "user_id", "sku")
                  .agg(F.sum("quantity").cast("bigint").alias("quantity"), F.first("unit_cost").alias("unit_cost"))
                  .withColumn("line_total", (F.col("quantity").cast("decimal(20,0)") * F.col("unit_cost"))
                              .cast("decimal(38,2)")))
    return lines.withColumn("order_total", F.sum("line_total").over(Window.partitionBy("po_id"))
                            .cast("decimal(38,2)"))


def add_suppliers(requests: DataFrame) -> DataFrame:
    """New supplier rows for create requests that carry a string supplier_name."""
    v = F.col("v")
    return (requests_of(requests, "supplier_create")
            .select("request_id", "user_id", "parse_ok",
                    json_string(v, "supplier_name").alias("supplier_name"),
                    json_string(v, "contact_person").alias("contact_person"),
                    json_string(v, "contact_email").alias("contact_email"),
                    json_string(v, "phone").alias("phone"),
                    json_int(v, "lead_time_days", "int").alias("lead_time_days"),
                    json_string(v, "address").alias("address"),
                    F.col("requested_at").alias("created_at"))
            .where(F.col("parse_ok") & F.col("supplier_name").isNotNull())
            .drop("parse_ok"))


def delete_suppliers(suppliers: DataFrame, orders: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcome per delete request and the suppliers left.

    A supplier is deleted by the first request of its owner when no order
    refers to it; that request is the first in request order among the
    owner's requests for the id, so a window per supplier id decides it.
    """
    req = (requests_of(requests, "supplier_delete")
           .select("request_id", "user_id", json_int(F.col("v"), "supplier_id").alias("supplier_id")))
    owners = suppliers.groupBy(F.col("id").alias("supplier_id")).agg(F.first("user_id").alias("owner"))
    used = orders.select("supplier_id").distinct().withColumn("in_use", F.lit(True))
    j = req.join(owners, "supplier_id", "left").join(used, "supplier_id", "left")
    own = F.col("owner") == F.col("user_id")
    free_own = own & F.col("in_use").isNull()
    w = Window.partitionBy("supplier_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.min(F.when(free_own, F.col("request_id"))).over(w)
    outcomes = decided(j.select("request_id", "user_id", "supplier_id",
                                F.when(free_own & (F.col("request_id") == first), "deleted")
                                 .when(own & F.col("in_use"), "in_use")
                                 .otherwise("not_found").alias("outcome")))
    gone = outcomes.where(F.col("outcome") == "deleted").select(F.col("supplier_id").alias("id"))
    return outcomes, suppliers.join(gone, "id", "left_anti")


def create_purchase_orders(suppliers: DataFrame, requests: DataFrame, last_order: int = 0,
                           last_line: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Outcome per order request, new order headers and new order lines.

    New ids follow the last ones in use. An order with a quantity that is not whole is invalid.
    """
    v = F.col("v")
    items_t = "array<struct<sku:string,qty:decimal(30,6),unit_price:decimal(20,6)>>"
    req = (requests_of(requests, "po_create")
           .select("request_id", "user_id", "requested_at", "parse_ok",
                   json_int(v, "supplier_id").alias("supplier_id"),
                   F.try_to_date(json_string(v, "expected_delivery")).alias("expected_delivery"),
                   F.schema_of_variant(F.variant_get(v, "$.items", "variant")).alias("items_type"),
                   F.try_variant_get(v, "$.items", items_t).alias("items")))
    item_ok = F.forall("items", lambda i: i["sku"].isNotNull() & (i["qty"] == F.floor(i["qty"]))
                       & i["qty"].try_cast("int").isNotNull() & i["unit_price"].try_cast("decimal(10,2)").isNotNull()
                       & i["unit_price"].isNotNull())
    valid = (F.col("parse_ok") & F.col("supplier_id").isNotNull() & F.col("items").isNotNull()
             & F.col("items_type").startswith("ARRAY") & F.coalesce(item_ok, F.lit(False)))
    own = suppliers.select(F.col("id").alias("supplier_id"), F.col("user_id").alias("owner")).distinct()
    j = req.join(own, (req["supplier_id"] == own["supplier_id"]) & (req["user_id"] == own["owner"]), "left") \
           .drop(own["supplier_id"])
    total = F.aggregate("items", F.lit(0).cast("decimal(38,2)"),
                        lambda acc, i: acc + i["qty"].cast("decimal(20,0)")
                        * F.round(i["unit_price"], 2).try_cast("decimal(10,2)"))
    outcome = (F.when(~valid, "invalid").when(F.col("owner").isNull(), "unknown_supplier").otherwise("created"))
    res = decided(j.select("request_id", "user_id", "requested_at", "supplier_id", "expected_delivery", "items",
                           outcome.alias("outcome"),
                           F.when(outcome == "created", F.size("items")).cast("int").alias("item_count"),
                           F.when(outcome == "created", total).try_cast("decimal(12,2)").alias("total_amount")))
    created = res.where(F.col("outcome") == "created")
    headers = created.select((F.col("request_id") + last_order).alias("id"), "user_id", "supplier_id",
                             F.lit("pending").alias("status"), "total_amount", "expected_delivery",
                             F.col("requested_at").alias("created_at"))
    lines = created.select((F.col("request_id") + last_order).alias("po_id"), "request_id", F.posexplode("items").alias("pos", "i")) \
        .select("po_id", (F.shiftleft("request_id", 20) + F.col("pos") + last_line + 1).alias("id"), F.col("i.sku").alias("sku"),
                F.col("i.qty").cast("int").alias("quantity"),
                F.round(F.col("i.unit_price"), 2).cast("decimal(10,2)").alias("unit_price"))
    return res.select("request_id", "user_id", "outcome", "item_count", "total_amount"), headers, lines


def append_movements(ledger: DataFrame, moves: DataFrame) -> DataFrame:
    """The stored ledger with new rows under ids above all ids in use."""
    last = ledger.agg(F.max("id")).first()[0] or 0
    new = moves.withColumn("id", F.monotonically_increasing_id() + last + 1).withColumn("quantity", F.col("quantity").cast("int"))
    return ledger.unionByName(new)


def receive_purchase_orders(orders: DataFrame, items: DataFrame, products: DataFrame, tenants: DataFrame,
                            requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Apply receipts: outcomes, updated orders, updated catalog and new ledger rows.

    Only the first receipt by the owner of a pending order receives it; the
    rest see it received. Stock gains each received order's line quantities
    once, summed per product before the join.
    """
    req = (requests_of(requests, "po_receive")
           .select("request_id", "user_id", "requested_at", json_int(F.col("v"), "po_id").alias("po_id")))
    heads = orders.groupBy(F.col("id").alias("po_id")).agg(F.first("user_id").alias("owner"),
                                                           F.first("status").alias("status"))
    j = req.join(heads, "po_id", "left")
    own = F.col("owner") == F.col("user_id")
    pend = own & (F.col("status") == "pending")
    w = Window.partitionBy("po_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.min(F.when(pend, F.col("request_id"))).over(w)
    line_n = items.groupBy("po_id").agg(F.count(F.lit(1)).alias("n"))
    res = (j.withColumn("outcome", F.when(~F.coalesce(own, F.lit(False)), "not_found")
                                     .when(pend & (F.col("request_id") == first), "received")
                                     .otherwise("not_pending"))
            .join(line_n, "po_id", "left")
            .withColumn("lines", F.when(F.col("outcome") == "received", F.coalesce("n", F.lit(0)))
                        .otherwise(0).cast("int")))
    res = decided(res.select("request_id", "user_id", "requested_at", "po_id", "outcome", "lines"))
    received = res.where(F.col("outcome") == "received").select("po_id", "user_id", "requested_at")
    new_orders = (orders.join(received.select(F.col("po_id").alias("id")).withColumn("r", F.lit(True)), "id", "left")
                        .withColumn("status", F.when(F.col("r"), F.lit("received")).otherwise(F.col("status")))
                        .drop("r"))
    names = tenants.select(F.col("id").alias("user_id"), F.col("username").alias("performed_by"))
    moves = (received.join(items, "po_id")
                     .join(names, "user_id", "left")
                     .select("user_id", "sku", F.lit(None).cast("string").alias("product_name"),
                             F.lit("in").alias("movement_type"), "quantity",
                             F.format_string("PO-%04d received", "po_id").alias("note"),
                             F.lit(None).cast("string").alias("reference"), "performed_by",
                             F.col("requested_at").alias("created_at")))
    gain = moves.groupBy("user_id", "sku").agg(F.sum("quantity").cast("bigint").alias("gain"))
    new_products = (products.join(gain, ["user_id", "sku"], "left")
                            .withColumn("current_stock", (F.col("current_stock")
                                        + F.coalesce("gain", F.lit(0))).cast("int"))
                            .select(*products.columns))
    return res.select("request_id", "po_id", "outcome", "lines"), new_orders, new_products, moves


ADDING_TYPES = ["in", "return"]


def adjustment_requests(requests: DataFrame) -> DataFrame:
    """Manual stock adjustments with their signed ``delta`` and whether they are ``valid``."""
    v = F.col("v")
    delta = F.when(F.col("movement_type").isin(ADDING_TYPES), F.col("quantity")).otherwise(-F.col("quantity"))
    return (requests_of(requests, "stock_adjustment")
            .select("request_id", "user_id", "requested_at", "parse_ok",
                    json_string(v, "sku").alias("sku"), json_string(v, "movement_type").alias("movement_type"),
                    json_int(v, "quantity", "int").alias("quantity"), json_string(v, "note").alias("note"),
                    json_string(v, "reference").alias("reference"))
            .withColumn("valid", F.col("parse_ok") & F.col("sku").isNotNull() & F.col("movement_type").isNotNull()
                        & F.col("quantity").isNotNull() & F.col("note").isNotNull())
            .withColumn("delta", delta))


_STEP = "user_id bigint, sku string, request_id bigint, delta bigint, ok boolean, new_stock bigint"


def _fold_adjustments(batches):
    """Carry each product's stock from step to step over rows sorted by product and request."""
    product, stock = None, 0
    for pdf in batches:
        ok, after = [], []
        for user, sku, delta, opening in zip(pdf["user_id"], pdf["sku"], pdf["delta"], pdf["stock"]):
            if (user, sku) != product:
                product, stock = (user, sku), int(opening)
            new = stock + int(delta)
            ok.append(new >= 0)
            after.append(new)
            stock = new if new >= 0 else stock
        yield pdf.drop(columns="stock").assign(ok=ok, new_stock=after)


def adjust_stock(products: DataFrame, tenants: DataFrame, requests: DataFrame
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply manual adjustments in request order per product; return (outcomes, products, ledger rows).

    ``in`` and ``return`` add, every other type subtracts. A step that would
    make stock negative is rejected and leaves stock unchanged, so each
    outcome depends on the earlier ones: the adjustments of one product lie
    sorted in one partition and are walked through once, batch by batch.
    """
    req = adjustment_requests(requests)
    keys = products.groupBy("user_id", "sku").agg(F.min("current_stock").alias("stock"),
                                                  F.min("product_name").alias("product_name"))
    known = req.where("valid").join(keys, ["user_id", "sku"], "inner")
    per_step = decided(known.select("user_id", "sku", "request_id", F.col("delta").cast("bigint").alias("delta"), "stock")
                            .repartition("user_id", "sku").sortWithinPartitions("user_id", "sku", "request_id")
                            .mapInPandas(_fold_adjustments, _STEP))
    outcomes = (req.drop("delta").join(per_step.drop("user_id", "sku"), "request_id", "left")
                   .select("request_id", "user_id", "sku",
                           F.when(~F.col("valid"), "invalid").when(F.col("ok").isNull(), "unknown_sku")
                            .when(F.col("ok"), "accepted").otherwise("negative_stock").alias("outcome"),
                           F.when(F.col("ok"), F.col("delta")).cast("int").alias("delta"),
                           F.when(F.col("ok"), F.col("new_stock")).cast("int").alias("new_stock")))
    final = (per_step.where("ok").groupBy("user_id", "sku")
                     .agg(F.max_by("new_stock", "request_id").cast("int").alias("new_stock")))
    new_products = (products.join(final, ["user_id", "sku"], "left")
                            .withColumn("current_stock", F.coalesce("new_stock", "current_stock"))
                            .select(*products.columns))
    names = tenants.select(F.col("id").alias("user_id"), F.col("username").alias("performed_by"))
    accepted = outcomes.where(F.col("outcome") == "accepted").select("request_id", "delta")
    moves = (req.drop("delta").join(accepted, "request_id")
                .join(keys.select("user_id", "sku", "product_name"), ["user_id", "sku"])
                .join(names, "user_id", "left")
                .select("user_id", "sku", "product_name", "movement_type", F.col("delta").alias("quantity"),
                        "note", "reference", "performed_by", F.col("requested_at").alias("created_at")))
    return outcomes, new_products, moves
