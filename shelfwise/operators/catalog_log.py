"""Catalog request log: CSV upload parsing and the ordered replay of catalog requests.

Creates, bulk and CSV imports, edits and deletes are replayed in request
order. A bulk import that must abort on any duplicate ties the outcomes of
its SKUs together, so the SKUs that a tenant's imports of this kind name replay
as one group; every other SKU replays on its own, which spreads a busy
tenant over many groups. A group holds only request items plus the catalog rows
those requests name (never the whole catalog), and its requests pass by in order
without being held together.
Products no request names are carried over by an anti join without
entering Python.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.expressions import json_bool, json_int, json_number, json_string, money
from shelfwise.operators.changes import PRODUCT_COLUMNS, requests_of
from shelfwise.session import run_dir
from shelfwise.sources.sinks import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CSV_FIELDS = ["sku", "product_name", "category", "warehouse", "cost_price", "sell_price", "current_stock",
              "min_stock_level"]
_PRICE = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
_COUNT = r"^[+-]?[0-9]+$"


def _price(c: str):
    return F.when(F.col(c).rlike(_PRICE), F.col(c).try_cast("decimal(10,2)"))


def _count(c: str):
    return F.when(F.col(c).rlike(_COUNT), F.col(c).try_cast("int"))


def read_product_csv(requests: DataFrame) -> DataFrame:
    """Parse product CSV uploads: one row per kept data line with eight typed fields.

    The header and blank lines are skipped; fields split on commas outside
    double quotes, are trimmed and unquoted; numbers that are not wholly
    numeric become null; rows without SKU or name are dropped.
    """
    lines = (requests.where(F.col("kind") == "product_csv")
             .select("request_id", "user_id", "requested_at",
                     F.posexplode(F.split(F.regexp_replace("payload", "\r\n", "\n"), "\n")).alias("i", "text"))
             .withColumn("text", F.regexp_replace("text", "\r$", ""))
             .where((F.col("i") > 0) & (F.trim("text") != "")))
    out = lines.withColumn("line", F.row_number().over(
        Window.partitionBy("request_id").orderBy("i")).cast("int"))
    cells = F.from_csv("text", ", ".join(f"{c} string" for c in CSV_FIELDS),
                       {"escape": '"', "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"})
    out = out.withColumn("cells", cells).select("*", *[F.trim(F.coalesce(F.col("cells")[c], F.lit(""))).alias(c) for c in CSV_FIELDS])
    return (out.where((F.col("sku") != "") & (F.col("product_name") != ""))
               .select("request_id", "user_id", "line", "sku", "product_name", "category", "warehouse",
                       _price("cost_price").alias("cost_price"), _price("sell_price").alias("sell_price"),
                       _count("current_stock").alias("current_stock"),
                       _count("min_stock_level").alias("min_stock_level"), "requested_at"))


ITEM_COLUMNS = ["user_id", "request_id", "position", "op", "skip", "valid", "sku", "product_name", "category",
                "warehouse", "cost_price", "sell_price", "current_stock", "min_stock_level", "description",
                "requested_at"]


def _json_item(e):
    return [json_string(e, "sku").alias("sku"), json_string(e, "product_name").alias("product_name"),
            json_string(e, "category").alias("category"), json_string(e, "warehouse").alias("warehouse"),
            money(json_number(e, "cost_price")).alias("cost_price"),
            money(json_number(e, "sell_price")).alias("sell_price"),
            json_int(e, "current_stock", "int").alias("current_stock"),
            json_int(e, "min_stock_level", "int").alias("min_stock_level"),
            json_string(e, "description").alias("description")]


def _required_ok():
    return (F.col("sku").isNotNull() & F.col("product_name").isNotNull() & F.col("cost_price").isNotNull()
            & F.col("sell_price").isNotNull())


def request_items(requests: DataFrame, kinds: set[str]) -> DataFrame:
    """Catalog request items as uniform rows (one per product in a request)."""
    parts = []
    if "product_create" in kinds:
        c = requests_of(requests, "product_create")
        parts.append(c.select("user_id", "request_id", F.lit(1).alias("position"), F.lit("create").alias("op"),
                              F.lit(False).alias("skip"), "parse_ok", *_json_item(F.col("v")), "requested_at")
                      .withColumn("valid", F.col("parse_ok") & _required_ok()).drop("parse_ok"))
    if "product_bulk" in kinds:
        b = requests_of(requests, "product_bulk")
        b = b.select("user_id", "request_id", "requested_at", "parse_ok",
                     F.coalesce(json_bool(F.col("v"), "skip_duplicates"), F.lit(True)).alias("skip"),
                     F.try_variant_get(F.col("v"), "$.products", "array<variant>").alias("items"))
        b = b.where(F.col("items").isNull() | (F.size("items") > 0))  # an empty list has no items; an unreadable one is invalid
        ex = b.select("user_id", "request_id", "requested_at", "skip", "parse_ok",
                      F.posexplode_outer("items").alias("pos", "e"))
        items = ex.select("user_id", "request_id", (F.coalesce("pos", F.lit(0)) + 1).alias("position"),
                          F.lit("bulk").alias("op"), "skip", "parse_ok", *_json_item(F.col("e")), "requested_at",
                          F.col("e").isNull().alias("no_item"))
        ok = F.col("parse_ok") & ~F.col("no_item") & _required_ok()
        items = items.withColumn("valid", F.min(ok.cast("int")).over(Window.partitionBy("request_id")) == 1)
        parts.append(items.drop("parse_ok", "no_item"))
    if "product_update" in kinds:
        u = requests_of(requests, "product_update")
        u = u.select("user_id", "request_id", F.lit(1).alias("position"), F.lit("update").alias("op"),
                     F.lit(False).alias("skip"), "parse_ok", *_json_item(F.col("v")), "requested_at")
        parts.append(u.withColumn("valid", F.col("parse_ok") & _required_ok() & F.col("current_stock").isNotNull()
                                  & F.col("min_stock_level").isNotNull()).drop("parse_ok"))
    if "product_delete" in kinds:
        d = requests_of(requests, "product_delete")
        nulls = [F.lit(None).cast(t).alias(n) for n, t in [
            ("product_name", "string"), ("category", "string"), ("warehouse", "string"),
            ("cost_price", "decimal(10,2)"), ("sell_price", "decimal(10,2)"), ("current_stock", "int"),
            ("min_stock_level", "int"), ("description", "string")]]
        parts.append(d.select("user_id", "request_id", F.lit(1).alias("position"), F.lit("delete").alias("op"),
                              F.lit(False).alias("skip"), json_string(F.col("v"), "sku").alias("sku"), *nulls,
                              "requested_at")
                      .withColumn("valid", F.col("sku").isNotNull()))
    if "product_csv" in kinds:
        c = read_product_csv(requests)
        parts.append(c.select("user_id", "request_id", F.col("line").alias("position"), F.lit("csv").alias("op"),
                              F.lit(True).alias("skip"), "sku", "product_name", "category", "warehouse",
                              F.coalesce("cost_price", F.lit(0).cast("decimal(10,2)")).alias("cost_price"),
                              F.coalesce("sell_price", F.lit(0).cast("decimal(10,2)")).alias("sell_price"),
                              F.coalesce("current_stock", F.lit(0)).alias("current_stock"),
                              F.coalesce("min_stock_level", F.lit(0)).alias("min_stock_level"),
                              F.lit(None).cast("string").alias("description"), "requested_at",
                              F.lit(True).alias("valid")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*ITEM_COLUMNS)


REPLAY_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("request_id", T.LongType()),
    T.StructField("position", T.IntegerType()), T.StructField("outcome", T.StringType()),
    T.StructField("user_id", T.LongType()), T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("warehouse", T.StringType()), T.StructField("cost_price", T.DecimalType(10, 2)),
    T.StructField("sell_price", T.DecimalType(10, 2)), T.StructField("current_stock", T.IntegerType()),
    T.StructField("min_stock_level", T.IntegerType()), T.StructField("description", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("updated_at", T.TimestampNTZType()),
])
_EDIT = ["product_name", "category", "warehouse", "cost_price", "sell_price", "current_stock", "min_stock_level",
         "description"]
_COUNTS = ("current_stock", "min_stock_level")


def _product(row, **changes) -> dict:
    """A catalog entry from a replay row; missing values become None, whole numbers stay whole."""
    entry = {c: None if pd.isna(v := getattr(row, c)) else int(v) if c in _COUNTS else v for c in _EDIT}
    return {**entry, "created_at": row.created_at, "updated_at": row.updated_at, **changes}


def _apply_item(r, catalog: dict) -> str:
    """Apply one item of a request to the catalog and say what became of it."""
    known = catalog.get(r.sku)
    if r.op in ("create", "bulk", "csv"):
        if known:
            return "duplicate" if r.op == "create" else "skipped"
        new = _product(r)
        new.update({c: new[c] or 0 for c in _COUNTS})
        catalog[r.sku] = new if r.op == "create" else {**new, "description": None}
        return "inserted"
    if known is None:
        return "unknown_sku" if r.op == "adjust" else "not_found"
    if r.op == "delete":
        del catalog[r.sku]
        return "deleted"
    if r.op == "update":
        catalog[r.sku] = _product(r, created_at=known["created_at"])
        return "updated"
    stock = known["current_stock"] + int(r.current_stock)
    if r.op == "adjust" and stock < 0:
        return "negative_stock"
    known["current_stock"] = stock
    return "accepted"


def _apply_request(items: list, catalog: dict) -> list[dict]:
    """Apply a request's items in order; an import that may not skip duplicates aborts as a whole."""
    skus = [r.sku for r in items]
    if not items[0].valid:
        outcomes = ["invalid"] * len(items)
    elif items[0].op == "bulk" and not items[0].skip and (len(set(skus)) < len(skus) or any(s in catalog for s in skus)):
        outcomes = ["aborted"] * len(items)
    else:
        outcomes = [_apply_item(r, catalog) for r in items]
    return [{"kind": "outcome", "request_id": r.request_id, "position": r.position, "outcome": o, "user_id": r.user_id,
             "sku": r.sku, "product_name": catalog[r.sku]["product_name"] if o == "accepted" else None}
            for r, o in zip(items, outcomes)]


def _replay_frame(records: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(records, columns=[f.name for f in REPLAY_SCHEMA.fields], dtype=object)
    frame = frame.where(frame.notna(), None)
    return frame.assign(created_at=pd.to_datetime(frame["created_at"]), updated_at=pd.to_datetime(frame["updated_at"]))


def _replay_sorted(batches):
    """Walk through rows sorted by replay group, stored products first, then requests in order.

    Only the group's products and the items of the current request are held.
    """
    group, catalog, items, records = None, {}, [], []

    def close_group():
        return [{"kind": "product", "user_id": group[0], "sku": sku, **p} for sku, p in catalog.items()]

    for pdf in batches:
        for r in pdf.itertuples(index=False):
            if items and ((r.user_id, r.replay_group) != group or r.request_id != items[0].request_id):
                records += _apply_request(items, catalog)
                items = []
            if (r.user_id, r.replay_group) != group:
                records += close_group()
                group, catalog = (r.user_id, r.replay_group), {}
            if r.op == "seed":
                catalog[r.sku] = _product(r)
            else:
                items.append(r)
        yield _replay_frame(records)
        records = []
    if items:
        records += _apply_request(items, catalog)
    yield _replay_frame(records + close_group())


def coupled_skus(imports: DataFrame) -> DataFrame:
    """Groups of SKUs that imports of ``user_id, request_id, sku`` name together, directly or through others.

    Returns ``user_id, sku, together``, a number for each group. Every round takes the
    smallest number along an import and then along the number found so far, so long chains
    of imports take few rounds.
    """
    spark = imports.sparkSession
    keep = lambda df: stored(df, run_dir(spark, "coupled_skus"))
    members = keep(imports.select("user_id", "request_id", "sku", F.xxhash64("user_id", "sku").alias("node")).distinct())
    state = lambda df: df.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
    roots = members.select("node", F.col("node").alias("root")).distinct()
    before, now = None, state(roots)
    while now != before:
        smallest = members.join(roots, "node").groupBy("request_id").agg(F.min("root").alias("smallest"))
        nearer = members.join(smallest, "request_id").groupBy("node").agg(F.min("smallest").alias("root"))
        further = nearer.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = keep(nearer.join(further, "root").select("node", F.least("root", "next").alias("root")))
        before, now = now, state(roots)
    return members.select("user_id", "sku", "node").distinct().join(roots, "node").select("user_id", "sku", F.col("root").alias("together"))


def replay_catalog(products: DataFrame, requests: DataFrame, kinds: set[str],
                   stock_changes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply catalog requests of the given kinds in order; return (final catalog, outcomes).

    ``stock_changes`` are taken in at their place in the order: ``(user_id, request_id, op, valid,
    sku, quantity)`` with op ``adjust`` (refused below zero) or ``receive``. Their outcomes
    carry the product's name at that point.
    """
    items = request_items(requests, kinds)
    if stock_changes is not None:
        items = items.unionByName(stock_changes.select(
            "user_id", "request_id", F.lit(1).alias("position"), "op", F.lit(False).alias("skip"), "valid", "sku",
            F.col("quantity").alias("current_stock")), allowMissingColumns=True)
    named = items.select("user_id", "sku").where(F.col("sku").isNotNull()).distinct()
    seeds = (products.join(named, ["user_id", "sku"], "left_semi")
                     .select("user_id", F.lit(0).cast("long").alias("request_id"),
                             F.lit(0).alias("position"), F.lit("seed").alias("op"), F.lit(False).alias("skip"),
                             F.lit(True).alias("valid"), "sku", "product_name", "category", "warehouse",
                             "cost_price", "sell_price", "current_stock", "min_stock_level", "description",
                             "created_at", "updated_at"))
    rows = (items.withColumnRenamed("requested_at", "created_at").withColumn("updated_at", F.col("created_at"))
                 .unionByName(seeds))
    # Only a bulk import that aborts on any duplicate couples different SKUs. SKUs
    # that such imports link replay together; every other SKU replays on its own,
    # so a busy tenant spreads over many groups.
    coupled = coupled_skus(items.where((F.col("op") == "bulk") & ~F.col("skip") & F.col("valid")))
    rows = (rows.join(coupled, ["user_id", "sku"], "left")
                .withColumn("replay_group", F.when(F.col("sku").isNull(), "").otherwise(
                    F.coalesce(F.concat(F.lit("#"), "together"), F.concat(F.lit("="), "sku"))))
                .drop("together"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replay = (rows.repartition(parts, "user_id", "replay_group")
                  .sortWithinPartitions("user_id", "replay_group", F.col("op") != "seed", "request_id", "position")
                  .mapInPandas(_replay_sorted, REPLAY_SCHEMA))
    # Both results are read from one written table, so the log is replayed once.
    replay = stored(replay, run_dir(rows.sparkSession, "catalog_replay"))
    untouched = products.join(named, ["user_id", "sku"], "left_anti")
    final = untouched.select(*PRODUCT_COLUMNS).unionByName(
        replay.where(F.col("kind") == "product").select(*PRODUCT_COLUMNS))
    outcomes = replay.where(F.col("kind") == "outcome").select("request_id", "position", "user_id", "sku", "outcome",
                                                               "product_name")
    return final, outcomes
