"""Raw stock events: decode, validate, quarantine, sales rows, floored stock ledger, lag stats.

The feed carries JSON messages with a broker offset ``seq``; a redelivered
message repeats its ``seq`` and bytes, so ``seq`` identifies an event.
Identical content under different ``seq`` values are separate, valid events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import (
    int_from_text,
    number_within,
    parse_iso_utc,
    variant_text,
)
from shelfwise.session import work_dir

SALE, RESTOCK = "SALE", "INVENTORY_UPDATE"

#: The fields of a message, and whether each may be an integer as well as a string.
MESSAGE_FIELDS = {"user_id": True, "product_id": False, "quantity": True, "transaction_type": False, "timestamp": False}

# Notes written on automated ledger rows, as the event consumer labels them.
SALE_NOTE = "Automated Sale (Simulator)"
RESTOCK_NOTE = "Automated Restock (Simulator)"
SYSTEM_ACTOR = "System"


def distinct_events(raw: DataFrame) -> DataFrame:
    """One row per seq (redeliveries carry the same seq and bytes).

    Rows with text are compared by sorting. They are dealt out first, as they would
    otherwise be sorted before and after.
    """
    return raw.repartition("seq").dropDuplicates(["seq"])


def decode_events(raw: DataFrame) -> DataFrame:
    """Parse each message into the five typed event fields.

    A message that is not a JSON object has ``parse_ok`` false and null
    fields. Integers accept a JSON integer or a string holding one; strings
    must be JSON strings; the timestamp is ISO-8601 converted to UTC.
    """
    # As the only element of an array, text after the object is an error instead of being skipped.
    # Exploding that one value keeps filters above from parsing each message again.
    parsed = raw.select("*", F.explode(F.array(F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))))).alias("_a"))
    # All fields are taken out of an object together, and the type and text of each are read once.
    shape = f"struct<{', '.join(f'{name}: variant' for name in MESSAGE_FIELDS)}>"
    fields = parsed.withColumn("_v", F.when(F.try_variant_get("_a", "$[1]", "variant").isNull(), F.try_variant_get("_a", "$[0]", shape)))
    texts = fields.select(*raw.columns, F.col("_v").isNotNull().alias("parse_ok"),
                          *[variant_text(F.col("_v")[name], integers).alias(f"_{name}") for name, integers in MESSAGE_FIELDS.items()])
    return texts.select(
        *raw.columns,
        "parse_ok",
        int_from_text(F.col("_user_id"), "bigint").alias("user_id"),
        F.col("_product_id").alias("product_id"),
        int_from_text(F.col("_quantity"), "int").alias("quantity"),
        F.col("_transaction_type").alias("transaction_type"),
        parse_iso_utc(F.col("_timestamp")).alias("event_time"),
    )


def validate_events(decoded: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (first failing check), ``is_valid`` and ``kind``.

    Negative quantities pass; unknown types are valid but ``ignored``.
    """
    reason = (F.when(~F.col("parse_ok"), "malformed")
               .when(F.coalesce(F.col("user_id"), F.lit(0)) == 0, "missing_user")
               .when(F.coalesce(F.col("product_id"), F.lit("")) == "", "missing_product")
               .when(F.coalesce(F.col("quantity"), F.lit(0)) == 0, "missing_quantity")
               .when(F.coalesce(F.col("transaction_type"), F.lit("")) == "", "missing_type")
               .when(F.col("event_time").isNull(), "missing_time"))
    kind = (F.when(F.col("reject_reason").isNotNull(), F.lit(None))
             .when(F.col("transaction_type") == SALE, "sale")
             .when(F.col("transaction_type") == RESTOCK, "restock")
             .otherwise("ignored"))
    return (decoded.withColumn("reject_reason", reason)
                   .withColumn("is_valid", F.col("reject_reason").isNull())
                   .withColumn("kind", kind))


def prepared_events(raw: DataFrame) -> DataFrame:
    """Distinct, decoded and validated events. Decoded fields are shorter than messages, so they are told apart last."""
    return distinct_events(validate_events(decode_events(raw)))


def rejected_events(events: DataFrame) -> DataFrame:
    """Quarantine rows: raw message and reason for every rejected event."""
    return (events.where(F.col("reject_reason").isNotNull())
                  .select("seq", "received_at", "value", "reject_reason"))


def sales_from_events(events: DataFrame) -> DataFrame:
    """A sales row per valid SALE event, unknown SKUs included."""
    return (events.where(F.col("kind") == "sale")
                  .select("seq", "user_id", "product_id", "quantity",
                          F.col("event_time").alias("timestamp")))


def catalog_keys(products: DataFrame) -> DataFrame:
    """One row per exact (user_id, sku) with its opening stock and name."""
    return (products.groupBy("user_id", "sku")
                    .agg(F.min("current_stock").alias("opening_stock"),
                         F.min("product_name").alias("product_name"),
                         F.max("updated_at").alias("updated_at")))


def applied_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """Valid sale and restock events of catalog products, with opening stock and name."""
    keys = catalog_keys(products).withColumnRenamed("sku", "product_id")
    return (events.where(F.col("kind").isin("sale", "restock"))
                  .join(keys, ["user_id", "product_id"], "inner"))


def stock_ledger(events: DataFrame, products: DataFrame, chunk: int = 1 << 20, order: Sequence[str] = ("seq",),
                 clock: Column | None = None) -> DataFrame:
    """Stock after every applied event, per product in the order of the given columns.

    Together the columns must tell all events of a product apart. ``clock`` is a number
    that never falls in that order, by default the first column.

    A sale of q sets stock to max(0, s - q); a restock adds q. The floor
    makes this a non-linear fold, but it has a closed form (Lindley's
    recursion): with P the opening stock plus the running signed sum,
    stock = P - least(0, running min of P over sale rows).

    Both terms are associative scans, so a product's history is cut into
    ranges of ``chunk`` clock values that are scanned in parallel; per-chunk
    totals and minima are then combined in chunk order (a handful of rows
    per product) and applied back. A product holding a large share of all
    events is therefore spread over many tasks instead of one. The scanned
    rows are checkpointed to the shared checkpoint folder so decoding and the
    chunk scan run once for both the rows and the chunk summaries.
    """
    applied = applied_events(events, products)
    work_dir(applied.sparkSession)
    key = ["user_id", "product_id"]
    sale = F.col("kind") == "sale"
    delta = F.when(sale, -F.col("quantity")).otherwise(F.col("quantity")).cast("bigint")
    w = Window.partitionBy(*key, "chunk").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local = (applied.withColumn("chunk", F.floor((F.col(order[0]) if clock is None else clock) / F.lit(chunk)))
                    .repartition(int(applied.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key, "chunk")
                    .withColumn("d", delta)
                    .withColumn("lp", F.sum("d").over(upto))
                    .withColumn("lmin", F.min(F.when(sale, F.col("lp"))).over(upto))
                    .withColumn("lmin_prev", F.min(F.when(sale, F.col("lp"))).over(before))
                    .checkpoint(eager=True))
    summary = (local.groupBy(*key, "chunk")
                    .agg(F.sum("d").alias("total"), F.min(F.when(sale, F.col("lp"))).alias("cmin"),
                         F.first("opening_stock").alias("opening")))
    wc = Window.partitionBy(*key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary
               .withColumn("offset", F.col("opening").cast("bigint")
                           + F.coalesce(F.sum("total").over(wc), F.lit(0).cast("bigint")))
               .withColumn("prior_min", F.min(F.col("offset") + F.col("cmin")).over(wc))
               .select(*key, "chunk", "offset", "prior_min"))
    zero = F.lit(0).cast("bigint")
    joined = local.join(summary, key + ["chunk"])
    p = F.col("offset") + F.col("lp")
    c_now = F.least(zero, F.coalesce(F.col("prior_min"), zero), F.coalesce(F.col("offset") + F.col("lmin"), zero))
    c_prev = F.least(zero, F.coalesce(F.col("prior_min"), zero),
                     F.coalesce(F.col("offset") + F.col("lmin_prev"), zero))
    return joined.select(*order, "user_id", F.col("product_id").alias("sku"), "kind", "quantity",
                         (p - F.col("d") - c_prev).cast("int").alias("stock_before"),
                         (p - c_now).cast("int").alias("stock_after"),
                         (sale & (p < c_prev)).alias("floored"),
                         "event_time", "product_name")


def event_movements(events: DataFrame, products: DataFrame) -> DataFrame:
    """One ledger row per applied event, with the full signed quantity."""
    applied = applied_events(events, products)
    sale = F.col("kind") == "sale"
    return applied.select(
        "seq", "user_id", F.col("product_id").alias("sku"), "product_name",
        F.when(sale, "out").otherwise("in").alias("movement_type"),
        F.when(sale, -F.col("quantity")).otherwise(F.col("quantity")).cast("int").alias("quantity"),
        F.when(sale, SALE_NOTE).otherwise(RESTOCK_NOTE).alias("note"),
        F.lit(None).cast("string").alias("reference"),
        F.lit(SYSTEM_ACTOR).alias("performed_by"),
        F.col("event_time").alias("created_at"))


def final_stock(events: DataFrame, products: DataFrame) -> DataFrame:
    """Stock per catalog product after all applied events, with the last event time."""
    ledger = stock_ledger(events, products)
    last = (ledger.groupBy("user_id", "sku")
                  .agg(F.max_by(F.struct("stock_after", "event_time"), "seq").alias("l"),
                       F.count(F.lit(1)).alias("events_applied")))
    keys = catalog_keys(products)
    return (keys.join(last, ["user_id", "sku"], "left")
                .select("user_id", "sku",
                        F.coalesce(F.col("l.stock_after"), F.col("opening_stock")).alias("stock_level"),
                        F.coalesce("events_applied", F.lit(0)).cast("bigint").alias("events_applied"),
                        F.col("l.event_time").alias("last_updated"),
                        "updated_at"))


def lag_ms(events: DataFrame) -> DataFrame:
    """Delivery lag (receive time minus event time) in milliseconds for decoded events."""
    micros = F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(
        F.col("event_time").cast("timestamp"))
    return (events.where(F.col("event_time").isNotNull())
                  .select("seq", "user_id", (micros / F.lit(1000.0)).alias("lag_ms")))


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], parts: int | None = None) -> DataFrame:
    """Exact quantiles (linear interpolation at rank p(n-1)) of one column, plus n/min/max/mean.

    Distributed order statistics: equal values are counted first, the distinct ones
    are range-partitioned, the partitions' counts give each partition's starting rank,
    and only partitions holding a target rank are summed up value by value. No single task or the Spark
    driver ever holds the whole column. The range-partitioned frame is
    checkpointed so both passes see the same partition assignment.
    """
    work_dir(df.sparkSession)
    vals = (df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
              .groupBy("x").agg(F.count(F.lit(1)).alias("times")))
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (vals.repartitionByRange(parts, "x")
                  .withColumn("pid", F.spark_partition_id())
                  .checkpoint(eager=True))
    counts = ranged.groupBy("pid").agg(F.sum("times").alias("cnt"), F.min("x").alias("lo"),
                                       F.max("x").alias("hi"), F.sum(F.col("x") * F.col("times")).alias("s"))
    whole = Window.partitionBy(F.lit(0))
    offsets = (counts
               .withColumn("start", F.coalesce(F.sum("cnt").over(
                   whole.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("n", F.sum("cnt").over(whole))
               .withColumn("gmin", F.min("lo").over(whole))
               .withColumn("gmax", F.max("hi").over(whole))
               .withColumn("gsum", F.sum("s").over(whole)))
    targets = []
    for p in probs:
        r = F.lit(p) * (F.col("n") - 1)
        targets += [F.floor(r), F.ceil(r)]
    holds = F.lit(False)
    for t in targets:
        holds = holds | ((t >= F.col("start")) & (t < F.col("start") + F.col("cnt")))
    keep = offsets.where(holds).select("pid", "start", "n")
    picked = (ranged.join(F.broadcast(keep), "pid", "inner")
                    .withColumn("next", F.col("start") + F.sum("times").over(
                        Window.partitionBy("pid").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    at = lambda rank: F.max(F.when((rank < F.col("next")) & (rank >= F.col("next") - F.col("times")), F.col("x")))
    aggs = []
    for i, p in enumerate(probs):
        r = F.lit(p) * (F.first("n") - 1)
        lo, hi = (at(near(F.lit(p) * (F.col("n") - 1))) for near in (F.floor, F.ceil))
        aggs.append((lo + (r - F.floor(r)) * (hi - lo)).alias(f"q{i}"))
    quant = picked.agg(*aggs).withColumn("one", F.lit(1))
    summary = offsets.agg(F.first("n").alias("n"), F.first("gmin").alias("min"),
                          F.first("gmax").alias("max"), (F.first("gsum") / F.first("n")).alias("mean"))
    return summary.withColumn("one", F.lit(1)).join(quant, "one", "left").drop("one")


def ingest_lag_stats(events: DataFrame, parts: int | None = None) -> DataFrame:
    """Count, min, exact p50/p95/p99, max and mean of the delivery lag in ms."""
    q = exact_quantiles(lag_ms(events), "lag_ms", [0.5, 0.95, 0.99], parts)
    return q.select(F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.col("min").alias("min_ms"),
                    F.col("q0").alias("p50_ms"), F.col("q1").alias("p95_ms"),
                    F.col("q2").alias("p99_ms"), F.col("max").alias("max_ms"),
                    F.col("mean").alias("mean_ms"))


def lag_quantiles(events: DataFrame) -> DataFrame:
    """Per-tenant lag quantiles: of n sorted lags, those at the ranks nearest to p(n - 1).

    Lags are numbered by a range-partitioned sort, so a tenant with a large share of all
    events is spread over many tasks.
    """
    lags = lag_ms(events).where(F.col("user_id").isNotNull())
    counts = lags.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = number_within(lags, ["user_id"], [F.col("lag_ms"), F.col("seq")]).join(counts, "user_id")
    at = lambda p: F.max(F.when(F.col("position") == F.round(F.lit(p) * (F.col("n") - 1)) + 1, F.col("lag_ms")))
    return ranked.groupBy("user_id", "n").agg(at(0.5).alias("p50_ms"), at(0.95).alias("p95_ms"), at(0.99).alias("p99_ms"))
