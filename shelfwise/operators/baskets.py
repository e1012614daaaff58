"""Co-purchase mining: time baskets, frequent items and pairs, one-to-one rules.

A basket is every sale of a tenant in one clock-aligned time bin. Only pair
rules are kept downstream, so support is counted exactly for single items and
pairs per tenant with grouped counts; pairs are generated only among items
that are frequent on their own (Apriori pruning), which bounds the pairs per
basket by the support threshold instead of the basket size.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import as_of_lit, top_k
from shelfwise.operators.reports import active_tenant_rows
from shelfwise.session import decided

#: About how many pairs of products one task counts.
PAIRS_OF_A_TASK = 1_000_000


def bin_start(ts, seconds: int):
    micros = F.unix_micros(ts.cast("timestamp"))
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(micros / width) * width).cast("timestamp_ntz")


def time_baskets(sales: DataFrame, tenants: DataFrame, as_of: dt.datetime | None = None,
                 days: int = 90, width_seconds: int = 300, min_rows: int = 50) -> DataFrame:
    """Recent sales of active tenants grouped into clock-aligned bins with at least two rows."""
    recent = (active_tenant_rows(sales, tenants)
              .where(F.col("timestamp") >= as_of_lit(as_of) - F.expr(f"INTERVAL {days} DAYS")))
    busy = (recent.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") >= min_rows).select("user_id"))
    # Rows joined by tenant would be grouped where they are, all baskets of a large tenant in
    # one task. So they are dealt out by basket first, and small tenants leave last.
    return (recent.select("user_id", "product_id", bin_start(F.col("timestamp"), width_seconds).alias("bin_start"))
                  .repartition("user_id", "bin_start")
                  .groupBy("user_id", "bin_start")
                  .agg(F.count(F.lit(1)).alias("row_count"),
                       F.array_sort(F.collect_set("product_id")).alias("products"))
                  .where(F.col("row_count") >= 2)
                  .join(busy, "user_id", "left_semi"))


def _basket_counts(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_baskets"))


def _pair_tasks(baskets: DataFrame) -> int:
    """Tasks that pairs are spread over. Pairs grow with the square of a basket, so their number decides."""
    size = F.size("products").cast("long")
    pairs = baskets.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    return max(int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / PAIRS_OF_A_TASK))


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Single items and pairs in at least ``min_support`` of a tenant's baskets.

    The threshold is tested exactly in integers: n * (1 / min_support) >= N. ``baskets``
    are best read from storage, as they are used several times.
    """
    inv = round(1 / min_support)
    nb = _basket_counts(baskets)
    items = baskets.select("user_id", "bin_start", F.explode("products").alias("item"))
    # Kept, so that an item has the same number wherever it is used.
    singles = decided(items.groupBy("user_id", "item").agg(F.count(F.lit(1)).alias("n"))
                           .join(nb, "user_id")
                           .where(F.col("n") * inv >= F.col("n_baskets"))
                           .withColumn("no", F.monotonically_increasing_id()))
    tasks = _pair_tasks(baskets)
    pruned = (items.join(singles.select("user_id", "item", "no"), ["user_id", "item"])
                   .repartition(tasks, "user_id", "bin_start")
                   .groupBy("user_id", "bin_start")
                   .agg(F.transform(F.array_sort(F.collect_list(F.struct("item", "no"))), lambda x: x["no"]).alias("items")))
    later = F.slice("items", F.col("i") + 2, F.size("items"))
    # Most pairs meet once, so counting them before they are dealt out would only take room.
    pairs = (pruned
             .select("user_id", "items", F.posexplode("items").alias("i", "a"))
             .select("user_id", "a", F.explode(later).alias("b"))
             .repartition(tasks, "user_id", "a", "b")
             .groupBy("user_id", "a", "b").agg(F.count(F.lit(1)).alias("n"))
             .join(nb, "user_id")
             .where(F.col("n") * inv >= F.col("n_baskets")))
    for side in ("a", "b"):
        pairs = pairs.join(singles.select(F.col("no").alias(side), F.col("item").alias(f"item_{side}")), side)
    return (singles.select("user_id", F.array("item").alias("items"), "n", "n_baskets")
                   .unionByName(pairs.select("user_id", F.array("item_a", "item_b").alias("items"), "n", "n_baskets"))
                   .select("user_id", "items", "n", (F.col("n") / F.col("n_baskets")).alias("support")))


def pair_rules(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Both one-to-one rules of every frequent pair; lift >= 1 decided exactly."""
    nb = _basket_counts(baskets)
    singles = (itemsets.where(F.size("items") == 1)
                       .select("user_id", F.col("items")[0].alias("item"), F.col("n").alias("n_item")))
    pairs = itemsets.where(F.size("items") == 2).select(
        "user_id", F.col("items")[0].alias("x"), F.col("items")[1].alias("y"), F.col("n").alias("n_ab"))
    both = pairs.select("user_id", F.col("x").alias("antecedent"), F.col("y").alias("consequent"), "n_ab") \
        .unionByName(pairs.select("user_id", F.col("y").alias("antecedent"),
                                  F.col("x").alias("consequent"), "n_ab"))
    a = singles.select("user_id", F.col("item").alias("antecedent"), F.col("n_item").alias("n_a"))
    b = singles.select("user_id", F.col("item").alias("consequent"), F.col("n_item").alias("n_b"))
    return (both.join(a, ["user_id", "antecedent"]).join(b, ["user_id", "consequent"]).join(nb, "user_id")
                .where(F.col("n_ab") * F.col("n_baskets") >= F.col("n_a") * F.col("n_b"))
                .select("user_id", "antecedent", "consequent",
                        (F.col("n_ab") / F.col("n_baskets")).alias("support"),
                        (F.col("n_ab") / F.col("n_a")).alias("confidence"),
                        (F.col("n_ab") / F.col("n_a") * F.col("n_baskets") / F.col("n_b")).alias("lift"),
                        "n_ab", "n_a"))


def rule_order():
    """Rule ranking: confidence, then lift, descending; then both sides ascending."""
    return [F.col("confidence").desc(), F.col("lift").desc(), F.col("antecedents"), F.col("consequents")]


def select_rules(rules: DataFrame, min_confidence_inv: int = 5, k: int = 10) -> DataFrame:
    """Each tenant's k best rules with confidence above 1/``min_confidence_inv`` (exact test)."""
    kept = (rules.where(F.col("n_ab") * min_confidence_inv > F.col("n_a"))
                 .select("user_id", F.col("antecedent").alias("antecedents"),
                         F.col("consequent").alias("consequents"), "confidence", "lift"))
    return (top_k(kept, ["user_id"], rule_order(), k)
            .select("user_id", F.col("rank").cast("int"), "antecedents", "consequents",
                    "confidence", "lift"))


def top_rules(rules: DataFrame, k: int = 5) -> DataFrame:
    """The k strongest stored rules per tenant for the insights panel."""
    return (top_k(rules.drop("rank"), ["user_id"], rule_order(), k)
            .select("user_id", F.col("rank").cast("int"), "antecedents", "consequents", "confidence"))


def rules_with_names(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Rules with SKUs replaced by product names (SKU kept when unknown), confidence in percent."""
    names = (products.groupBy("user_id", "sku").agg(F.min("product_name").alias("name")))

    def side(col: str, out: str) -> DataFrame:
        parts = rules.select("user_id", "rank", F.posexplode(F.split(col, ",")).alias("pos", "sku"))
        parts = parts.withColumn("sku", F.trim("sku"))
        named = (parts.join(names, ["user_id", "sku"], "left")
                      .withColumn("name", F.coalesce("name", "sku")))
        return (named.groupBy("user_id", "rank")
                     .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "name"))),
                                                   lambda s: s["name"]), ", ").alias(out)))

    return (rules.select("user_id", "rank",
                         F.round(F.col("confidence") * 100).cast("int").alias("confidence_pct"))
                 .join(side("antecedents", "antecedent_names"), ["user_id", "rank"])
                 .join(side("consequents", "consequent_names"), ["user_id", "rank"])
                 .select("user_id", "rank", "antecedent_names", "consequent_names", "confidence_pct"))
