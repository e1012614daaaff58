"""Rules from combinations of products: who buys these together also buys that.

Frequent combinations are mined by pattern growth, for all tenants in one job. A tenant's
products are ranked by how many baskets hold them, and dealt to up to ``GROUPS`` groups,
the more the larger the baskets are together. Each group gets every basket with one of its
products, cut after the last of them, and finds the combinations in which one of its
products is the rarest. So a basket is sent ``GROUPS`` times at most, however many products
it has, and no task sees a large tenant whole.

Only closed combinations count, those that no product can join without losing a basket:
they hold all that is to know about the others. A group can't see products that are
rarer than its own, so it also reports combinations that such a product would join. These
stand in exactly the same baskets as the closed one, which is the longest of them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUPS = 64
#: A tenant gets a group for so many products in baskets.
ENTRIES = 10_000


def ranked_products(baskets: DataFrame, support_inv: int, entries: int = ENTRIES) -> DataFrame:
    """Products in at least one of ``support_inv`` baskets, ranked from the most frequent on.

    Returns ``user_id, item, n_item, n_baskets, rank`` and ``parts``, the tenant's number of groups.
    """
    n = baskets.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_baskets"))
    counts = baskets.select("user_id", F.explode("products").alias("item")).groupBy("user_id", "item").agg(F.count(F.lit(1)).alias("n_item"))
    order = Window.partitionBy("user_id").orderBy(F.desc("n_item"), "item")
    return (counts.join(n, "user_id").where(F.col("n_item") * support_inv >= F.col("n_baskets"))
                  .withColumn("rank", F.row_number().over(order))
                  .withColumn("parts", F.least(F.lit(GROUPS), 1 + F.floor(F.sum("n_item").over(Window.partitionBy("user_id")) / entries)).cast("int")))


def dealt_baskets(baskets: DataFrame, ranked: DataFrame) -> DataFrame:
    """Each basket's ranks for every group that has one of its products: ``user_id, part, parts, bin, n_baskets, ranks``."""
    items = baskets.select("user_id", "bin_start", F.explode("products").alias("item")).join(ranked, ["user_id", "item"])
    by_basket = (items.groupBy("user_id", "bin_start", "n_baskets", "parts").agg(F.array_sort(F.collect_list("rank")).alias("ranks")).where(F.size("ranks") > 1))
    parts = by_basket.select("*", F.explode(F.array_distinct(F.transform("ranks", lambda r: r % F.col("parts")))).alias("part"))
    last = F.array_max(F.filter("ranks", lambda r: r % F.col("parts") == F.col("part")))
    # Mining takes time while its input is small, so it is spread by hand.
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition(tasks, "user_id", "part").select("user_id", "part", "parts", F.unix_micros(F.col("bin_start").cast("timestamp")).alias("bin"), "n_baskets", F.filter("ranks", lambda r: r <= last).alias("ranks"))


def basket_bits(ranks: pd.Series) -> dict[int, int]:
    """For each product the baskets that hold it, as the set bits of one number."""
    lengths = ranks.map(len).to_numpy()
    items, place = np.concatenate([*ranks, np.zeros(0, np.int64)]).astype(np.int64), np.repeat(np.arange(len(ranks)), lengths)
    by = np.argsort(items, kind="stable")
    found, first = np.unique(items[by], return_index=True)
    out = {}
    for item, own in zip(found.tolist(), np.split(place[by], first[1:]), strict=True):
        held = np.zeros(len(ranks), dtype=np.uint8)
        held[own] = 1
        out[item] = int.from_bytes(np.packbits(held, bitorder="little").tobytes(), "little")
    return out


def closed_sets(bits: dict[int, int], item: int, least: int) -> Iterator[tuple[list[int], int]]:
    """Closed combinations of ``item`` and lower ranks in ``least`` baskets or more, each once, with their baskets.

    A closed set is extended by one product and closed again. The result counts only if
    that adds no product before the new one, as it is then reached from another set.
    """
    within = bits[item]
    lower = [r for r in sorted(bits) if r < item and (bits[r] & within).bit_count() >= least]
    start = [r for r in lower if bits[r] & within == within]
    todo = [(start, within, -1, [r for r in lower if r not in start])]
    while todo:
        have, baskets, last, others = todo.pop()
        yield [*have, item], baskets
        near = [(r, bits[r] & baskets) for r in others]
        near = [(r, b) for r, b in near if b.bit_count() >= least]
        for new, both in near:
            if new < last:
                continue
            joined = [r for r, b in near if b & both == both]
            if joined[0] == new:
                gone = set(joined)
                todo.append((sorted([*have, *joined]), both, new, [r for r, _ in near if r not in gone]))


def _mine(support_inv: int, smallest: int):
    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        bits, parts, least = basket_bits(pdf["ranks"]), int(pdf["parts"].iloc[0]), -(-int(pdf["n_baskets"].iloc[0]) // support_inv)
        marks = np.random.default_rng(0).integers(1, 1 << 62, 2)
        marks = (pdf["bin"].to_numpy(np.uint64) * np.uint64(marks[0]) + np.uint64(marks[1]))
        marks = (marks ^ (marks >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        marks ^= marks >> np.uint64(29)
        found = []
        for item in bits:
            if item % parts != key[1] or bits[item].bit_count() < least:
                continue
            for ranks, baskets in closed_sets(bits, item, least):
                if len(ranks) >= smallest:
                    held = np.unpackbits(np.frombuffer(baskets.to_bytes(len(pdf) // 8 + 1, "little"), dtype=np.uint8), count=len(pdf), bitorder="little").astype(bool)
                    found.append((key[0], ranks, baskets.bit_count(), int(marks[held].sum(dtype=np.uint64).astype(np.int64))))
        return pd.DataFrame(found, columns=["user_id", "ranks", "n", "baskets"])
    return run


def _count(key: tuple, dealt: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    bits = basket_bits(dealt["ranks"])
    counts = []
    for ranks in asked["given"]:
        common = bits[int(ranks[0])]
        for r in ranks[1:]:
            common &= bits[int(r)]
        counts.append(common.bit_count())
    return asked[["user_id", "ranks", "n", "rank"]].assign(n_given=np.array(counts, dtype=np.int64))


def bundles(dealt: DataFrame, support_inv: int, smallest: int = 3) -> DataFrame:
    """Closed combinations of ``smallest`` products or more: ``user_id, ranks, n``."""
    found = dealt.groupBy("user_id", "part").applyInPandas(_mine(support_inv, smallest), "user_id long, ranks array<int>, n long, baskets long")
    return (found.groupBy("user_id", "n", "baskets").agg(F.max_by("ranks", F.size("ranks")).alias("ranks")).select("user_id", "ranks", "n"))


def multi_product_rules(baskets: DataFrame, support_inv: int = 1000, min_confidence_inv: int = 5, entries: int = ENTRIES) -> DataFrame:
    """Rules from two or more products to one more, from all closed combinations of a tenant's baskets.

    A combination must stand in at least one of ``support_inv`` baskets. Rules have a
    confidence above 1 / ``min_confidence_inv`` and a lift of 1 or more, both decided on
    the counts. ``baskets`` are those of ``time_baskets``, best read from storage, as they
    are used several times.
    """
    ranked = ranked_products(baskets, support_inv, entries)
    dealt = dealt_baskets(baskets, ranked)
    rules = bundles(dealt, support_inv).select("*", F.explode("ranks").alias("rank")).join(ranked.select("user_id", "parts").distinct(), "user_id")
    rules = rules.withColumn("given", F.array_remove("ranks", F.col("rank"))).withColumn("part", F.array_max("given") % F.col("parts"))
    counted = (dealt.groupBy("user_id", "part").cogroup(rules.groupBy("user_id", "part"))
                    .applyInPandas(_count, "user_id long, ranks array<int>, n long, rank int, n_given long"))
    kept = (counted.where(F.col("n") * min_confidence_inv > F.col("n_given")).join(ranked, ["user_id", "rank"])
                   .where(F.col("n") * F.col("n_baskets") >= F.col("n_given") * F.col("n_item")))
    names = ranked.select("user_id", F.col("rank").alias("other"), F.col("item").alias("name"))
    given = (kept.select("*", F.explode(F.array_remove("ranks", F.col("rank"))).alias("other")).join(names, ["user_id", "other"])
                 .groupBy("user_id", "ranks", F.col("item").alias("consequent"), "n", "n_given", "n_item", "n_baskets")
                 .agg(F.array_sort(F.collect_list("name")).alias("antecedents")))
    confidence = F.col("n") / F.col("n_given")
    return given.select("user_id", "antecedents", "consequent", F.col("n").alias("baskets"), (F.col("n") / F.col("n_baskets")).alias("support"),
                        confidence.alias("confidence"), (confidence * F.col("n_baskets") / F.col("n_item")).alias("lift"))
