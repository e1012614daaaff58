"""Documents that hold passages of evaluation benchmarks.

Words are runs of lower-cased ASCII letters and digits and of all characters outside
ASCII. Every run of ``SIZE`` words of a benchmark item is looked for in the documents;
an item with fewer words is looked for whole. The hashes of these runs form a bit set that
goes to every executor, sized by their number up to a limit. It picks out the few places of a document that
can match, and a join on the words themselves then decides. A benchmark that fills the
bit set sends more places to that join but never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import written

SIZE = 10
#: Bits of the set for each run of words, and the most that it has: 1 MB.
BITS_EACH, MOST_BITS = 32, 1 << 23
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """A text's words; none for null."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(words, "")


def _hashes(words: Column) -> Column:
    """Each word's hash, so that a word is read once and not with every run that holds it."""
    return F.transform(words, lambda w: F.xxhash64(w))


def _slot(hashes: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(hashes), F.lit(bits))


def benchmark_passages(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                       size: int = SIZE) -> DataFrame:
    """The distinct runs of words to look for: ``n, passage, items``."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), plain_words(F.col(text_col)).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("n", F.least(F.size("words"), F.lit(size)))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1), lambda i: F.slice("words", i, F.col("n")))
    return items.select("item", "n", F.explode(runs).alias("passage")).groupBy("n", "passage").agg(F.collect_set("item").alias("items"))


def _bit_set(passages: DataFrame, bits: int) -> Column:
    """The slots of all passages as a constant array of ``bits`` / 64 numbers."""
    slot = _slot(_hashes(F.col("passage")), bits)
    rows = (passages.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
                    .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("value")).collect())
    words = ["0"] * (bits // 64)
    for r in rows:
        words[r.word] = str(r.value)
    return F.split(F.lit(",".join(words)), ",").cast("array<bigint>")


def _places(n: int, slots: Column, bits: int) -> Column:
    """Runs of n words whose hash is in the bit set."""
    def may_match(i: Column) -> Column:
        slot = _slot(F.slice("hashes", i, n), bits)
        return F.getbit(F.get(slots, F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(63).cast("int")) == 1

    starts = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - (n - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(F.filter(starts, may_match),
                       lambda i: F.struct(F.lit(n).alias("n"), i.alias("at"), F.slice("words", i, n).alias("passage")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               size: int = SIZE, bits: int | None = None) -> DataFrame:
    """How much of each document is benchmark text.

    Returns one row per document: its id, ``n_words``, ``n_hit`` (words inside a
    benchmark passage), ``items`` (the benchmark items found, as sorted strings) and
    ``text_hash``. A null or empty text has no words and no hits, an empty item is never
    found, repeated items count once, and repeated documents each get their row. Other
    columns are ignored. Empty tables give no rows, or no hits.
    """
    passages = written(benchmark_passages(benchmark, size=size), "benchmark-passages")
    bits = bits or min(MOST_BITS, 1 << max(16, (BITS_EACH * passages.count()).bit_length()))
    slots, places = _bit_set(passages, bits), F.array().cast("array<struct<n:int,at:int,passage:array<string>>>")
    for n in sorted(r.n for r in passages.select("n").distinct().collect()):  # at most ``size`` lengths
        places = F.concat(places, _places(n, slots, bits))
    scanned = written(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                  plain_words(F.col(text_col)).alias("words"), F.monotonically_increasing_id().alias("row"))
                          .withColumn("hashes", _hashes(F.col("words")))
                          .select("id", "text_hash", "row", F.size("words").alias("n_words"), places.alias("places")), "benchmark-places")
    hits = scanned.select("row", F.explode("places").alias("p")).select("row", "p.*").join(passages, ["n", "passage"])
    covered = F.flatten(F.collect_list(F.sequence(F.col("at"), F.col("at") + F.col("n") - 1)))
    found = hits.groupBy("row").agg(F.size(F.array_distinct(covered)).alias("n_hit"),
                                    F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return (scanned.drop("places").join(found, "row", "left")
                   .select(F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"),
                           F.coalesce(F.col("n_hit"), F.lit(0)).cast("long").alias("n_hit"),
                           F.coalesce("items", F.array().cast("array<string>")).alias("items"), "text_hash"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               size: int = SIZE, bits: int | None = None) -> DataFrame:
    """The documents that hold no benchmark passage; the rules are those of :func:`find_leaks`."""
    leaks = (find_leaks(docs, benchmark, id_col, text_col, size, bits).where("n_hit > 0")
             .select(F.col(id_col).alias("_leak_id"), F.col("text_hash").alias("_leak_hash")))
    return docs.join(leaks, F.col(id_col).eqNullSafe(F.col("_leak_id")) & (F.xxhash64(text_col) == F.col("_leak_hash")), "left_anti")
