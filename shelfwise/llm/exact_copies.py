"""Removal of documents whose text another document repeats.

Texts are equal when they match after every run of white space became one blank.
A first pass files a digest of each text in a counting Bloom filter, sized by the number
of documents up to a limit, and keeps the slots that were hit twice or more. In a second pass only documents all of
whose slots are among those can have a copy: they alone are shuffled and grouped, and
the rest pass straight through. A full filter sends more rows to the shuffle but never
changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import written

#: Slots of the filter for each document, and at most. The slots hit twice are sent to every
#: executor, as 16 bytes for each 64 slots at most: 32 MB.
SLOTS_EACH, MOST_SLOTS = 8, 1 << 27


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of white space made one blank; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def _slots(digest: Column, slots: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(slots)) for seed in (1, 2)]


def filter_slots(digests: DataFrame) -> int:
    return min(MOST_SLOTS, 1 << max(16, (SLOTS_EACH * digests.count()).bit_length()))


def repeated_slots(digests: DataFrame, slots: int) -> DataFrame:
    """The filter: ``word, bits`` with a set bit for each slot that two or more rows hit."""
    hits = digests.select(F.explode(F.array(*_slots(F.col("digest"), slots))).alias("slot"))
    return (hits.groupBy("slot").count().where("count > 1")
                .groupBy(F.shiftright("slot", 6).alias("word"))
                .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")))


def _flagged(rows: DataFrame, filter_words: DataFrame, slots: int) -> DataFrame:
    """Add ``maybe``: whether every slot of the row's digest is set in the filter."""
    tests = []
    for i, slot in enumerate(_slots(F.col("digest"), slots)):
        words = filter_words.select(F.col("word").alias(f"_word{i}"), F.col("bits").alias(f"_bits{i}"))
        rows = (rows.withColumn(f"_slot{i}", slot)
                    .join(F.broadcast(words), F.shiftright(f"_slot{i}", 6) == F.col(f"_word{i}"), "left"))
        tests.append(F.expr(f"coalesce(shiftright(_bits{i}, cast(_slot{i} & 63 as int)) & 1, 0) = 1"))
    return rows.withColumn("maybe", tests[0] & tests[1]).drop(
        *[f"_{c}{i}" for c in ("word", "bits", "slot") for i in range(2)])


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                slots: int | None = None) -> DataFrame:
    """Which document of each group of equal texts stays.

    Returns one row per document: its id, ``keep_id`` (the smallest id of the group),
    ``group_size``, ``kept`` and ``digest``. Null and blank texts are compared like any
    other. Rows without an id come last; of rows that repeat an id and a text one is
    kept. Other columns are ignored. An empty table gives no rows.
    """
    digests = written(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
                                  F.monotonically_increasing_id().alias("row")), "text-digests")
    slots = slots or filter_slots(digests)
    rows = _flagged(digests, repeated_slots(digests, slots), slots)
    group = (rows.where("maybe").groupBy("digest")
                 .agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"),
                      F.count(F.lit(1)).alias("group_size")))
    grouped = (rows.where("maybe").join(group, "digest")
                   .select("id", F.col("first.id").alias("keep_id"), "group_size",
                           (F.col("row") == F.col("first.row")).alias("kept"), "digest"))
    alone = rows.where("not maybe").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                           F.lit(True).alias("kept"), "digest")
    return alone.unionByName(grouped).withColumnRenamed("id", id_col)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                slots: int | None = None) -> DataFrame:
    """The documents without those whose text a document with a smaller id has.

    All columns stay as they are; the rules are those of :func:`find_copies`.
    """
    digests = written(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), "text-digests")
    slots = slots or filter_slots(digests)
    words = repeated_slots(digests, slots)
    kept = (_flagged(digests, words, slots).where("maybe").groupBy("digest")
            .agg(F.min(F.struct(F.col("id").isNull(), "id")).alias("first"))
            .select(F.col("digest").alias("_digest"), F.col("first.id").alias("_keep")))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = _flagged(docs.select(row, F.col(id_col).alias("_id"), text_digest(F.col(text_col)).alias("digest")), words, slots)
    first = (rows.where("maybe")
                 .join(kept, (F.col("digest") == F.col("_digest")) & F.col("_id").eqNullSafe(F.col("_keep")), "left_semi")
                 .dropDuplicates(["digest"]))
    return rows.where("not maybe").select("row").unionByName(first.select("row")).select("row.*")
