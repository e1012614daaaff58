"""Training text from logged chats, without the shorter snapshots of a longer chat.

A service that logs the whole chat after every turn stores each chat many times over,
every log being a prefix of the next. Rolling hashes over a chat's turns identify all
its prefixes. A chat whose own hash is a proper prefix of another is dropped, and of
equal chats the one with the smallest id stays. What is left is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import written


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with their place in the chat and two running hashes of all turns up to it."""
    turns = (turns.select(F.col("conv_id"), F.col("turn"), F.coalesce("role", F.lit("user")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
                  .where("conv_id is not null").distinct())
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    turns = turns.withColumn("place", F.row_number().over(order))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    for name, seed in (("hash_a", 1), ("hash_b", 2)):
        turns = turns.withColumn(name, F.bit_xor(F.xxhash64(F.lit(seed), "place", "role", "text")).over(so_far))
    return turns.withColumn("n_turns", F.max("place").over(Window.partitionBy("conv_id")))


def _longest(numbered: DataFrame) -> DataFrame:
    """The chats that no other chat continues or repeats: ``conv_id, n_turns, n_copies``."""
    key = ["place", "hash_a", "hash_b"]
    prefixes = numbered.where("place < n_turns").select(*key).distinct()
    return (numbered.where("place = n_turns").groupBy(*key)
                    .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
                    .join(prefixes, key, "left_anti")
                    .select("conv_id", F.col("place").alias("n_turns"), "n_copies"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One training text per chat that no other chat continues or repeats.

    ``turns`` has ``conv_id, turn, role, text``. Returns ``conv_id, n_turns, n_copies``
    (equal chats, this one included) and ``text``, each turn between ``<|im_start|>``
    with its role and ``<|im_end|>``. Turns are ordered by number; turns under one
    number by role and text, and repeated rows count once. A missing role counts as
    the user's, a missing text as empty; rows without a chat id are left out, as they
    belong to no chat. Other columns are ignored. An empty table gives no rows.
    """
    line = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>\n"))
    numbered = written(_numbered(turns), "numbered-turns")
    return (numbered.drop("n_turns").join(_longest(numbered), "conv_id")
                    .groupBy("conv_id", "n_turns", "n_copies").agg(F.sort_array(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
                    .select("conv_id", "n_turns", "n_copies", F.array_join("lines.line", "").alias("text")))
