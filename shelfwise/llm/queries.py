"""Jobs over a folder of stored tables, one ``<table>.parquet`` each.

Every job reads its tables whole and returns one row per document or conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (benchmark_leaks, byte_bpe, chat_snapshots, exact_copies, middle_filling, near_copies, phrases, quality,
                           repeated_passages, secrets, shards, toxicity)
from shelfwise.llm.labels import held_out
from shelfwise.llm.tables import read_table

TOXIC_FROM, GOOD_FROM = 0.5, 0.3
SHARDS = 40


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 20-word passages that stand earlier in the corpus."""
    return (repeated_passages.remove_repeated_passages(read_table(spark, root, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the first document with the same text."""
    return exact_copies.find_copies(read_table(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")


def chat_formatting(spark: SparkSession, root: str) -> DataFrame:
    """Training texts of the chats that no longer chat contains."""
    return chat_snapshots.format_chats(read_table(spark, root, "conversations"))


def benchmark_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the words and the benchmark items that it leaks."""
    leaks = benchmark_leaks.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return leaks.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the probability that it is toxic."""
    scores = toxicity.score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the probability that it is good."""
    scores = quality.score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the first document of its group of near copies."""
    groups = near_copies.near_copy_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the credentials in it."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))

    def listed(kinds: tuple[str, ...]) -> Column:
        chosen = F.filter("spans", lambda s: s["kind"].isin(*kinds))
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(secrets.KINDS[:3]), 256).alias("base_sha256"), listed(secrets.KINDS).alias("spans"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """For each document, digests of its tokens and of the bytes they decode to."""
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(read_table(spark, root, "documents")))
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("data", 256).alias("decoded_sha256"))


def middle_filling_texts(spark: SparkSession, root: str) -> DataFrame:
    """For each document, how it was cut to train filling in its middle, and digests of the result."""
    cut = middle_filling.fill_in_middle(read_table(spark, root, "documents"))
    return cut.select("doc_id", F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
                      F.sha2("output", 256).alias("output_sha256"), F.sha2(middle_filling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """For each document, its shard of 40 with nearly equal bytes, and its place there."""
    placed = shards.assign_shards(read_table(spark, root, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than by chance."""
    return phrases.mine_phrases(read_table(spark, root, "documents"))
