"""Shards of nearly equal size that keep equal texts together.

Groups go to shards by the rule of the longest processing time: the largest group first,
each to the shard with the least bytes so far, which a heap finds. Only groups that would
show in a shard's size are placed one by one; there can't be more of them than ``PARCELS``
for each shard. Smaller ones travel in as many parcels, each filled by hash. So what is
planned in one place is bounded, whatever the number of documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import written

PARCELS = 256
#: Bytes that a row takes up besides its text.
ROW_BYTES = 16
#: The rows of a shard are numbered in so many blocks at once.
BLOCKS = 1024


def schedule(sizes: Iterable[tuple[int, object]], shards: int) -> dict[object, int]:
    """A shard for each item of ``(size, item)``: the largest first, to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, item in sorted(sizes, key=lambda x: (-x[0], x[1])):
        load, shard = loads[0]
        placed[item] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def _group(text: Column) -> Column:
    """A number for each text. Should two texts share one, they only stay together too."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def plan_shards(groups: DataFrame, shards: int, parcels: int = PARCELS) -> tuple[DataFrame, DataFrame]:
    """Where the groups of ``group, size`` go: ``group, alone`` for large ones, ``parcel, shard`` for the rest."""
    cells = shards * parcels
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * cells > total
    items = (groups.groupBy("group").agg(F.sum("size").cast("decimal(38,0)").alias("size"))
                   .groupBy(large.alias("large"), F.when(large, F.col("group")).otherwise(F.pmod("group", F.lit(cells))).alias("item"))
                   .agg(F.sum("size").alias("size")))
    placed = schedule((((int(r["size"]), (r.large, r.item)) for r in items.toLocalIterator())), shards)  # 2 * cells items at most

    def table(large: bool, names: list[str]) -> DataFrame:
        rows = pd.DataFrame([(item, shard) for (kind, item), shard in placed.items() if kind == large], columns=names)
        return groups.sparkSession.createDataFrame(rows.astype("int64"), f"{names[0]} long, {names[1]} int")

    return table(True, ["group", "alone"]), table(False, ["parcel", "shard"])


def _placed(rows: DataFrame, plan: tuple[DataFrame, DataFrame], shards: int, parcels: int) -> DataFrame:
    """Add ``shard`` to rows with a ``group``; the plan's tables are small enough for every executor."""
    alone, together = plan
    return (rows.join(F.broadcast(alone), "group", "left").withColumn("parcel", F.pmod("group", F.lit(shards * parcels)))
                .join(F.broadcast(together), "parcel", "left").withColumn("shard", F.coalesce("alone", "shard")).drop("alone", "parcel"))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", parcels: int = PARCELS) -> DataFrame:
    """The shard of each document, and its place there.

    Returns one row per document: its id, ``size`` in bytes, ``text_crc32``, ``shard`` and
    ``slot``, which counts from 0 without gaps. Equal texts share a shard; null counts as
    an empty text. Slots depend on ids and texts alone, but for rows without an id. Rows
    that repeat an id each get a slot. Other columns are ignored. An empty table gives no
    rows.
    """
    text, at = F.col(text_col), F.monotonically_increasing_id()
    rows = written(docs.select(F.col(id_col).alias("id"), _size(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
                               _group(text).alias("group"), F.when(F.col(id_col).isNull(), at).alias("row")), "text-sizes")
    placed = _placed(rows, plan_shards(rows, shards, parcels), shards, parcels).withColumn("block", F.pmod(F.xxhash64("id", "group", "row"), F.lit(BLOCKS)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id", "group", "row"))
    return (placed.withColumn("number", number).join(F.broadcast(starts), ["shard", "block"])  # shards * BLOCKS rows at most
                  .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("number") - 1).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int, text_col: str = "text", files: int = 1, parcels: int = PARCELS) -> None:
    """Write the documents with all their columns to a new folder ``path``, a subfolder ``shard=n`` for each shard.

    Shards are those of :func:`assign_shards`. Each is written by ``files`` tasks. A
    column named ``shard`` is not written.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "shard"]).alias("row")
    rows = docs.select(row, _group(F.col(text_col)).alias("group"), _size(F.col(text_col)).alias("size"))
    placed = _placed(rows, plan_shards(rows.select("group", "size"), shards, parcels), shards, parcels)
    (placed.withColumn("file", F.pmod(F.monotonically_increasing_id(), F.lit(files))).repartition(shards * files, "shard", "file")
           .select("row.*", "shard").write.partitionBy("shard").parquet(path))
