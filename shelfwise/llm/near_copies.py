"""Groups of documents with nearly the same words, by SimHash and Golay codes.

A document's 64-bit fingerprint holds the majority of each bit over the hashes of its
``SHINGLE``-word runs. Fingerprints that differ in at most ``MAX_BITS`` bits are linked.

Fingerprints are cut into segments of 23, 23 and 18 bits. If two of them differ in three
bits or fewer, at least two of the three segments differ in one bit at most. A segment is
read as a word of the binary Golay code, where each of the 2**23 words lies within three
bits of exactly one of 4,096 codewords. A segment one bit away decodes to the same
codeword or to one of about five others. So a fingerprint is filed under the codewords of
each pair of its segments, and looked up under the nearby codewords of each pair. The
join compares the fingerprints themselves and keeps the true links only. Equal
fingerprints are joined first, so a large group of copies is one entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import written
from shelfwise.llm.words import single, small

SHINGLE = 3
MAX_BITS = 3
SEED = 42
#: First bit and length of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Generator polynomial of the (23, 12) binary Golay code.
GENERATOR = 0b101011100011


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Unsigned 64-bit SimHash of a text; 0 for a text without words."""
    text = b" ".join((text or "").encode().lower().split())
    if not text:
        return 0
    blanks = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 32)
    starts, ends = [0, *(blanks + 1).tolist()], [*blanks.tolist(), len(text)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(text[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:], strict=False)] or [digest(text, SEED)]
    # Byte k of a lane counts bit 8k + lane; 255 rows cannot overflow it.
    lanes = np.zeros((-(-len(hashes) // 255) * 255, 8), dtype=np.uint64)
    np.right_shift(np.array(hashes, dtype=np.uint64)[:, None], np.arange(8, dtype=np.uint64), out=lanes[:len(hashes)])
    lanes &= np.uint64(0x0101010101010101)
    counts = lanes.reshape(-1, 255, 8).sum(axis=1).view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits((counts.T.ravel() * 2 > len(hashes)), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            prints = np.array([fingerprint(t.as_py(), shingle) for t in single(batch, "text")], dtype=np.uint64)
            yield pa.record_batch([single(batch, "id"), single(batch, "text_hash"), pa.array(prints.view(np.int64))],
                                  names=["id", "text_hash", "print"])
    return run


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials by the generator."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def _corrections() -> np.ndarray:
    """For each syndrome the only error of three bits or fewer that has it."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, dtype=np.int64)
    table[_syndromes(errors)] = errors
    return table


def codeword_keys(prints: np.ndarray) -> tuple[list[np.ndarray], list[list[int]]]:
    """For each fingerprint its own three pair keys, and all nearby ones."""
    corrections, own, near = _corrections(), [], []
    for start, length in SEGMENTS:
        segment = (prints >> np.uint64(start) & np.uint64((1 << length) - 1)).astype(np.int64)
        flips = np.array([0, *(1 << np.arange(length))])
        around = segment[:, None] ^ flips
        codes = (around ^ corrections[_syndromes(around)]) >> 11
        own.append(codes[:, 0])
        near.append([np.unique(c) for c in codes])
    pairs = list(combinations(range(3), 2))
    key = lambda p, a, b: (p << 24) + (a << 12) + b
    return ([key(p, own[a], own[b]) for p, (a, b) in enumerate(pairs)],
            [np.concatenate([key(p, near[a][i][:, None], near[b][i]).ravel() for p, (a, b) in enumerate(pairs)])
             for i in range(len(prints))])


def _file_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        prints = single(batch, "print").to_numpy()
        own, near = codeword_keys(prints.view(np.uint64))
        offsets = np.cumsum([0, *map(len, near)])
        yield pa.record_batch([pa.array(prints), pa.ListArray.from_arrays(np.arange(0, 3 * len(prints) + 1, 3, dtype=np.int32), np.stack(own, 1).ravel().astype(np.int32)),
                               pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate([*near, []]).astype(np.int32))],
                              names=["print", "own", "near"])


def find_links(prints: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of the distinct fingerprints in ``print`` with MAX_BITS or fewer different bits."""
    keys = written(prints.mapInArrow(_file_keys, "print long, own array<int>, near array<int>"), "fingerprint-keys")
    filed = keys.select(F.col("print").alias("b"), F.explode("own").alias("key"))
    sought = keys.select(F.col("print").alias("a"), F.explode("near").alias("key"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    return sought.join(filed, (sought.key == filed.key) & close).select("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node, root``.

    Alternates the large-star and small-star steps, which shorten every path to the
    smallest node and need about as many rounds as the logarithm of the longest path.
    """
    def towards_smallest(edges: DataFrame, large: bool) -> DataFrame:
        turned = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
        around = edges.union(turned) if large else edges
        smallest = around.groupBy("u").agg(F.min("v").alias("w")).withColumn("w", F.least("u", "w"))
        moved = around.join(smallest, "u").where("v > u" if large else "v != w").select(F.col("v").alias("u"), F.col("w").alias("v"))
        return (moved if large else moved.union(smallest.select("u", "w"))).where("u != v").distinct()

    state = lambda e: tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
    edges = written(links.select(F.col("b").alias("u"), F.col("a").alias("v")), "links")
    before = None
    while (now := state(edges)) != before:
        before = now
        larger_first = towards_smallest(edges, True).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        edges = written(towards_smallest(larger_first, False), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns one row per document: its id, ``print`` (the fingerprint as a signed number),
    ``component_id`` (the smallest id in its group), ``text_hash`` and ``kept`` (whether
    it is the document with that id). Texts without words, null included, have
    fingerprint 0 and are linked like any other; texts shorter than a shingle are hashed
    whole. Rows without an id join groups but never name one unless they are alone there.
    Rows that repeat an id and a text are one document. Other columns are ignored. An
    empty table gives no rows.
    """
    rows = written(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
                       .mapInArrow(_fingerprints(shingle), f"id {docs.schema[id_col].dataType.simpleString()}, text_hash long, print long"), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("first")
    distinct = rows.groupBy("print").agg(first)
    roots = components(find_links(distinct.select("print")))
    grouped = distinct.join(roots, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    groups = grouped.groupBy("root").agg(F.min("first").alias("first"))
    groups = grouped.select("print", "root").join(groups, "root").select("print", "first")
    return (rows.join(groups, "print")
                .select(F.col("id").alias(id_col), "print", F.col("first.id").alias("component_id"), "text_hash",
                        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("kept")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """The documents without those whose group has one with a smaller id; the rules are those of :func:`near_copy_groups`."""
    gone = near_copy_groups(docs, id_col, text_col, shingle).where("not kept").select(F.col(id_col).alias("_gone_id"), F.col("text_hash").alias("_gone_hash"))
    return docs.join(gone, F.col(id_col).eqNullSafe(F.col("_gone_id")) & (F.xxhash64(text_col) == F.col("_gone_hash")), "left_anti")
