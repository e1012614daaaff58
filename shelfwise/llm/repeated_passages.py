"""Removal of long passages that also stand earlier in a corpus.

A passage is cut out if it has at least ``window`` words and also stands earlier (in a
document with a smaller id, or earlier in the same document). Every run of ``window``
words is looked up by its hash; the words themselves are not compared. Neighbouring runs
that are found side by side earlier are joined to a factor, with a pointer to that place.

The reference index is split over the cluster. Every run of ``window`` words is filed
under its smallest hashed phrase of ``PHRASE`` words, so equal runs meet in one shard
wherever they stand, and consecutive runs mostly share a shard and travel together. Runs
of a phrase that is so frequent that it would fill a shard are filed by their own hash. A
block of texts is first parsed against itself, which leaves at most one copy of a run
per block to send; a passage that fills the corpus therefore does not fill a shard. The
pieces a shard finds are joined at their boundaries when the words are removed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.llm.words import Words, find_words, mix, sequence_hashes, single, small, text_blocks, word_hashes

WINDOW = 20
PHRASE = 8
BLOCK_BYTES = 2 << 20
#: Phrases are counted in so many buckets for each shard. A bucket with more than one
#: part in SHARE of a shard's even load has its runs spread.
BUCKETS, SHARE = 64, 4
#: Counts of so many buckets travel in one row.
SLICE = 1 << 13
#: Rows without an id count as the last documents.
NO_ID = (1 << 63) - 1
_FACTOR = "doc long, part long, start long, length long, source_doc long, source_part long, source_start long"
_NAMES = [c.split()[0] for c in _FACTOR.split(", ")]


def _pack(values: np.ndarray, width: int = 8) -> bytes:
    """Integers as byte planes: equal high bytes lie together and compress away."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(data: bytes, width: int = 8) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel().astype(np.int64)


def _numbered(doc: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's text as a number in corpus order, and for each number a row that has it."""
    by = np.lexsort((part, doc))
    new = np.ones(len(by), dtype=bool)
    new[1:] = (doc[by][1:] != doc[by][:-1]) | (part[by][1:] != part[by][:-1])
    number = np.empty(len(by), dtype=np.int64)
    number[by] = np.cumsum(new) - 1
    return number, by[new]


def _repeats(runs: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose run also starts earlier, and for each the row where it starts first."""
    by = np.argsort(runs)
    same = runs[by][1:] == runs[by][:-1]
    among = np.zeros(len(runs), dtype=bool)
    among[1:] = same
    among[:-1] |= same
    rows = by[among]
    rows = rows[np.lexsort((start[rows], doc[rows], runs[rows]))]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = runs[rows][1:] != runs[rows][:-1]
    first = rows[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))] if len(rows) else rows
    later = (doc[rows] != doc[first]) | (start[rows] != start[first])
    return rows[later], first[later]


def _factors(doc: np.ndarray, start: np.ndarray, source_doc: np.ndarray, source_start: np.ndarray,
             window: int, docs: np.ndarray, parts: np.ndarray) -> list[np.ndarray]:
    """Join repeated runs that follow each other both here and in the source.

    ``docs`` and ``parts`` hold the id and the part of each numbered text.
    """
    by = np.lexsort((start, doc))
    again = np.zeros(len(by), dtype=bool)  # a row given twice has each of its runs twice
    again[1:] = (np.diff(doc[by]) == 0) & (np.diff(start[by]) == 0)
    by = by[~again]
    doc, start, source_doc, source_start = (x[by] for x in (doc, start, source_doc, source_start))
    opens = np.ones(len(doc), dtype=bool)
    opens[1:] = ((np.diff(doc) != 0) | (np.diff(start) != 1) | (np.diff(source_doc) != 0)
                 | (np.diff(source_start) != 1))
    at = np.flatnonzero(opens)
    length = np.diff(np.append(at, len(doc))) + window - 1
    return [docs[doc[at]], parts[doc[at]], start[at], length, docs[source_doc[at]], parts[source_doc[at]], source_start[at]]


def _runs(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block, the words where a run starts, and each run's hash and smallest phrase."""
    words = find_words(data, offsets)
    hashes = word_hashes(data, words.starts, words.ends)
    runs = sequence_hashes(hashes, window)
    phrases = sequence_hashes(hashes, PHRASE)
    smallest = phrases[:len(runs)].copy()
    for k in range(1, window - PHRASE + 1):
        np.minimum(smallest, phrases[k:k + len(runs)], out=smallest)
    whole = np.flatnonzero(words.text[:len(runs)] == words.text[len(words.text) - len(runs):])
    return words, whole, runs[whole], smallest[whole] >> np.uint64(4)


def _count_phrases(window: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(BUCKETS * shards, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(single(batch, "text"), BLOCK_BYTES):
                phrase = _runs(data, offsets, window)[3]
                count += np.bincount((phrase % np.uint64(len(count))).astype(np.int64), minlength=len(count))
        slices = [_pack(count[at:at + SLICE]) for at in range(0, len(count), SLICE)]
        if count.any():
            yield pa.record_batch([pa.array(range(len(slices)), pa.int64()), pa.array(slices, pa.binary()),
                                   pa.array([int(count.sum())] * len(slices), pa.int64())], names=["slice", "counts", "total"])
    return run


def _add_counts(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        totals: Counter[int] = Counter()
        for batch in batches:
            for r in batch.to_pylist():
                counts[r["slice"]] = counts.get(r["slice"], 0) + _unpack(r["counts"])
                totals[r["slice"]] += r["total"]
        for k, count in counts.items():
            yield pa.record_batch([pa.array(k * SLICE + np.flatnonzero(count * SHARE * shards > totals[k]))], names=["bucket"])
    return run


def frequent_phrases(docs: DataFrame, text_col: str, window: int, shards: int) -> np.ndarray:
    """Buckets of phrases whose runs would take up much of a shard; fewer than ``SHARE * shards``."""
    found = (docs.select(F.col(text_col).alias("text")).mapInArrow(_count_phrases(window, shards), "slice long, counts binary, total long")
                 .repartition("slice").mapInArrow(_add_counts(shards), "bucket long").collect())
    return np.array([r.bucket for r in found], dtype=np.int64)


def _index_blocks(window: int, shards: int, frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = np.zeros(BUCKETS * shards, dtype=bool)
        spread[frequent] = True
        for batch in batches:
            docs, parts = (single(batch, c).to_numpy(zero_copy_only=False) for c in ("doc", "part"))
            for row, to, data, offsets in text_blocks(single(batch, "text"), BLOCK_BYTES):
                words, whole, runs, phrase = _runs(data, offsets, window)
                if not len(runs):
                    continue
                phrase = np.where(spread[phrase % np.uint64(len(spread))], mix(runs), phrase)
                shard = (phrase % np.uint64(shards)).astype(np.int64)
                number, holder = _numbered(docs[row:to], parts[row:to])
                text, start = words.text[whole], words.place[whole]
                doc, known = number[text], (docs[row:to][holder], parts[row:to][holder])
                later, first = _repeats(runs, doc, start)
                keep = np.ones(len(runs), dtype=bool)
                keep[later] = False
                factors = _factors(doc[later], start[later], doc[first], start[first], window, *known)
                owner = mix((factors[0] ^ factors[1]).view(np.uint64)) % np.uint64(shards)
                found = {s: [_pack(x[sent]) for x in factors] for s, sent in _split(owner.astype(np.int64), shards)}
                kept = np.flatnonzero(keep)
                out = []
                for s, sent in _split(shard[kept], shards):
                    at = np.sort(kept[sent])
                    new = np.ones(len(at), dtype=bool)
                    new[1:] = (np.diff(at) != 1) | (np.diff(text[at]) != 0)
                    begin = np.flatnonzero(new)
                    first_run = at[begin]
                    out.append((s, _pack(runs[at], 7), *(_pack(x[doc[first_run]]) for x in known), _pack(start[first_run], 4),
                                _pack(np.diff(np.append(begin, len(at))), 4), found.pop(s, None)))
                out += [(s, b"", b"", b"", b"", b"", x) for s, x in found.items()]
                columns = list(zip(*out, strict=True)) or [[]] * 7
                yield pa.record_batch([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:6]),
                                       pa.array(columns[6], pa.list_(pa.binary()))],
                                      names=["shard", "runs", "docs", "parts", "starts", "lengths", "found"])
    return run


def _split(shard: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of each shard that occurs."""
    by = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[by], np.arange(shards + 1))
    for s in np.flatnonzero(np.diff(edges)):
        yield int(s), by[edges[s]:edges[s + 1]]


def _parse_shard(window: int):
    def run(table: pa.Table) -> pa.Table:
        runs, segments, done = [], [], []
        for r in table.to_pylist():
            if r["found"]:
                done.append([_unpack(x) for x in r["found"]])
            if r["runs"]:
                runs.append(_unpack(r["runs"], 7))
                segments.append((_unpack(r["docs"]), _unpack(r["parts"]), _unpack(r["starts"], 4), _unpack(r["lengths"], 4)))
        if runs:
            runs = np.concatenate(runs)
            docs, parts, starts, length = map(np.concatenate, zip(*segments, strict=True))
            number, holder = _numbered(docs, parts)
            doc = np.repeat(number, length)
            start = np.repeat(starts - (np.cumsum(length) - length), length) + np.arange(len(runs))
            later, first = _repeats(runs, doc, start)
            done.append(_factors(doc[later], start[later], doc[first], start[first], window, docs[holder], parts[holder]))
        columns = [np.concatenate(x) for x in zip(*done, strict=True)] or [np.zeros(0, np.int64)] * len(_NAMES)
        return pa.table(dict(zip(_NAMES, columns, strict=True)))
    return run


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> list:
    """A number for a document's id, and one that tells apart rows under one id."""
    number = F.xxhash64(id_col) if docs.schema[id_col].dataType == StringType() else F.col(id_col).cast("long")
    return [F.when(F.col(id_col).isNull(), NO_ID).otherwise(number).alias("doc"),
            F.xxhash64(text_col).alias("part"), F.col(text_col).alias("text")]


def repeated_factors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                     shards: int | None = None) -> DataFrame:
    """Pieces of documents, of ``window`` words or more, that also stand earlier in the corpus.

    Returns ``doc, part, start, length, source_doc, source_part, source_start`` in words
    from 0; a part tells apart rows that share an id. Pieces of one passage overlap.
    """
    if not PHRASE < window <= PHRASE + 15:
        raise ValueError(f"window must lie between {PHRASE + 1} and {PHRASE + 15} words")
    shards = shards or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.select(*_keyed(docs, id_col, text_col))
                .mapInArrow(_index_blocks(window, shards, frequent_phrases(docs, text_col, window, shards)),
                            "shard int, runs binary, docs binary, parts binary, starts binary, lengths binary, found array<binary>")
                .groupBy("shard").applyInArrow(_parse_shard(window), _FACTOR))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        n_words, n_removed, kept = [], [], []
        starts, lengths = single(batch, "_starts"), single(batch, "_lengths")
        for text, start, length in zip(single(batch, "_text"), starts, lengths, strict=True):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            if start.is_valid and len(start):
                change = np.zeros(len(words) + 1, dtype=np.int64)
                begin = start.values.to_numpy()
                np.add.at(change, begin, 1)
                np.add.at(change, begin + length.values.to_numpy(), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        names = [c for c in batch.schema.names if c not in ("_text", "_starts", "_lengths")]
        yield pa.record_batch([*(single(batch, c) for c in names), pa.array(n_words, pa.int64()),
                               pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                              names=["_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW, shards: int | None = None) -> DataFrame:
    """Each document without the words that lie in a repeated run of ``window`` words.

    Returns one row per document: its id, ``n_words``, ``n_removed`` and ``kept_text``,
    the other words joined by one blank. Runs are judged on the input, so the first
    copy of a passage always stays. Documents are taken in the order of their ids, or of a
    hash of them where ids are text. A null text has no words; a text shorter than
    ``window`` words keeps them all. Rows without an id count as the last documents.
    Rows that repeat both id and text are one document given twice: each gets the
    result of that document. Other columns are ignored. An empty table gives no rows.
    """
    factors = (repeated_factors(docs, id_col, text_col, window, shards)
               .groupBy("doc", "part")
               .agg(F.collect_list("start").alias("_starts"), F.collect_list("length").alias("_lengths")))
    parts = docs.select(F.col(id_col).alias("_id"), *_keyed(docs, id_col, text_col))
    return (parts.join(factors, ["doc", "part"], "left")
                 .select("_id", F.col("text").alias("_text"), "_starts", "_lengths")
                 .mapInArrow(_cut, f"_id {docs.schema[id_col].dataType.simpleString()}, n_words long, n_removed long, kept_text string")
                 .withColumnRenamed("_id", id_col))
