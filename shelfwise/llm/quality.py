"""Quality scores of documents from the look of their text.

Random Fourier features of a document's statistics approximate a Gaussian kernel. Every
partition sums its share of the normal equations, so ridge regression takes all labelled
rows and the driver solves one small system. Isotonic regression over the binned scores
turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.labels import training_labels
from shelfwise.llm.tables import written
from shelfwise.llm.words import find_words, sequence_hashes, single, small, text_blocks, word_hashes

FEATURES = 256
RIDGE = 1e-3
BINS = 1000
#: Partitions that sum the equations; each sends FEATURES rows.
SUMMERS = 32
BLOCK_BYTES = 2 << 20
#: Classes of bytes whose share of a text counts.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"|<>{}[]\\/_=+~^`", b"#$%&*@", b"\n\r", bytes(range(128, 256)))


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # of the random features
    raw: np.ndarray  # scores between which
    probability: np.ndarray  # these are interpolated


_CLASS_OF_BYTE = np.stack([np.isin(np.arange(256), list(c)) for c in CLASSES], axis=1).astype(float)


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text; null counts as empty."""
    out = [np.zeros((0, 8 + len(CLASSES)))]
    for _, _, data, offsets in text_blocks(texts, BLOCK_BYTES):
        words = find_words(data, offsets)
        hashes = word_hashes(data, words.starts, words.ends)
        length, size, count = words.ends - words.starts, np.diff(offsets), words.counts
        bytes_seen = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
        again = np.zeros(len(hashes), dtype=bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])

        def mean(values: np.ndarray) -> np.ndarray:
            return np.bincount(words.text[:len(values)], values, len(count)) / np.maximum(count, 1)

        def distinct(items: np.ndarray) -> np.ndarray:
            keys = np.sort(items >> np.uint64(24) | words.text[:len(items)].astype(np.uint64) << np.uint64(40))
            return mean_of(keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]] >> np.uint64(40))

        def mean_of(text: np.ndarray) -> np.ndarray:
            return np.bincount(text.astype(np.int64), minlength=len(count)) / np.maximum(count, 1)

        out.append(np.stack([np.log1p(size), np.log1p(count), mean(length), mean(length > 12), mean(length < 3), mean(again),
                             distinct(hashes), distinct(sequence_hashes(hashes, 2)),
                             *(bytes_seen @ _CLASS_OF_BYTE / np.maximum(size, 1)[:, None]).T], axis=1))
    return np.concatenate(out)


def random_features(x: np.ndarray, mean: np.ndarray, scale: np.ndarray, width: float = 4.0) -> np.ndarray:
    """Features whose products approximate a Gaussian kernel of ``width`` standard deviations."""
    draw = np.random.default_rng(20240229)
    directions, phases = draw.normal(size=(x.shape[1], FEATURES)) / width, draw.uniform(0, 2 * np.pi, FEATURES)
    waves = np.cos((x - mean) / scale @ directions + phases) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, np.ones((len(x), 1))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def isotonic(score: np.ndarray, label: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The rising sequence closest to the mean labels of sorted scores (pool adjacent violators)."""
    pools: list[list[float]] = []
    for total, n in zip(label[np.argsort(score)], count[np.argsort(score)], strict=True):
        pools.append([total, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, n, width = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + width]
    return np.repeat([t / n for t, n, _ in pools], [w for _, _, w in pools])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, stats`` of every document, written once and read from the work folder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            stats = statistics(single(batch, "text"))
            rows = pa.ListArray.from_arrays(np.arange(0, stats.size + 1, stats.shape[1], dtype=np.int32), stats.astype(np.float32).ravel())
            yield pa.record_batch([single(batch, "id"), rows], names=["id", "stats"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return written(texts.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, stats array<float>"), "text-statistics")


def fit(stats: DataFrame, labels: DataFrame, label_col: str = "quality") -> Model:
    """Fit on all labelled documents that are not held out.

    Without any labelled document every score is 0.5.
    """
    n = 8 + len(CLASSES)
    spread = stats.agg(*[f(F.get("stats", F.lit(i))).alias(f"{k}{i}") for i in range(n) for k, f in (("m", F.mean), ("s", F.stddev_pop))]).first()
    mean, scale = (np.array([spread[f"{k}{i}"] or 0.0 for i in range(n)]) for k in "ms")
    scale = np.maximum(scale, 1e-6)
    known = written(stats.join(training_labels(labels, label_col), "id").select("stats", "label"), "labelled-statistics")

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in small(batches):
            z = random_features(_matrix(single(batch, "stats")), mean, scale)
            total += z.T @ np.column_stack([z, single(batch, "label").to_numpy()])
        yield pa.record_batch([pa.array(range(FEATURES + 1), pa.int32()), pa.array(total.tolist())], names=["i", "row"])

    sums = np.zeros((FEATURES + 1, FEATURES + 2))
    for r in known.coalesce(SUMMERS).mapInArrow(equations, "i int, row array<double>").toLocalIterator():  # SUMMERS matrices at most
        sums[r.i] += r.row
    if not sums.any():
        return Model(mean, scale, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    weights = np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(FEATURES + 1), sums[:, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            raw = random_features(_matrix(single(batch, "stats")), mean, scale) @ weights
            yield pa.record_batch([pa.array(np.clip(np.round(raw * BINS), -BINS, 2 * BINS).astype(np.int32)), single(batch, "label")], names=["bin", "label"])

    bins = known.mapInArrow(binned, "bin int, label int").groupBy("bin").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("bin").toPandas()
    score = bins["bin"].to_numpy() / BINS
    return Model(mean, scale, weights, score, isotonic(score, bins["good"].to_numpy(float), bins["n"].to_numpy(float)))


def probability(model: Model, stats: np.ndarray) -> np.ndarray:
    return np.interp(random_features(stats, model.mean, model.scale) @ model.weights, model.raw, model.probability)


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and ``score``, the probability that its text is good.

    Only the text is scored: empty and null texts have the statistics of an empty text,
    and repeated rows equal scores. Rows without a label, or with a null one, are scored
    but not learned from. Other columns are ignored. An empty table gives no rows.
    """
    stats = text_statistics(docs, id_col, text_col)
    model = fit(stats, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            yield pa.record_batch([single(batch, "id"), pa.array(probability(model, _matrix(single(batch, "stats"))))], names=["id", "score"])

    return stats.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns.

    Null and empty texts are scored as an empty text, repeated rows stay or go together,
    and an empty table stays empty. Without usable labels every score is 0.5.
    """
    model = fit(text_statistics(docs, id_col, text_col), labels)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(probability(model, statistics(texts).astype(np.float32)))

    return docs.where(score(F.col(text_col)) >= threshold)
