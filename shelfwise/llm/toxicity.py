"""Toxicity scores from the words of a text and from pairs of them.

A factorization machine gives each term a weight and a short vector; the product of two
terms' vectors is the weight of both standing in one text. So it learns combinations,
such as an insult with the mention of a group, that a sum of single weights misses. Terms
are hashed words and the hashed first bytes of words, which stand for inflected forms.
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
from shelfwise.llm.words import BYTE_BASE, BYTE_CODES, _running, find_words, mix, powers, single, small, text_blocks

#: Labelled documents of each label to fit on, at most: those with the smallest hashes of their ids.
SAMPLE = 4_000
#: A term counts if at least so many documents of the sample have it; of those the most frequent.
LEAST, TERMS = 3, 1 << 16
#: It has a weight of its own if its share of toxic documents lies so many standard
#: deviations from that of the sample, and a vector for pairs if so many documents have it.
UNUSUAL, PAIRED = 3.0, 50
STEMS = (4, 6)
SLOTS_LOG2 = 22
FACTORS = 4
EPOCHS, BATCH, RATE, PENALTY = 12, 64, 0.1, 1e-4
#: Pairs are learned after so many epochs, in smaller steps, from what single terms leave unexplained.
SINGLES_FIRST, PAIR_RATE, PAIR_DAMPING = 3, 0.04, 10.0
BLOCK_BYTES = 2 << 20
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
LOWER = np.where(np.isin(np.arange(256), range(65, 91)), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


class Model(NamedTuple):
    slots: np.ndarray  # for each value of a term's first bits, its number plus one, or 0
    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def text_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Hashed terms with the number of their text, and the number of texts, block by block."""
    for _, _, data, offsets in text_blocks(texts, BLOCK_BYTES):
        data = np.where(LETTERS[data], LOWER[data], 32).astype(np.uint8)
        words = find_words(data, offsets)
        sums, back = _running(BYTE_CODES[data], BYTE_BASE), powers(BYTE_BASE, len(data) + 1)[1][words.starts]
        before = sums[words.starts]
        hashes = [mix((sums[words.ends] - before) * back)]
        for n in STEMS:
            hashes.append(mix((sums[np.minimum(words.starts + n, words.ends)] - before) * back + np.uint64(n)))
        yield np.concatenate(hashes), np.tile(words.text, 1 + len(STEMS)), len(offsets) - 1


def known_terms(model: Model, terms: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and term numbers of the model's terms, each once per text."""
    number = model.slots[terms >> np.uint64(64 - SLOTS_LOG2)] - 1
    known = np.flatnonzero(number >= 0)
    known = known[model.terms[number[known]] == terms[known]]
    pairs = np.unique(text[known] * len(model.terms) + number[known])
    return pairs // max(len(model.terms), 1), pairs % max(len(model.terms), 1)


def raw_scores(model: Model, text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
    """Log odds of each of n texts."""
    out = model.bias + np.bincount(text, model.weights[term], n)
    for f in model.factors.T:
        out += (np.bincount(text, f[term], n) ** 2 - np.bincount(text, f[term] ** 2, n)) / 2
    return out


def _labelled_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        terms = []
        for hashes, text, n in text_terms(single(batch, "text")):
            by = np.argsort(text, kind="stable")
            terms += [np.unique(x).tobytes() for x in np.split(hashes[by], np.searchsorted(text[by], np.arange(1, n)))]
        yield pa.record_batch([pa.array(terms, pa.binary()), single(batch, "label")], names=["terms", "label"])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, n = np.unique(np.frombuffer(b"".join(single(batch, "terms").to_pylist()), dtype=np.uint64), return_counts=True)
        yield pa.record_batch([pa.array(terms.view(np.int64)), pa.array(n)], names=["term", "n"])


def _numbered_terms(chosen: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [np.intersect1d(np.frombuffer(t, dtype=np.uint64), chosen, assume_unique=True, return_indices=True)[2] for t in single(batch, "terms").to_pylist()]
            yield pa.record_batch([pa.array([t.astype(np.int32).tobytes() for t in terms], pa.binary()), single(batch, "label")], names=["terms", "label"])
    return run


def train(found: np.ndarray, rows: list[tuple[bytes, int]], toxic_share: float) -> Model:
    """Fit by stochastic gradient steps with a rate for each parameter.

    Rows hold the numbers of a document's terms among those found, and its label.
    ``toxic_share`` is that among all labelled documents, whatever the sample has.
    """
    labels = np.array([y for _, y in rows], dtype=float)
    cases = [np.frombuffer(t, dtype=np.int32) for t, _ in rows]
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    slots = np.zeros(1 << SLOTS_LOG2, dtype=np.int32)
    slots[found >> np.uint64(64 - SLOTS_LOG2)] = np.arange(1, len(found) + 1)
    count, toxic = (np.bincount(np.concatenate([*(c for c, y in zip(cases, labels, strict=True) if y or every), np.zeros(0, np.int32)]), minlength=len(found))
                    for every in (True, False))
    telling = np.abs(toxic - count * share) >= UNUSUAL * np.sqrt(count * share * (1 - share))
    paired = (count >= PAIRED)[:, None]
    draw = np.random.default_rng(7)
    model = Model(slots, found, float(np.log(share / (1 - share))), np.zeros(len(found)), draw.normal(0, 0.01, (len(found), FACTORS)) * paired)
    seen_w, seen_f = np.full(len(found), 1e-4), np.full((len(found), FACTORS), PAIR_DAMPING)
    for epoch in range(EPOCHS if len(found) else 0):
        order = draw.permutation(len(cases))
        for at in range(0, len(order), BATCH):
            batch = order[at:at + BATCH]
            text, term = np.repeat(np.arange(len(batch)), [len(cases[i]) for i in batch]), np.concatenate([cases[i] for i in batch])
            error = 1 / (1 + np.exp(-np.clip(raw_scores(model, text, term, len(batch)), -30, 30))) - labels[batch]
            used, place = np.unique(term, return_inverse=True)
            step = (np.bincount(place, error[text], len(used)) + PENALTY * model.weights[used]) * telling[used]
            seen_w[used] += step ** 2
            model.weights[used] -= RATE * step / np.sqrt(seen_w[used])
            for k in range(FACTORS if epoch >= SINGLES_FIRST else 0):
                own = model.factors[term, k]
                step = np.bincount(place, error[text] * (np.bincount(text, own, len(batch))[text] - own), len(used)) + PENALTY * model.factors[used, k]
                seen_f[used, k] += step ** 2
                model.factors[used, k] -= PAIR_RATE * step / np.sqrt(seen_f[used, k]) * paired[used, 0]
    toxic_share = np.clip(toxic_share, 1e-3, 1 - 1e-3)
    return model._replace(bias=float(np.log(toxic_share / (1 - toxic_share))))


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` documents of each label that are not held out."""
    known = training_labels(labels, label_col)
    chosen = known.where("label = 1").orderBy(F.xxhash64("id"), "id").limit(sample).union(
        known.where("label = 0").orderBy(F.xxhash64("id"), "id").limit(sample))
    rows = written(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
                       .select("text", "label").mapInArrow(_labelled_terms, "terms binary, label int"), "sampled-terms")
    found = (rows.select("terms").mapInArrow(_term_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
                 .where(F.col("n") >= LEAST).orderBy(F.desc("n"), "term").limit(TERMS).toPandas())
    terms = np.sort(found["term"].to_numpy(np.int64).view(np.uint64))
    cases = sorted((bytes(r.terms), r.label) for r in rows.mapInArrow(_numbered_terms(terms), "terms binary, label int").collect())
    return train(terms, cases, known.agg(F.mean("label")).first()[0] or 0.5)


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> DataFrame:
    """Each document's id and ``score``, the probability that its text is toxic.

    Only the text is scored: null and empty texts get the score of a text without terms,
    repeated rows equal scores. Rows with a null label are not learned from; without any
    label all scores are 0.5. Other columns are ignored. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, id_col=id_col, text_col=text_col, sample=sample)._asdict())  # bounded by the sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(**shared.value)
        for batch in small(batches):
            scores = [raw_scores(model, *known_terms(model, terms, text), n) for terms, text, n in text_terms(single(batch, "text"))]
            odds = np.clip(np.concatenate([*scores, np.zeros(0)]), -30, 30)
            yield pa.record_batch([single(batch, "id"), pa.array(1 / (1 + np.exp(-odds)))], names=["id", "score"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                .mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, score double").withColumnRenamed("id", id_col))
