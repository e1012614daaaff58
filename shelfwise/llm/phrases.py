"""Phrases whose words stand together more often than chance would have it.

A phrase is two to ``LONGEST`` words in a row inside a piece of text without stops. It
scores by the ratio of its count to that expected from its two parts, at the worst cut.

Counting every phrase would move many times the corpus. So candidates are narrowed down
first: a phrase can only be frequent if its parts are. Words are counted, then pairs of
frequent words by a hash, then longer runs of frequent pairs. Bit sets, sized by what they
hold, carry one step's findings to the next; a wrong hit in them adds a candidate and
never loses one. The candidates form double-array tries of bounded size that every
executor gets. There all positions of a block of texts walk down a trie at once, one word
a level, and the nodes that they reach are tallied by number. The tallies of all tasks
add up to the exact counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import written
from shelfwise.llm.words import BYTE_BASE, IS_BLANK, Words, find_words, mix, single, text_blocks, word_hashes

LONGEST = 5
LEAST = 100
TOP = 2000
#: Phrases in one trie, at most; more of them are counted in several scans of the texts.
TRIE_PHRASES = 1 << 20
#: Bits of a bit set for each thing it holds, and the most that it has: 32 MB.
BITS_EACH, MOST_BITS = 16, 1 << 28
BLOCK_BYTES = 1 << 20
#: The tallies of so many nodes travel in one row.
SLICE = 1 << 13
STOP = 10
#: Lower-cases ASCII letters and makes every stop the same.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))] = STOP


class Block(NamedTuple):
    data: np.ndarray  # the bytes of some texts, lower-cased
    words: Words
    left: np.ndarray  # words from each one to the end of its piece, itself included
    langs: pa.Array  # the distinct languages
    lang: np.ndarray  # that of each word, as a number


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        langs = single(batch, "lang").dictionary_encode()
        numbers = langs.indices.to_numpy()
        for row, to, data, offsets in text_blocks(single(batch, "text"), BLOCK_BYTES):
            data = PLAIN[data]
            words = find_words(data, offsets)
            n = len(words.starts)
            stops = np.cumsum(data == STOP)[words.starts]
            last = np.ones(n, dtype=bool)
            last[:-1] = (np.diff(stops) != 0) | (np.diff(words.text) != 0)
            ends = np.flatnonzero(last)
            left = ends[np.cumsum(last) - last] - np.arange(n) + 1
            yield Block(data, words, left, langs.dictionary, numbers[row:to][words.text])


def word_array(block: Block) -> pa.Array:
    """The words themselves, as one Arrow array without copies of single words."""
    offsets = np.concatenate([[0], np.cumsum(block.words.ends - block.words.starts)]).astype(np.int64)
    letters = block.data[~IS_BLANK[block.data]]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(letters))


def _lang_keys(block: Block) -> np.ndarray:
    """A hash of each word's language."""
    data = np.frombuffer("".join(names := block.langs.to_pylist()).encode(), dtype=np.uint8)
    ends = np.cumsum([len(x.encode()) for x in names], dtype=np.int64)
    if not len(data):
        return np.zeros(len(block.lang), dtype=np.uint64)
    return word_hashes(data, np.append(0, ends[:-1]).astype(np.int64), ends)[block.lang]


def phrase_keys(block: Block, longest: int) -> list[np.ndarray]:
    """Hashes of the language and the 1, 2, ... ``longest`` words from each word on, whether they lie in one piece or not."""
    hashes, total, out = word_hashes(block.data, block.words.starts, block.words.ends), _lang_keys(block), []
    for k in range(longest):
        total = total * np.uint64(BYTE_BASE)
        total[:len(total) - k] += hashes[k:]
        out.append(total := mix(total))
    return out


def _mapped(docs: DataFrame, run: Callable[[Block], dict], schema: str) -> DataFrame:
    """Apply a function that turns a block of ``lang, text`` into columns."""
    names = [c.split()[0] for c in schema.split(", ")]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            if len(block.lang):
                yield pa.record_batch([run(block)[n] for n in names], names=names)
    return docs.select("lang", "text").mapInArrow(each, schema)


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, phrase, n`` for every word."""
    def run(block: Block) -> dict:
        found = word_array(block).dictionary_encode()
        size = len(found.dictionary)
        keys, n = np.unique(block.lang.astype(np.int64) * size + found.indices.to_numpy(), return_counts=True)
        return {"lang": block.langs.take(pa.array(keys // size)), "phrase": found.dictionary.take(pa.array(keys % size)).cast(pa.string()), "n": pa.array(n)}
    return _mapped(docs, run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


class BitSet(NamedTuple):
    bits: np.ndarray
    log2: int

    def has(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> np.uint64(64 - self.log2)
        return (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def bit_set(keys: DataFrame, bits_each: int = BITS_EACH) -> BitSet:
    """The first bits of all numbers in ``key`` as a set of bounded size."""
    log2 = min(max(keys.count() * bits_each, 64), MOST_BITS).bit_length()
    slot = F.shiftrightunsigned("key", 64 - log2)
    rows = (keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
                .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toPandas())  # MOST_BITS / 32 rows at most
    out = np.zeros(1 << log2 >> 6, dtype=np.int64)
    out[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return BitSet(out.view(np.uint8), log2)


def frequent_pairs(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Hashes of the pairs that may stand in the texts ``least`` times or more: ``key``."""
    own = _mapped(words.withColumnRenamed("phrase", "text"), lambda b: {"key": pa.array(phrase_keys(b, 1)[0].view(np.int64))}, "key long")
    frequent = docs.sparkSession.sparkContext.broadcast(tuple(bit_set(own)))

    def run(block: Block) -> dict:
        words, pairs = phrase_keys(block, 2)
        known = BitSet(*frequent.value).has(words)
        known[:-1] &= known[1:]
        keys, n = np.unique(pairs[known & (block.left > 1)], return_counts=True)
        return {"key": pa.array(keys.view(np.int64)), "n": pa.array(n)}
    return _mapped(docs, run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key")


def find_candidates(docs: DataFrame, pairs: DataFrame, least: int, longest: int = LONGEST) -> DataFrame:
    """``lang, phrase`` of the runs of frequent pairs that can reach ``least`` occurrences."""
    frequent = docs.sparkSession.sparkContext.broadcast(tuple(bit_set(pairs)))

    def run(block: Block) -> dict:
        keys, text = phrase_keys(block, longest), block.data.tobytes()
        pair = BitSet(*frequent.value).has(keys[1]) & (block.left > 1)
        runs, phrases, langs, counts = pair.copy(), [], [], []
        for size in range(2, longest + 1):
            if size > 2:
                runs &= np.append(pair[size - 2:], np.zeros(size - 2, dtype=bool))[:len(pair)]
            at = np.flatnonzero(runs)
            _, first, n = np.unique(keys[size - 1][at], return_index=True, return_counts=True)
            at = at[first]
            phrases += [b" ".join(text[a:b].split()).decode() for a, b in zip(block.words.starts[at].tolist(), block.words.ends[at + size - 1].tolist(), strict=True)]
            langs.append(block.lang[at])
            counts.append(n)
        return {"lang": block.langs.take(pa.array(np.concatenate(langs))), "phrase": pa.array(phrases, pa.string()), "n": pa.array(np.concatenate(counts))}
    return (_mapped(docs, run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).select("lang", "phrase"))


class Trie(NamedTuple):
    """A double array: the child of node s by word c has its number in ``child[base[s] + c]`` if ``parent[base[s] + c]`` is s."""
    words: dict[str, int]  # the number of each word
    langs: dict[str, int]  # the node of each language
    base: np.ndarray
    parent: np.ndarray
    child: np.ndarray


def build_trie(langs: list[str], phrases: list[str]) -> tuple[Trie, np.ndarray]:
    """A trie of distinct phrases, and the node at which each of them ends."""
    split = [p.split(" ") for p in phrases]
    words = {w: i for i, w in enumerate(sorted({w for p in split for w in p}))}
    roots = {lang: i for i, lang in enumerate(sorted(set(langs)))}
    node = np.array([roots[x] for x in langs], dtype=np.int64)
    nodes, edges = len(roots), []
    for level in range(max(map(len, split), default=0)):
        rows = np.array([i for i, p in enumerate(split) if len(p) > level], dtype=np.int64)
        codes = np.array([words[split[i][level]] for i in rows.tolist()], dtype=np.int64)
        keys, place = np.unique(node[rows] * len(words) + codes, return_inverse=True)
        edges.append((keys // len(words), keys % len(words), nodes + np.arange(len(keys))))
        node[rows] = nodes + place
        nodes += len(keys)
    parents, codes, children = (np.concatenate(x) for x in zip(*edges, strict=True)) if edges else np.zeros((3, 0), np.int64)
    # Nodes with many children are placed first, while most places are free.
    first, count = np.unique(parents, return_index=True, return_counts=True)[1:]
    size = 2 * len(parents) + len(words) + 1
    parent, child, base = np.full(size, -1, np.int32), np.full(size, -1, np.int32), np.zeros(nodes, np.int32)
    draw = np.random.default_rng(1)
    for i in np.argsort(-count, kind="stable").tolist():
        own = slice(first[i], first[i] + count[i])
        for tries in (4, 64, 1024):
            at = draw.integers(0, len(parent) - len(words), tries)
            free = at[(parent[at[:, None] + codes[own]] < 0).all(axis=1)]
            if len(free):
                break
        else:
            free = [len(parent)]
            parent, child = (np.append(x, np.full(len(words) + 1, -1, np.int32)) for x in (parent, child))
        base[parents[first[i]]] = free[0]
        parent[free[0] + codes[own]], child[free[0] + codes[own]] = parents[own], children[own]
    return Trie(words, roots, base, parent, child), node


def walk(trie: Trie, block: Block, longest: int) -> np.ndarray:
    """How often each node of the trie is reached from the words of a block."""
    found = word_array(block).dictionary_encode()
    codes = np.array([trie.words.get(w, -1) for w in found.dictionary.to_pylist()], dtype=np.int64)[found.indices.to_numpy()]
    state = np.array([trie.langs.get(x, -1) for x in block.langs.to_pylist()])[block.lang]
    at, reached = np.flatnonzero(state >= 0), [np.zeros(0, dtype=np.int64)]
    state = state[at]
    for level in range(longest):
        more = block.left[at] > level
        at, state = at[more], state[more]
        code = codes[at + level]
        slot = trie.base[state] + code
        alive = (code >= 0) & (trie.parent[slot] == state)
        at, state = at[alive], trie.child[slot[alive]]
        reached.append(state)
    return np.bincount(np.concatenate(reached), minlength=len(trie.base))


def _add_tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, tally in zip(single(batch, "slice").to_pylist(), single(batch, "tally"), strict=True):
            total[k] = total.get(k, 0) + np.frombuffer(tally.as_buffer(), dtype=np.int64)
    for k, tally in total.items():
        yield pa.record_batch([pa.array(k * SLICE + np.flatnonzero(tally)), pa.array(tally[tally > 0])], names=["node", "n"])


def count_phrases(docs: DataFrame, candidates: DataFrame, longest: int = LONGEST, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """``lang, phrase, n``: how often each candidate stands in the texts."""
    spark, done = docs.sparkSession, None
    parts = -(-candidates.count() // trie_phrases)
    for part in range(parts):
        chosen = candidates.where(F.pmod(F.xxhash64("phrase", "lang"), F.lit(parts)) == part).toPandas()
        trie, ends = build_trie(chosen["lang"].tolist(), chosen["phrase"].tolist())
        shared = spark.sparkContext.broadcast(tuple(trie))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = Trie(*shared.value)
            seen = np.zeros(len(known.base), dtype=np.int64)
            for block in read_blocks(batches):
                seen += walk(known, block, longest)
            slices = [(at // SLICE, seen[at:at + SLICE].tobytes()) for at in range(0, len(seen), SLICE) if seen[at:at + SLICE].any()]
            yield pa.record_batch([pa.array([k for k, _ in slices], pa.int32()), pa.array([x for _, x in slices], pa.binary())], names=["slice", "tally"])

        counts = docs.select("lang", "text").mapInArrow(run, "slice int, tally binary").repartition("slice").mapInArrow(_add_tallies, "node long, n long")
        counts = spark.createDataFrame(chosen.assign(node=ends)[["lang", "phrase", "node"]], "lang string, phrase string, node long").join(counts, "node").drop("node")
        done = written(counts, "phrase-counts") if done is None else done.unionByName(written(counts, "phrase-counts"))
    return candidates.select("lang", "phrase", F.lit(0).cast("long").alias("n")).limit(0) if done is None else done


def _part(words: str, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def score_phrases(words: DataFrame, counts: DataFrame, totals: DataFrame, absorbed_percent: int) -> DataFrame:
    """Phrases with their worst cut, without those that mostly stand inside a longer one."""
    known = words.unionByName(counts)
    split = counts.withColumn("words", F.split("phrase", " "))
    cuts = split.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part("words", 1, F.col("k")).alias("first"), _part("words", F.col("k") + 1, F.size("words")).alias("rest"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
                .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(F.broadcast(totals), "lang"))  # a row per language
    wide = {c: f"cast({c} as decimal(15,0))" for c in "alrn"}
    score = F.expr(f"(cast(1000 as decimal(4,0)) * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    worst = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("start")
    inner = (split.where(F.size("words") > 2).select("lang", "n", "words", starts)
                  .select("lang", "n", "words", "start", F.explode(F.sequence(F.lit(2), F.size("words") - F.col("start") + 1)).alias("size"))
                  .where(F.col("size") < F.size("words")).groupBy("lang", _part("words", F.col("start"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer")))
    return (worst.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))
                 .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def mine_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST, longest: int = LONGEST, top: int = TOP,
                 absorbed_percent: int = 100, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language by how much more often than by chance their words stand together.

    A phrase must occur ``least`` times. ``l`` and ``r`` are the counts of its two parts
    at the cut that scores lowest, ``a`` its own count and ``n`` all words of the
    language; the score is ``1000 * a * n / (l * r)``, rounded down. A phrase gives way
    to a longer one around it with ``absorbed_percent`` percent of its count. Equal scores
    rank by count, then by text. A null text has no words, a null language is ``und``, and
    repeated rows all count. Other columns are ignored. An empty table gives no rows.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = written(count_words(texts), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= least)
    pairs = written(frequent_pairs(texts, frequent, least), "frequent-pairs")
    candidates = written(find_candidates(texts, pairs, least, longest), "phrase-candidates")
    counts = count_phrases(texts, candidates, longest, trie_phrases).where(F.col("n") >= least)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (score_phrases(frequent, counts, totals, absorbed_percent).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
