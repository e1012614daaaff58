"""Words of UTF-8 text and hashes of word sequences, a whole Arrow batch at a time.

A word is a run of bytes other than blank and the controls 0x09 to 0x0D. Hashes are
64-bit polynomials over the bytes of a word, and over the hashes of a sequence of words,
taken from running sums, so their cost does not depend on the length of a sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

IS_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15 | 3, 0xC2B2AE3D27D4EB4F | 3


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, 1 << 16)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, dtype=np.uint64)
            p[0] = 1
            both.append(np.cumprod(p, dtype=np.uint64))
        _powers[base] = (both[0], both[1])
    return _powers[base][0][:n], _powers[base][1][:n]


def _running(values: np.ndarray, base: int) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values))[0], out=sums[1:])
    return sums


class Words(NamedTuple):
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # one past its last byte
    text: np.ndarray  # which text holds it
    place: np.ndarray  # its number within that text, from 0
    counts: np.ndarray  # words per text


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts that lie at offsets[i]:offsets[i + 1] of data; none spans two texts."""
    letter = ~IS_BLANK[data]
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    begin, end = offsets[:-1], offsets[1:]
    begin, end = begin[begin < len(data)], end[end > 0]
    first[begin] = letter[begin]
    last[end - 1] = letter[end - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    edges = np.searchsorted(starts, offsets)
    counts = np.diff(edges)
    text = np.repeat(np.arange(len(counts)), counts)
    return Words(starts, ends, text, np.arange(len(starts)) - edges[:-1][text], counts)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = _running(BYTE_CODES[data], BYTE_BASE)
    return mix((sums[ends] - sums[starts]) * powers(BYTE_BASE, len(data) + 1)[1][starts])


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive items."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = _running(hashes, WORD_BASE)
    return mix((sums[size:] - sums[:-size]) * powers(WORD_BASE, n)[1])


def text_blocks(column: pa.Array, block_bytes: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``block_bytes``.

    Yields the first and the past-the-end row, the bytes, and each text's offsets in
    them. A null counts as an empty text; a longer text forms a block of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield row, to, data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row]
        row = to


def single(batch: pa.RecordBatch, name: str) -> pa.Array:
    column = batch.column(batch.schema.get_field_index(name))
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds the results of few texts."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
