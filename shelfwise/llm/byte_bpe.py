"""Byte-level BPE encoding of documents, and decoding.

BPE merges never cross the pieces that the split pattern makes. A text longer than a
chunk is cut into overlapping chunks that are split and encoded in different tasks. Each
chunk reports where pieces end in the parts it shares with its neighbours. From the first
place after other than white space where two neighbours agree they split alike, so the left
one's tokens are taken up to there and the right one's from there on. White space doesn't
count, as how it splits depends on what follows. Where they never agree, as in a run of
letters longer than the overlap, the two are encoded again as one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import single, small

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
CHUNK = 1 << 15
OVERLAP = 1 << 10
#: A piece may depend on this many characters after it.
LOOKAHEAD = 3


def read_ranks(path: str | None = None) -> bytes:
    """A rank file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return f.read()


def encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def encode(bpe: tiktoken.Encoding, text: str) -> np.ndarray:
    return bpe.encode_to_numpy(text, disallowed_special=()).astype(np.int32)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*arrays, np.zeros(0, np.int32)]).astype(np.int32))


def _piece_ends(text: str) -> np.ndarray:
    return np.array([0, *(m.end() for m in regex.finditer(PATTERN, text))], dtype=np.int64)


def encode_chunk(bpe: tiktoken.Encoding, text: str, chunk: int, overlap: int, remaining: int) -> tuple:
    """Encode one chunk of a longer text up to where the next chunk takes over.

    ``remaining`` is the number of characters from the chunk's first to the text's end.
    Returns the places where pieces end near the chunk's start, how many tokens lie
    before each, the place from which the next chunk counts (from that chunk's start, or
    -1 if the two never agree), and the tokens.
    """
    ends, cut, stop = _piece_ends(text), 0, len(text)
    if remaining > chunk:
        common = np.intersect1d(ends, _piece_ends(text[chunk:]) + chunk)
        common = common[common <= len(text) - (LOOKAHEAD if remaining > len(text) else 0)]
        common = np.array([at for at in common.tolist() if not text[at - 1].isspace()], dtype=np.int64)
        stop = int(common[0]) if len(common) else chunk
        cut = stop - chunk if len(common) else -1
    marks = ends[ends <= min(overlap, stop)]
    head = [encode(bpe, text[a:b]) for a, b in zip(marks[:-1], marks[1:], strict=True)]
    ids = np.concatenate([*head, encode(bpe, text[marks[-1]:stop])])
    return marks.astype(np.int32), np.cumsum([0, *map(len, head)]).astype(np.int32), cut, ids


def stitch(bpe: tiktoken.Encoding, chunks: list[dict], chunk: int) -> np.ndarray:
    """A text's tokens from its encoded chunks, in order."""
    if any(c["cut"] < 0 for c in chunks):
        return encode(bpe, "".join(bpe.decode_bytes(c["ids"].tolist()).decode()[:chunk] for c in chunks))
    out, begin = [], 0
    for c in chunks:
        out.append(c["ids"][c["tokens"][np.searchsorted(c["marks"], begin)]:])
        begin = c["cut"]
    return np.concatenate(out)


def _encode_whole(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks.value)
        for batch in small(batches):
            yield pa.record_batch([single(batch, "id"), _lists([encode(bpe, t.as_py() or "") for t in single(batch, "text")])], names=["id", "token_ids"])
    return run


def _encode_chunks(ranks, chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks.value)
        for batch in small(batches):
            done = [encode_chunk(bpe, t.as_py(), chunk, overlap, n.as_py()) for t, n in zip(single(batch, "text"), single(batch, "remaining"), strict=True)]
            marks, tokens, cuts, ids = zip(*done, strict=True) if done else ([], [], [], [])
            yield pa.record_batch([single(batch, "id"), single(batch, "row"), single(batch, "no"), _lists(list(marks)), _lists(list(tokens)),
                                   pa.array(cuts, pa.int32()), _lists(list(ids))], names=["id", "row", "no", "marks", "tokens", "cut", "ids"])
    return run


def _stitch_texts(ranks, chunk: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("no")
        chunks = [{"cut": c.as_py(), **{k: table[k][i].values.to_numpy() for k in ("marks", "tokens", "ids")}} for i, c in enumerate(table["cut"])]
        return pa.table({"id": table["id"].slice(0, 1), "token_ids": _lists([stitch(encoding(ranks.value) if min(c["cut"] for c in chunks) < 0 else None, chunks, chunk)])})
    return run


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None,
                     chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Each document's id and ``token_ids``, as one encoding of its whole text gives them.

    ``ranks`` is the path of a rank file. The strings of special tokens are ordinary
    text. A null or empty text has no tokens; repeated rows each get theirs. Other
    columns are ignored. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))  # the vocabulary, under 1 MB
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = F.char_length("text")
    whole = texts.where(size <= chunk).mapInArrow(_encode_whole(shared), f"id {kind}, token_ids array<int>")
    pieces = F.transform(F.sequence(F.lit(0), F.floor((size - 1) / chunk).cast("int")), lambda i: F.struct(
        i.alias("no"), (size - i * chunk).alias("remaining"), F.substring(F.col("text"), i * chunk + 1, F.lit(chunk + overlap)).alias("text")))
    chunks = (texts.withColumn("row", F.monotonically_increasing_id()).where(size > chunk)
                   .select("id", "row", F.explode(pieces).alias("piece")).select("id", "row", "piece.*").repartition("row", "no")
                   .mapInArrow(_encode_chunks(shared, chunk, overlap),
                               f"id {kind}, row long, no int, marks array<int>, tokens array<int>, cut int, ids array<int>"))
    long = chunks.groupBy("row").applyInArrow(_stitch_texts(shared, chunk), f"id {kind}, token_ids array<int>")
    return whole.unionByName(long).withColumnRenamed("id", id_col)


def decode_documents(tokens: DataFrame, ranks: str | None = None, ids_col: str = "token_ids") -> DataFrame:
    """Add ``data``, the bytes that each row's tokens stand for; null has none.

    A column of that name is replaced.
    Tokens need not end on a character, so the bytes are joined first and are text only
    as a whole.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks))
    tokens = tokens.drop("data")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(shared.value)
        for batch in small(batches):
            data = [bpe.decode_bytes(t.values.to_numpy().tolist() if t.is_valid else []) for t in single(batch, ids_col)]
            yield pa.record_batch([*batch.columns, pa.array(data, pa.binary())], names=[*batch.schema.names, "data"])

    return tokens.mapInArrow(run, tokens.withColumn("data", F.lit(b"")).schema)
