"""Credentials left in documents.

One Aho-Corasick pass finds the keywords that credentials stand next to or begin with,
and a pattern anchored at each hit then decides. Long hexadecimal numbers have no keyword,
so a pattern looks for them directly. Tokens that carry a checksum count only if it holds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import single, small

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: In text whose ASCII letters are lower case; group 2 is the value.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Service tokens: a prefix, 30 random characters, and their CRC-32 as six base-62 digits.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
KINDS = ("assign", "access", "hex", "checked")


def checksum(random_part: str) -> str:
    """CRC-32 of a token's random part in six base-62 digits."""
    n, digits = zlib.crc32(random_part.encode()), ""
    for _ in range(6):
        n, d = divmod(n, 62)
        digits = BASE62[d] + digits
    return digits


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in (("assign", KEYWORDS), ("access", ("akia",)), ("checked", CHECKED_PREFIXES)):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def secret_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of each credential in characters, kinds numbered as in KINDS."""
    lower = text.encode().lower().decode()  # only ASCII letters change, so places stay the same
    found = [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    free = dict.fromkeys(KINDS, 0)  # matches of one kind do not overlap
    for at, (kind, length) in automaton.iter(lower):
        start = at + 1 - length
        if start < free[kind]:
            continue
        if kind == "assign":
            if m := ASSIGN.match(lower, start):
                free[kind] = m.end()
                if m.end(2) - m.start(2) >= 12:
                    found.append((start, m.end(), 0))
        elif kind == "access":
            if m := ACCESS.match(text, start):
                free[kind] = m.end()
                if m.end() - start >= 18:
                    found.append((start, m.end(), 1))
        elif (m := CHECKED.match(text, start)) and checksum(m[1]) == m[2]:
            free[kind] = m.end()
            found.append((start, m.end(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = keyword_automaton()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in small(batches):
        spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in secret_spans(t.as_py() or "", automaton)] for t in single(batch, "text")]
        yield pa.record_batch([single(batch, "id"), pa.array(spans, kind)], names=["id", "spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and ``spans``: the credentials in it by start, then kind.

    Kinds are ``assign`` (a value of 12 or more characters given to a name such as
    ``password``), ``access`` (cloud access key ids), ``hex`` (16 or more lower-case
    hexadecimal digits) and ``checked`` (service tokens whose checksum holds). Places
    are in characters, the end exclusive. A null or empty text has none; repeated rows
    each get theirs. Other columns are ignored. An empty table gives no rows.
    """
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                .mapInArrow(_scan, f"id {docs.schema[id_col].dataType.simpleString()}, spans array<struct<kind:string,start:int,end:int>>")
                .withColumnRenamed("id", id_col))
