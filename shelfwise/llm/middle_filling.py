"""Training texts for filling in the middle of a document.

A text is cut into prefix, middle and suffix and written with the middle last, so that a
model learns to write what stands between two given parts. A first pattern counts the
units of the text. From the count and two hash numbers of the document's id come the two
cuts, and from them a pattern of its own: a counted run of units for the prefix, one for
the middle, and the rest. One match captures all three and the replacement puts them in
their new order. The counted runs are possessive: they never step back, so a text of any
length is matched in one pass and without recursion.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns whose matches follow each other without a gap and cover any text.
CHARACTER = r"(?s:.)"
WORD = r"(?:\s*+\S++|\s++)"
LINE = r"(?:[^\n]*+\n|[^\n]++)"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred texts, so many are cut, and of those so many start with the suffix.
CUT, SUFFIX_FIRST = 90, 20
#: Units are counted by the block, as each match takes up memory.
BLOCK = 1000


def count_units(text: Column, unit: str = CHARACTER) -> Column:
    """How many units a text has."""
    block = f"(?:{unit}){{{BLOCK}}}+"
    rest = F.regexp_replace(text, rf"\A(?:{block})*+", "")
    return F.regexp_count(text, F.lit(block)).cast("long") * BLOCK + F.regexp_count(rest, F.lit(unit))


def _draws(id_col: Column, seed: int) -> list[Column]:
    """Four numbers from 0 to 2**32 - 1 that depend on the id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _literal(text: str) -> str:
    return re.sub(r"([\\$])", r"\\\1", text)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = CHARACTER, seed: int = 1,
                   markers: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE), cut: int = CUT, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Each document's text with its middle moved to the end.

    Returns one row per document: its id, ``n_units``, ``form``, ``prefix_units``,
    ``middle_units`` and ``output``. The form is ``psm`` for prefix, suffix, middle,
    ``spm`` for suffix, prefix, middle, and ``plain`` for a text left as it is: an empty
    or null one, one that holds a marker, and ``100 - cut`` of a hundred others. A plain
    text has null lengths. Rows that repeat an id are cut at the same draws; rows without
    an id count as having an empty one. Other columns are ignored. An empty table gives
    no rows.
    """
    prefix, suffix, middle = markers
    text, n = F.col("text"), F.col("n_units")
    one, two, form, order = _draws(F.col("id"), seed)
    held = [F.contains(text, F.lit(m)) for m in markers]
    counted = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("n_units", count_units(text, unit))
    drawn = (counted.withColumn("form", F.when((n == 0) | held[0] | held[1] | held[2] | (form % 100 >= cut), "plain")
                                .when(order % 100 < suffix_first, "spm").otherwise("psm"))
                    .withColumn("one", one % (n + 1)).withColumn("two", two % (n + 1))
                    .withColumn("prefix_units", F.when(F.col("form") != "plain", F.least("one", "two")))
                    .withColumn("middle_units", F.when(F.col("form") != "plain", F.abs(F.col("one") - F.col("two")))))
    parts = F.concat(F.lit(rf"(?s)\A((?:{unit}){{"), "prefix_units", F.lit(rf"}}+)((?:{unit}){{"), "middle_units", F.lit(r"}+)(.*+)\z"))
    order = F.when(F.col("form") == "psm", _literal(prefix) + "$1" + _literal(suffix) + "$3" + _literal(middle) + "$2").otherwise(
        _literal(suffix) + "$3" + _literal(prefix) + "$1" + _literal(middle) + "$2")
    return drawn.select(F.col("id").alias(id_col), "n_units", "form", "prefix_units", "middle_units",
                        F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(text, parts, order)).alias("output"))


def restored(output: Column, form: Column, markers: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    prefix, suffix, middle = map(re.escape, markers)
    return (F.when(form == "psm", F.regexp_replace(output, rf"(?s)\A{prefix}(.*?){suffix}(.*?){middle}(.*+)\z", "$1$3$2"))
             .when(form == "spm", F.regexp_replace(output, rf"(?s)\A{suffix}(.*?){prefix}(.*?){middle}(.*+)\z", "$2$3$1"))
             .otherwise(output))
