"""Licences of files, from their own notices or from the licence file nearest above them.

The words of a file are compared with notice templates: the score is the cosine of a
template's sparse TF-IDF vector with the part of it that stands close together in the file.
Neither line breaks nor other words around a notice lower it. Document frequencies are
counted over all files. A file without a notice of its own takes the licence of the nearest
directory above it that holds a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from math import log, sqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import written
from shelfwise.llm.words import single, small

#: Reserved rights count only where no open licence is stated.
RESERVED = "LicenseRef-All-Rights-Reserved"
#: Notices by SPDX identifier; a licence may have several. Where the words of one notice also
#: stand in that of another licence, both need a template: the longer one wins if it stands whole.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
                "as published by the Free Software Foundation; either version 2 of the License"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                 "is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1.",
                 "is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                 "as published by the Free Software Foundation; either version 2.1 of the License"],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                 "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms are permitted"],
    "BSD-3-Clause": ["may be used to endorse or promote products derived from this software without specific prior written permission"],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    RESERVED: ["All rights reserved."],
}
#: What stands before a licence's identifier in files that name it so.
TAG = "SPDX-License-Identifier: "
SIMILARITY = 0.8
#: The conditions of a Creative Commons licence form one word with what they follow.
WORD = re.compile(r"by(?:[- ](?:nc|nd|sa))+(?![a-z0-9])|attribution(?:-[a-z]+)+|[a-z0-9.]*[a-z0-9]")
LICENCE_FILE = r"^(?i)(licen[cs]e|copying|notice)([.-].*)?$"


def words(text: str) -> list[str]:
    return [w.replace(" ", "-") for w in WORD.findall(text.lower())]


class Template(NamedTuple):
    licence: str
    shares: dict[str, float]  # of each word in the squared length of the vector
    weight: float  # that squared length
    stretch: int  # words among which the notice has to stand
    fixed: set[str]  # words that may not be missing


def _template(licence: str, text: str, idf: Mapping[str, float], unseen: float) -> Template:
    found, tag = words(text), text.startswith(TAG)
    squares = {w: (n * idf.get(w, unseen)) ** 2 for w, n in Counter(found).items()}
    weight = sum(squares.values()) or 1.0
    # Another version is another licence, and a phrase of few words says something else without one of them.
    fixed = {w for w in squares if w[0].isdigit() or len(found) <= 3 or tag}
    return Template(licence, {w: x / weight for w, x in squares.items()}, weight, len(found) * (1 if tag else 2), fixed)


def contained(template: Template, line: list[str], held: set[str]) -> float:
    """How much of a template stands in one stretch of the words, as a cosine; ``held`` is the set of them."""
    present = template.shares.keys() & held
    best = share = 0.0
    if not template.fixed <= present:
        return best
    seen: Counter[str] = Counter()
    for i, w in enumerate(line):
        if i >= template.stretch and line[i - template.stretch] in present:
            gone = line[i - template.stretch]
            seen[gone] -= 1
            share -= 0 if seen[gone] else template.shares[gone]
        if w in present:
            share += 0 if seen[w] else template.shares[w]
            seen[w] += 1
            if share > best and all(seen[f] for f in template.fixed):
                best = share
    return round(sqrt(min(best, 1.0)), 9)


def telling_words(template: Template, similarity: float) -> set[str]:
    """Words of which a text needs at least one to hold a template."""
    if template.fixed:
        return {max(template.fixed, key=lambda w: (template.shares[w], w))}
    needed, left = set(), 1.0
    for w, x in sorted(template.shares.items(), key=lambda i: (-i[1], i[0])):
        if sqrt(max(left, 0)) < similarity:
            break
        needed.add(w)
        left -= x
    return needed


def surroundings(found: list[str], telling: set[str], reach: int) -> Iterator[list[str]]:
    """The telling words with ``reach`` words on both sides, in one piece where these overlap."""
    start = end = 0
    for i, w in enumerate(found):
        if w in telling:
            if i - reach > end:
                if end:
                    yield found[start:end]
                start = i - reach
            end = i + reach + 1
    if end:
        yield found[start:end]


def best_notice(text: str, templates: list[Template], similarity: float, telling: set[str]) -> tuple[str | None, float]:
    """The licence whose template a text holds best, and the score; of equals the longest."""
    best = (False, 0.0, 0.0, "")
    for near in surroundings(words(text), telling, max((t.stretch for t in templates), default=0)):
        held = set(near)
        best = max(best, *((t.licence != RESERVED and score >= similarity, score, t.weight, t.licence)
                           for t in templates for score in [contained(t, near, held)]))
    return (best[3] if best[1] >= similarity else None), best[1]


def document_frequencies(files: DataFrame, terms: set[str]) -> tuple[dict[str, int], int]:
    """In how many of all texts each of the given terms stands, and the number of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = Counter(), 0
        for batch in small(batches):
            for text in single(batch, "text"):
                seen.update(terms.intersection(words(text.as_py() or "")))
                n += 1
        yield pa.record_batch([pa.array([*seen, ""]), pa.array([*seen.values(), n], pa.int64())], names=["term", "n"])

    counts = {r.term: r.n for r in files.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return counts, counts.pop("", 0)


def find_notices(files: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """``path`` of each file with the ``licence`` its own text states, or null, and the ``score``."""
    notices = [(name, t) for name, texts in templates.items() for t in (*texts, TAG + name)]
    seen, n = document_frequencies(files, {w for _, t in notices for w in words(t)})
    idf = {w: log((1 + n) / (1 + k)) + 1 for w, k in seen.items()}
    unseen = log(1 + n) + 1
    known = [_template(name, t, idf, unseen) for name, t in notices]
    telling = set().union(*(telling_words(t, similarity) for t in known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = [best_notice(t.as_py() or "", known, similarity, telling) for t in single(batch, "text")]
            yield pa.record_batch([single(batch, "path"), pa.array([a for a, _ in found], pa.string()),
                                   pa.array([s for _, s in found], pa.float64())], names=["path", "licence", "score"])

    return files.select("path", "text").mapInArrow(run, "path string, licence string, score double")


def _directory(path: Column) -> Column:
    return F.when(path.contains("/"), F.regexp_replace(path, "/[^/]*$", "")).otherwise("")


def scan_licences(files: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """The licence of every file in ``path, text``.

    Returns one row per file: ``path, licence, score, origin`` and ``licence_dir``. The
    origin is ``notice`` for a licence that the file states, ``directory`` for one taken
    from the nearest directory with a licence file, and ``none``. Of several licence
    files in a directory an open licence counts before reserved rights, then the most
    similar, then the first name in order. Null
    and empty texts state nothing; a file without a path inherits nothing; repeated rows
    each get theirs. Other columns are ignored. An empty table gives no rows.
    """
    notices = written(find_notices(files, templates, similarity).withColumn("dir", _directory(F.col("path"))), "licence-notices")
    name = F.element_at(F.split("path", "/"), -1)
    granted = (notices.where(F.col("licence").isNotNull() & name.rlike(LICENCE_FILE)).groupBy(F.col("dir").alias("licence_dir"))
                      .agg(F.min(F.struct((F.col("licence") == RESERVED).alias("reserved"), (-F.col("score")).alias("s"), "path", F.col("licence").alias("dir_licence")))["dir_licence"].alias("dir_licence")))
    # Paths are joined once per directory, not per file, so the files of a large directory add nothing.
    parts = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    directories = (notices.select("dir").where("dir is not null").distinct().select("dir", F.explode(F.array_distinct(above)).alias("licence_dir"))
                          .join(granted, "licence_dir").groupBy("dir")
                          .agg(F.max(F.struct(F.length("licence_dir").alias("depth"), "licence_dir", "dir_licence")).alias("near"))
                          .select("dir", "near.licence_dir", "near.dir_licence"))
    own = F.col("licence").isNotNull()
    return (notices.join(directories, "dir", "left")
                   .select("path", F.coalesce("licence", "dir_licence").alias("licence"), "score",
                           F.when(own, "notice").when(F.col("dir_licence").isNotNull(), "directory").otherwise("none").alias("origin"),
                           F.when(~own, F.col("licence_dir")).alias("licence_dir")))
