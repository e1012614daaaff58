"""Corpus operators against plain loops over small rows, odd ones included."""

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import (benchmark_leaks, byte_bpe, chat_snapshots, exact_copies, licences, near_copies, quality,
                           repeated_passages, secrets, toxicity)
from shelfwise.llm.labels import held_out

SCHEMA = "doc_id long, text string, lang string, doc string, digest int, row int"


def frame(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "x", 1, 2) for i, t in texts], SCHEMA)


def sentence(draw, n):
    return " ".join(draw.choice("abcdefghij") + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    shared = [sentence(draw, 45) for _ in range(4)]
    rows = []
    for i in range(60):
        parts = [sentence(draw, draw.randrange(1, 60))]
        if i % 3 == 0:
            parts.insert(draw.randrange(2), draw.choice(shared))
        rows.append((i, "\t ".join(parts)))
    rows += [(70, None), (71, ""), (72, " \n "), (73, rows[5][1]), (74, rows[5][1] + " \n"), (75, "Ünï ÀÉ word"), (76, "a1 " * 3000)]
    return rows + [(None, rows[9][1]), (77, rows[5][1]), (77, rows[5][1])]


def test_repeated_passages(spark, texts):
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(frame(spark, texts), shards=5).collect()}
    seen, last = set(), object()
    for i, t in sorted(texts, key=lambda r: (r[0] is None, r[0] or 0)):
        if i == last:
            continue
        last, words, gone = i, (t or "").split(), set()
        for k in range(len(words) - 19):
            run = tuple(words[k:k + 20])
            gone |= set(range(k, k + 20)) if run in seen else set()
            seen.add(run)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words), len(gone), kept)


def test_repeated_passages_of_rows_under_one_id(spark):
    draw = random.Random(4)
    short, shared = sentence(draw, 20), sentence(draw, 30)
    # One text of 20 words before another one that has it, each given twice in a row.
    rows = [(1, short), (1, short), (2, f"x {short}"), (2, f"x {short}")]
    # Many texts without an id; only one of those with the shared passage keeps it.
    rows += [(None, f"{sentence(draw, 30)} own{i} {shared}" if i < 300 else sentence(draw, 60)) for i in range(600)]
    got = repeated_passages.remove_repeated_passages(frame(spark, rows).coalesce(1), shards=1).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got if r.doc_id) == [(1, 0), (1, 0), (2, 20), (2, 20)]
    kept = [r.kept_text for r in got if r.doc_id is None]
    assert sum(shared in k for k in kept) == 1
    assert sorted(k.removesuffix(f" {shared}") for k in kept) == sorted(t.removesuffix(f" {shared}") for i, t in rows if i is None)


def test_repeated_passages_of_text_ids(spark):
    text = sentence(random.Random(4), 30)
    docs = spark.createDataFrame([("a1", text), ("b2", text), (None, "x"), ("c3", None)], "doc_id string, text string")
    got = {r.doc_id: r.n_removed for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert sorted([got["a1"], got["b2"]]) == [0, 30] and got[None] == got["c3"] == 0


def test_a_common_line_does_not_fill_a_shard(spark):
    draw = random.Random(6)
    line = sentence(draw, 12)
    rows = [(i, f"{sentence(draw, 25)} {line} {sentence(draw, 25)}") for i in range(400)]
    rows += [(1000 + i, t) for i, t in rows[:50]]
    docs, shards = frame(spark, rows), 16
    sent = (docs.selectExpr("doc_id AS doc", "xxhash64(text) AS part", "text").coalesce(1)
                .mapInArrow(repeated_passages._index_blocks(20, shards, repeated_passages.frequent_phrases(docs, "text", 20, shards)),
                            "shard int, runs binary, docs binary, parts binary, starts binary, lengths binary, found array<binary>"))
    loads = [r.n for r in sent.groupBy("shard").agg((F.sum(F.length("runs")) / 7).alias("n")).collect()]
    assert sum(loads) == 400 * 43 and max(loads) < 1.6 * sum(loads) / shards
    got = repeated_passages.remove_repeated_passages(docs, shards=shards).collect()
    assert all(r.n_removed == (62 if r.doc_id >= 1000 else 0) for r in got)


def test_exact_copies(spark, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[re.sub("[\x20\x09-\x0D]+", " ", t or "")].append(i)
    for slots in (None, 64):  # the second filter is full
        got = exact_copies.find_copies(frame(spark, texts), slots=slots).collect()
        assert len(got) == len(texts) and sum(r.kept for r in got) == len(groups)
        for r in got:
            text = next(t for t, ids in groups.items() if hashlib.sha256(t.encode()).hexdigest() == r.digest)
            assert r.doc_id in groups[text] and r.group_size == len(groups[text])
            assert r.keep_id == min(i for i in groups[text] if i is not None)
        kept = exact_copies.drop_copies(frame(spark, texts), slots=slots)
        assert kept.columns == frame(spark, []).columns and kept.count() == len(groups)


def test_most_texts_without_a_copy_stay_out_of_the_shuffle(spark):
    draw = random.Random(14)
    rows = [(i, sentence(draw, 8)) for i in range(20_000)]
    digests = frame(spark, [*rows, (20_000, rows[0][1])]).select(exact_copies.text_digest(F.col("text")).alias("digest"))
    slots = exact_copies.filter_slots(digests)
    assert 2 <= exact_copies._flagged(digests, exact_copies.repeated_slots(digests, slots), slots).where("maybe").count() < 0.05 * len(rows)


def test_near_copies(spark, texts):
    draw = random.Random(5)
    base = sentence(draw, 400).split()
    rows = texts + [(100 + i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(0, 40, 2)]
    prints = {near_copies.fingerprint(t) for _, t in rows}
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    smallest = {}
    for i, t in rows:
        if i is not None:
            g = find(near_copies.fingerprint(t))
            smallest[g] = min(i, smallest.get(g, i))
    got = near_copies.near_copy_groups(frame(spark, rows)).collect()
    expected = sorted((str(i), smallest[find(near_copies.fingerprint(t))]) for i, t in rows)
    assert sorted((str(r.doc_id), r.component_id) for r in got) == expected
    assert {r[0] for r in near_copies.drop_near_copies(frame(spark, rows)).select("doc_id").collect()} == set(smallest.values())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60)], "a long, b long")
    assert {(r.node, r.root) for r in near_copies.components(links).collect()} == {(i, 1) for i in range(1, 41)} | {(50, 50), (60, 50)}


def test_close_fingerprints_share_a_key():
    import numpy as np

    draw = random.Random(1)
    for _ in range(300):
        a = draw.getrandbits(64)
        b = a
        for bit in draw.sample(range(64), draw.randrange(4)):
            b ^= 1 << bit
        own, near = near_copies.codeword_keys(np.array([a, b], dtype=np.uint64))
        assert {int(k[1]) for k in own} & set(near[0].tolist())


def test_benchmark_leaks(spark, texts):
    words = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, " ".join((texts[7][1] or "").upper().split()[:14])), (2, "ünï-àÉ"), (3, None), (4, "!"), (5, texts[12][1]), (5, texts[12][1]), (None, "word")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    runs = defaultdict(set)
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            runs[tuple(w[k:k + 10])].add(i)
    for bits in (None, 64):  # the second bit set is full
        got = benchmark_leaks.find_leaks(frame(spark, texts), benchmark, bits=bits).collect()
        expected = []
        for i, t in texts:
            w, hit, found = words(t), set(), set()
            for run, ids in runs.items():
                for k in range(len(w) - len(run) + 1):
                    if tuple(w[k:k + len(run)]) == run:
                        hit |= set(range(k, k + len(run)))
                        found |= {str(x) for x in ids if x is not None}
            expected.append((str(i), len(w), len(hit), sorted(found)))
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got) == sorted(expected)
    assert benchmark_leaks.drop_leaks(frame(spark, texts), benchmark).count() == sum(not e[2] for e in expected)
    assert benchmark_leaks.drop_leaks(frame(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_secrets(spark):
    # Credentials made up for the test.
    token = "ghp_" + "aB3" * 10
    token += secrets.checksum(token[4:])
    rows = [(1, f"é Password = 'abcdefghijkl' {token} ghp_{'a' * 36}"), (2, "token: short AKIA" + "Z9" * 8), (3, None), (4, "x" + "0123456789abcdef" + "G")]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(frame(spark, rows)).collect()}
    assert got == {1: [("assign", 2, 26), ("checked", 28, 68), ("hex", 73, 109)], 2: [("access", 13, 33)], 3: [], 4: [("hex", 1, 17)]}


def test_byte_bpe_round_trip(spark, texts):
    bpe = byte_bpe.encoding(byte_bpe.read_ranks())
    rows = texts + [(200, "x" * 700 + " y's " * 50), (201, "we'll  go\n\n " * 80), (202, "🙂é" * 300)]
    got = byte_bpe.decode_documents(byte_bpe.encode_documents(frame(spark, rows), chunk=100, overlap=20).withColumn("data", F.lit(1))).collect()
    expected = sorted((str(i), bpe.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows)
    assert sorted((str(r.doc_id), r.token_ids, bytes(r.data)) for r in got) == expected


def test_chats(spark):
    # Chat turns made up for the test.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes"), (2, 2, "user", "ok"), (2, 2, "user", "ok"),
             (3, 5, None, None), (4, 0, "user", ""), (5, 0, "user", "yes"), (None, 0, "user", "hi")]
    got = {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in chat_snapshots.format_chats(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("place", F.lit(1))).collect()}
    assert set(got) == {2, 3, 5} and got[3][:2] == (1, 2)
    assert got[2][2] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n<|im_start|>user\nok<|im_end|>\n"


def test_licences(spark):
    notice = "Released under the MIT License."
    files = [("a/LICENSE", notice), ("a/b/c/x.py", "code"), ("a/b/y.py", "# Licensed under the Apache License,\n# Version 2.0.\ncode"), ("ab/z.py", None),
             ("a/b/c/x.py", "code"), ("top.py", ""), (None, notice)]
    got = sorted((str(r.path), r.licence, r.origin, r.licence_dir) for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect())
    assert got == [("None", "MIT", "notice", None), ("a/LICENSE", "MIT", "notice", None), ("a/b/c/x.py", "MIT", "directory", "a"), ("a/b/c/x.py", "MIT", "directory", "a"),
                   ("a/b/y.py", "Apache-2.0", "notice", None), ("ab/z.py", None, "none", None), ("top.py", None, "none", None)]


def test_reserved_rights_inherit_nothing(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/COPYING", "All rights reserved."), ("a/own.py", "# Copyright Example Ltd. All rights reserved.\ncode"),
             ("a/open.py", "All rights reserved.\n\n\n\nLicensed under CC BY 4.0."), ("a/none.py", "No rights reserved.")]
    got = {r.path: (r.licence, r.origin) for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "notice"), "a/COPYING": (licences.RESERVED, "notice"), "a/own.py": (licences.RESERVED, "notice"),
                   "a/open.py": ("CC-BY-4.0", "notice"), "a/none.py": ("MIT", "directory")}


def test_licences_amid_other_words_in_a_large_table(spark):
    draw = random.Random(8)
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation, either version {} of the License, or\n(at your option) any later version.")
    cases = [("Project released under the MIT License.", "MIT"), (gpl.format(3), "GPL-3.0"), (gpl.format(2), "GPL-2.0"),
             (gpl.format(3).replace("GNU", "GNU Lesser"), "LGPL-3.0"), ("Texts are licensed under CC BY-NC 4.0 by us.", "CC-BY-NC-4.0"),
             ("Texts are licensed under CC BY 4.0 by us.", "CC-BY-4.0"), ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
             ("Other words, nd among them.\nLicensed under CC BY NC 4.0.", "CC-BY-NC-4.0"),
             ("Licensed under the Apache License, Version 1.1.", None),
             (" ".join(f"{w} {sentence(draw, 40)}" for w in "it was released under the old mit with a license".split()), None)]
    plain = ["Released under the MIT License.", "Licensed under CC BY 4.0.", gpl.format(3), "Licensed under the Apache License, Version 2.0."]
    files = [(f"{i}.txt", t) for i, (t, _) in enumerate(cases)]
    files += [(f"more{i}.txt", sentence(draw, 20) + (f"\n{plain[i // 20 % 4]}" if i % 20 == 0 else "")) for i in range(10_000)]
    got = licences.scan_licences(spark.createDataFrame(files, "path string, text string")).where("path NOT LIKE 'more%'").collect()
    assert {r.path: r.licence for r in got} == {f"{i}.txt": name for i, (_, name) in enumerate(cases)}


def test_common_licence_headers(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
           "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. ")
    gnu = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
           "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    headers = [
        ("BSD-2-Clause", bsd), ("BSD-3-Clause", bsd + "Neither the name of the University nor the names of its contributors may be used to endorse or promote "
                                "products derived from this software without specific prior written permission."),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
                "above copyright notice and this permission notice appear in all copies."),
        ("AGPL-3.0", gnu.format("program", ":", "Affero General", 3)), ("LGPL-2.1", gnu.format("library", ";", "Lesser General", 2.1)),
        ("LGPL-3.0", gnu.format("library", ":", "Lesser General", 3)), ("GPL-2.0", gnu.format("program", ";", "General", 2)),
        ("GPL-3.0", gnu.format("program", ":", "General", 3)),
        *((name, f"SPDX-License-Identifier: {name}") for name in ("MIT", "Apache-2.0", "BSD-2-Clause", "LGPL-2.1", "CC-BY-NC-4.0", "ISC"))]
    draw, files, expected = random.Random(5), [], {}
    for i, (name, text) in enumerate(headers):
        split = text.split(" ")
        size = -(-len(split) // 6)
        wrapped = "/*\n" + "\n".join(" * " + " ".join(split[at:at + size]) for at in range(0, len(split), size)) + "\n */\n"
        for j, own in enumerate((text, wrapped + sentence(draw, 80))):
            files.append((f"d/{i}-{j}.c", own))
            expected[f"d/{i}-{j}.c"] = name
    files += [("d/LICENSE", "Released under the MIT License."), *((f"more/{i}", sentence(draw, 30)) for i in range(300))]
    got = licences.scan_licences(spark.createDataFrame(files, "path string, text string")).where("path LIKE 'd/%.c'").collect()
    assert {r.path: r.licence for r in got} == expected


@pytest.mark.parametrize("module, column", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_on_held_out_rows(spark, module, column):
    draw = random.Random(11)
    rows, labels = [], []
    for i in range(600):
        marked = i % 3 == 0
        words = sentence(draw, 60).split()
        if marked:
            words = [w.upper() + "!!" for w in words] if column == "quality" else [*words, "rotten", "scoundrel"]
            draw.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(marked), "x"))
    labels += [(0, None, "x"), (None, 1, "x"), (3, 1, "x")]
    rows += [(1000, None), (1001, "")]
    frame_of_labels = spark.createDataFrame(labels, f"doc_id long, {column} int, text string")
    got = module.score_documents(frame(spark, rows), frame_of_labels).withColumn("test", held_out(F.col("doc_id"))).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    tested = [r for r in got if r.test and r.doc_id < 600]
    assert sum((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in tested) >= 0.97 * len(tested) > 90
    assert {r.score for r in module.score_documents(frame(spark, rows), frame_of_labels.limit(0)).collect()} == {0.5}


def test_toxicity_of_pairs(spark):
    # Made-up insults and group names that each stand in as many clean texts; only both together are toxic.
    draw = random.Random(12)
    rows, labels = [], []
    for i in range(6000):
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        words = [*sentence(draw, 30).split(), draw.choice(["rotten", "scum"]) if insult else "fine", draw.choice(["martians", "dwarves"]) if group else "people"]
        rows.append((i, " ".join(draw.sample(words, len(words)))))
        labels.append((i, int(insult and group)))
    got = toxicity.score_documents(frame(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")).where(held_out(F.col("doc_id"))).collect()
    assert sum((r.score >= 0.5) == labels[r.doc_id][1] for r in got) >= 0.95 * len(got) > 900


def test_bpe_chunks_around_white_space(spark):
    bpes = {name: byte_bpe.encoding(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))) for name in ("byte_bpe_50k.tiktoken", byte_bpe.RANKS)}
    draw = random.Random(13)
    gaps = ["\n\n", " \u00a0", "   ", "\t\n ", " ", "\u00a0", "'s ", " \n\n\n"]
    rows = [(i, "".join(draw.choice(["one", "É", "12", "?!", "we'll"]) + draw.choice(gaps) for _ in range(60))) for i in range(400)]
    for name, bpe in bpes.items():
        got = byte_bpe.encode_documents(frame(spark, rows), chunk=40, overlap=12, ranks=os.path.join(os.environ["TOKENIZER_DIR"], name)).collect()
        assert all(r.token_ids == bpe.encode_ordinary(rows[r.doc_id][1]) for r in got) and len(got) == len(rows)


def test_empty_tables(spark):
    none = frame(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    files = spark.createDataFrame([], "path string, text string")
    results = [repeated_passages.remove_repeated_passages(none), exact_copies.find_copies(none), exact_copies.drop_copies(none), near_copies.near_copy_groups(none),
               benchmark_leaks.find_leaks(none, none.withColumnRenamed("doc_id", "item_id")), secrets.find_secrets(none), byte_bpe.decode_documents(byte_bpe.encode_documents(none)),
               quality.score_documents(none, labels), quality.keep_good(none, labels, 0.3), toxicity.score_documents(none, labels), licences.scan_licences(files),
               chat_snapshots.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))]
    assert [r.count() for r in results] == [0] * len(results)
