"""Phrase mining against a plain count over small rows, odd ones included."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm import phrases


def plain(rows, least, top, absorbed=100):
    count, total = defaultdict(Counter), Counter()
    for lang, text in ((x if x is not None else "und", t) for x, t in rows):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                count[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, seen in count.items():
        found, longer = [], {p: n for p, n in seen.items() if n >= least and len(p) > 1}
        for p, a in longer.items():
            if any(len(q) > len(p) and 100 * m >= absorbed * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, m in longer.items()):
                continue
            score, _, left, right = min((1000 * a * total[lang] // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, x, y, total[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(9)
    words = ["new", "York", "é🙂", "a", "the", "of", "|", "x-y", "Ab", "ﬀ", "one word", "\x1cq"]
    fixed = ["New york city hall", "of the a the of", "a a a a a a a", "é🙂 x-y"]
    rows = []
    for _ in range(400):
        parts = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randrange(30))]
        rows.append((draw.choice(["en", "en", "de", None, ""]), "".join(p + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\r\n", "."]) for p in parts)))
    return [*rows, ("en", None), ("en", ""), ("fr", " .\n"), ("en", rows[0][1]), ("en", rows[0][1])]


def frame(spark, rows):
    """Texts with columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "lang string, text string, phrase string, n int, key int")


@pytest.mark.parametrize("trie_phrases, top, absorbed", [(phrases.TRIE_PHRASES, 2000, 100), (40, 7, 60)])
def test_phrases(spark, rows, trie_phrases, top, absorbed):
    got = phrases.mine_phrases(frame(spark, rows), least=12, top=top, absorbed_percent=absorbed, trie_phrases=trie_phrases).collect()
    expected = plain(rows, 12, top, absorbed)
    assert sorted(map(tuple, got)) == expected and len(expected) > 20


def test_no_texts(spark):
    assert phrases.mine_phrases(frame(spark, [])).count() == 0
    assert phrases.mine_phrases(frame(spark, [("en", None)])).count() == 0


def test_trie_of_many_words():
    draw = np.random.default_rng(3)
    texts = sorted({" ".join(f"w{x}" for x in draw.integers(0, 300, draw.integers(1, 6))) for _ in range(5000)} | {f"hub w{i}" for i in range(300)})
    trie, ends = phrases.build_trie(["en"] * len(texts), texts)
    for text, end in zip(texts, ends, strict=True):
        node = trie.langs["en"]
        for w in text.split(" "):
            slot = trie.base[node] + trie.words[w]
            assert trie.parent[slot] == node
            node = trie.child[slot]
        assert node == end
    assert (trie.parent >= 0).sum() == len(trie.base) - 1
