"""The jobs over stored tables, and the pipeline, against plain loops over the same documents."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
import xxhash

import corpus_pipeline
from shelfwise.llm import byte_bpe, queries
from shelfwise.llm.tables import read_table, written

BLANKS = "[\x20\x09-\x0d]+"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, small_root):
    return {r.doc_id: r.text or "" for r in read_table(spark, small_root, "documents").collect()}


def rows(df):
    return {r.doc_id: tuple(r)[1:] for r in df.collect()}


def test_repeated_passages(spark, small_root, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        words = [w for w in re.split(BLANKS, text) if w]
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        expected[i] = len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone))
    assert rows(queries.substring_dedup(spark, small_root)) == expected


def test_exact_copies(spark, small_root, texts):
    digests = {i: sha(re.sub(BLANKS, " ", t)) for i, t in texts.items()}
    groups = defaultdict(list)
    for i, digest in digests.items():
        groups[digest].append(i)
    assert rows(queries.exact_dedup(spark, small_root)) == {
        i: (min(groups[d]), len(groups[d]), i == min(groups[d]), d) for i, d in digests.items()}


def test_near_copies(spark, small_root, texts):
    prints = {}
    for i, text in texts.items():
        words = [w for w in re.split(BLANKS, re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            nearest = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed |= nearest < component[a]
            component[a] = min(component[a], nearest)
    assert rows(queries.near_dedup(spark, small_root)) == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}


def test_benchmark_leaks(spark, small_root, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for r in read_table(spark, small_root, "benchmark").collect():
        item = words(r.text)
        for at in range(max(1, len(item) - 9) if item else 0):
            windows[tuple(item[at:at + 10])].add(str(r.item_id))
    sizes, expected = {len(w) for w in windows}, {}
    for i, text in texts.items():
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                if found := windows.get(tuple(own[at:at + size])):
                    items |= found
                    hit.update(range(at, at + size))
        expected[i] = len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)
    assert any(e[4] for e in expected.values())
    assert rows(queries.benchmark_decontamination(spark, small_root)) == expected


def test_secrets(spark, small_root, texts):
    patterns = [("assign", re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 12),
                ("access", re.compile("(AKIA[A-Z0-9]+)"), 18), ("hex", re.compile("([0-9a-f]+)"), 16)]
    expected = {}
    for i, text in texts.items():
        spans = sorted((m.start(), k, m.end()) for k, (_, p, least) in enumerate(patterns) for m in p.finditer(text) if len(m[1]) >= least)
        counts = Counter(k for _, k, _ in spans)
        expected[i] = counts[0], counts[1], counts[2], sha(",".join(f"{patterns[k][0]}:{a}:{b}" for a, k, b in spans))
    assert {i: r[:4] for i, r in rows(queries.secret_scan(spark, small_root)).items()} == expected


def test_tokens(spark, small_root, texts):
    bpe = byte_bpe.encoding(byte_bpe.read_ranks())
    ids = {i: bpe.encode_ordinary(t) for i, t in texts.items()}
    assert rows(queries.byte_bpe_round_trip(spark, small_root)) == {i: (len(x), sha(",".join(map(str, x))), sha(texts[i])) for i, x in ids.items()}


def test_middle_filling(spark, small_root, texts):
    expected = {}
    for i, text in texts.items():
        n, digest = len(text), sha(f"1:{i}")
        one, two, three, four = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
        a, b = sorted((one % (n + 1), two % (n + 1)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        form = "plain" if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or three % 100 >= 90 else "spm" if four % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        expected[i] = n, form, *((None, None) if form == "plain" else (a, b - a)), sha(output), sha(text)
    assert {e[1] for e in expected.values()} == {"plain", "psm", "spm"}
    assert rows(queries.middle_filling_texts(spark, small_root)) == expected


def test_pipeline(spark, small_root, texts):
    docs, columns = read_table(spark, small_root, "documents"), None
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = written(stage(spark, docs, small_root), name.replace(" ", "-"))
        columns = columns or docs.columns
        assert docs.columns == columns and 0 < docs.count() <= before
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert all(texts[i] == t for i, t in kept.items())
    assert len({re.sub(BLANKS, " ", t) for t in kept.values()}) == len(kept)
    bpe = byte_bpe.encoding(byte_bpe.read_ranks())
    assert {r.doc_id: list(r.token_ids) for r in corpus_pipeline.run(spark, small_root).collect()} == {i: bpe.encode_ordinary(t) for i, t in kept.items()}
