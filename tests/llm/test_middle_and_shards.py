"""Middle filling and sharding against plain loops over small rows, odd ones included."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import middle_filling, shards

SCHEMA = "doc_id long, text string, n_units int, shard string, size int"


def frame(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    letters = "ab \n\r é🙂$\\<>PSM."
    rows = [(i, "".join(draw.choice(letters) for _ in range(draw.randrange(60)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "x<M>y"), (403, "long 🙂\n" * 30_000), (404, "<P"), (None, "no id"), (5, rows[5][1])]
    return rows + [(500 + i, "one text in many copies") for i in range(200)]


def test_middle_filling_by_character(spark, texts):
    got = middle_filling.fill_in_middle(frame(spark, texts)).withColumn("restored", middle_filling.restored(F.col("output"), F.col("form"))).collect()
    expected = []
    for i, t in texts:
        t = t or ""
        digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
        h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(t) + 1), h[1] % (len(t) + 1)))
        if not t or any(m in t for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            expected.append((str(i), len(t), "plain", None, None, t, t))
        elif h[3] % 100 < 20:
            expected.append((str(i), len(t), "spm", a, b - a, f"<S>{t[b:]}<P>{t[:a]}<M>{t[a:b]}", t))
        else:
            expected.append((str(i), len(t), "psm", a, b - a, f"<P>{t[:a]}<S>{t[b:]}<M>{t[a:b]}", t))
    assert sorted(map(str, [(str(r[0]), *r[1:]) for r in got])) == sorted(map(str, expected))
    assert {e[2] for e in expected} == {"plain", "spm", "psm"}


@pytest.mark.parametrize("unit, ends", [(middle_filling.WORD, " \n"), (middle_filling.LINE, "\n")])
def test_middle_filling_by_word_and_line(spark, unit, ends):
    rows = [(i, f"one two\nthree  four\n{i} five\n" * (1 if i else 20_000)) for i in range(60)]
    markers = ("[$1]", "[\\S]", "[M.]")
    got = middle_filling.fill_in_middle(frame(spark, rows), unit=unit, markers=markers, cut=100).withColumn(
        "restored", middle_filling.restored(F.col("output"), F.col("form"), markers)).collect()
    for r in got:
        text = rows[r.doc_id][1]
        assert r.restored == text and r.form != "plain"
        middle = r.output.split("[M.]")[1]
        at = len(r.output.split("[$1]")[1].split("[\\S]" if r.form == "psm" else "[M.]")[0])
        assert text[at:at + len(middle)] == middle and (at == 0 or text[at - 1] in ends or text[at] in ends)
        assert r.n_units == (text.count("\n") if unit == middle_filling.LINE else len(text.split()) + 1)


def test_shards(spark, texts):
    for parcels in (shards.PARCELS, 1):
        got = shards.assign_shards(frame(spark, texts), 7, parcels=parcels).collect()
        assert sorted((str(r.doc_id), r["size"], r.text_crc32) for r in got) == sorted(
            (str(i), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts)
        slots, homes = defaultdict(list), defaultdict(set)
        for r in got:
            slots[r.shard].append(r.slot)
            homes[r["size"], r.text_crc32].add(r.shard)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(7))
        assert all(len(h) == 1 for h in homes.values())


def test_shards_are_even(spark):
    draw = random.Random(2)
    rows = [(i, str(i) + "x" * int(1000 * draw.paretovariate(1.5))) for i in range(3000)]
    got = shards.assign_shards(frame(spark, rows), 8).groupBy("shard").agg(F.sum("size").alias("size")).collect()
    sizes = [r["size"] for r in got]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < 0.002 * sum(sizes) / 8
    assert shards.schedule([(5, "a"), (4, "b"), (3, "c"), (3, "d"), (3, "e")], 2) == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 1}


def test_written_shards(spark, texts, tmp_path):
    shards.write_shards(frame(spark, texts), str(tmp_path / "out"), 5, files=2)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted((str(r.doc_id), r.text or "") for r in back.collect()) == sorted((str(i), t or "") for i, t in texts)
    assert back.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0


def test_empty_tables(spark):
    none = frame(spark, [])
    assert middle_filling.fill_in_middle(none).count() == shards.assign_shards(none, 3).count() == 0
