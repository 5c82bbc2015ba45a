"""Phrases, mixes of sources and loops, against plain versions over small rows; all texts are made up."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from parkops.llm import phrases
from parkops.llm.loops import collapse_loops, find_loops, solve_tile, z_function
from parkops.llm.mixing import mix_sources, permuted
from parkops.llm.phrases import count_phrases, mine_phrases

SCHEMA = "doc_id long, text string, lang string, source string, runs string, takes string"


def table(spark, texts, langs=("en",), sources=("a",)):
    rows = [(i, text, langs[i % len(langs)], sources[i % len(sources)], "clash", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_counts(rows, longest):
    counts = Counter()
    for row in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(longest + 1):
                for i in range(len(words) - max(size, 1) + 1):
                    counts[row.lang or "und", " ".join(words[i:i + size]), size] += 1
    return counts


@pytest.mark.parametrize("bits", [64, 1])  # with one bit every fingerprint stands for many phrases
def test_phrase_counts_against_plain_ones(spark, bits):
    texts = ["Hot dog, hot dog! hot\tdog\r\nthe hot  dog stand\nÉté", "the stand. the hot dog stand", None, "", " \t\n", "a a a a a", "a a a a a", "hot dog " * 50]
    rows = table(spark, texts, langs=("en", None, "en"))
    found = {(r.lang, r.phrase, r.size): r.n for r in count_phrases(rows, longest=4, least=2, bits=bits).collect()}
    assert found == {k: n for k, n in plain_counts(rows.collect(), 4).items() if n >= 2}


def test_phrase_counts_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_PART_BYTES", 20)
    # made up: control characters, blanks beyond ASCII, capitals with accents, a very long word
    texts = ["a\x1cb\u00a0c a\x1cb\u00a0c", "\u00c9T\u00c9 \t \u00e9t\u00e9 \u00c9t\u00c9", "x" * 3000 + " y " + "X" * 3000 + "  Y", ",", "\x00 \x00\x00 \x00", "ab ba ab ba"] * 2
    rows = table(spark, texts, langs=("en", None))
    found = {(r.lang, r.phrase, r.size): r.n for r in count_phrases(rows, least=2).collect()}
    assert found == {k: n for k, n in plain_counts(rows.collect(), 3).items() if n >= 2}


def test_a_row_carries_many_fingerprints():
    words = [f"w{i}" for i in range(5000)]
    texts = pa.RecordBatch.from_pydict({"doc": [7, 9], "number": [1, 1], "text": [" ".join(words)] * 2})
    sent = pa.Table.from_batches(phrases._count(3, 64, parts=4)(iter([texts])))
    assert sent.num_rows <= 4 * 4  # parts and sizes, not 15,000 phrases
    parts = [phrases._add(2)(sent.filter(pc.equal(sent["part"], part))).to_pylist() for part in range(4)]
    assert sorted(r["n"] for part in parts for r in part) == [2] * (5000 + 4999 + 4998) + [10000]


def test_phrases_in_longer_ones_go_and_scores_are_exact(spark):
    texts = ["new york city"] * 6 + ["new york"] * 2 + ["red car"] * 3 + ["red", "car", "city hall city hall"]
    found = {r.phrase: tuple(r)[3:] for r in mine_phrases(table(spark, texts), least=2).collect()}
    # "new york" occurs 8 times and in "new york city" 6 times, so it goes
    assert "new york" not in found and "york city" not in found
    n = sum(len(t.split()) for t in texts)
    # cut after "new": 36 / (8 x 6); cut after "york": 36 / (8 x 8), which is lower
    assert found["new york city"] == (6, 8, 8, n, 562500) and found["red car"] == (3, 4, 4, n, 562500)
    assert [r.rank for r in mine_phrases(table(spark, texts), least=2, keep=2).orderBy("rank").collect()] == [1, 2]
    assert mine_phrases(table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 100])
def test_every_number_has_one_place(spark, size):
    places = spark.range(size).select(permuted(F.col("id"), F.lit(size), F.lit(5)).alias("at")).collect()
    assert sorted(r.at for r in places) == list(range(size))


def test_mix_meets_its_targets(spark):
    texts = [" ".join(["w"] * (i * 7 % 50)) for i in range(300)] + [None, "", " \n"]
    rows = table(spark, texts, sources=("a", "b", None, "b", "b", "c"))
    weights = spark.createDataFrame([("a", 1), ("b", 1), (None, 9), ("d", 4), ("c", 0)], "source string, weight int")
    found = mix_sources(rows.union(rows.where("doc_id = 5")), weights, block=8, shard_blocks=20).collect()
    assert len(found) == 304 and sum(r.size for r in found) == sum(len((t or "").split()) for t in [*texts, texts[5]])
    sizes, targets, taken = Counter(), {}, Counter()
    for r in found:
        source = ("a", "b", None, "b", "b", "c")[r.doc_id % 6]
        uses = Counter(i for take in r.takes for i in range(take.first, take.beyond))
        assert max(uses.values(), default=0) <= 2 and all(0 <= i < r.size for i in uses)
        sizes[source] += r.size
        taken[source] += sum(uses.values())
        targets[source] = r.target
    total = 1.5 * (sizes["a"] + sizes["b"] + sizes[None])
    assert targets[None] == 2 * sizes[None] and targets["c"] == taken["c"] == 0  # the heavy source stops at twice its size
    assert targets["a"] == min(2 * sizes["a"], (total - targets[None]) / 2) and sum(targets.values()) == pytest.approx(total)
    assert all(abs(taken[s] - targets[s]) < 16 for s in taken)
    assert len({take.shard for r in found for take in r.takes}) > 5
    again = mix_sources(rows.union(rows.where("doc_id = 5")).repartition(7), weights, block=8, shard_blocks=20).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, again))
    assert mix_sources(rows.limit(0), weights).count() == 0


def plain_runs(words):
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period):
                    runs.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def test_z_function_and_tile():
    text = [1, 2, 1, 2, 1, 3, 1, 2]
    assert z_function(text) == [8, 0, 3, 0, 1, 0, 2, 0] and z_function([]) == []
    assert (2, 0, 30) in solve_tile([0, 1] * 15, 16, 8)


def test_runs_against_every_period(spark):
    loop = lambda period, times, extra=0: [f"{period}-{i % period}" for i in range(period * times + extra)]
    texts = [["x"] * 23, ["x"] * 24, ["x"] * 500, loop(8, 3), loop(9, 3) + ["end"], ["a", "b"] + loop(17, 3, 5) + loop(16, 4), loop(100, 3, 99), loop(333, 3), loop(333, 2, 332),
             loop(5, 9) + ["x"] + loop(5, 9), (["a"] * 30 + ["b"]) * 7, (loop(3, 8) + ["y"]) * 4, [str(i) for i in range(900)], []]
    texts += [[str((i * i * seed >> 3) % 2) for i in range(700)] for seed in (3, 5, 7)]
    rows = table(spark, [" ".join(t) for t in texts] + [None, "x\n" * 30, "x\n" * 30])
    found = find_loops(rows)
    assert found.columns == [*(c for c in rows.columns if c != "runs"), "runs"]
    texts += [[], ["x"] * 30, ["x"] * 30]
    assert {r.doc_id: [tuple(x) for x in r.runs] for r in found.collect()} == {i: plain_runs(t) for i, t in enumerate(texts)}
    left = {r.doc_id: r.text for r in collapse_loops(found).collect()}
    assert left[2] == "x" and left[4].split() == [*loop(9, 1), "end"] and left[6].split() == loop(100, 1) and left[17] == "" and left[12].split() == texts[12]
    assert find_loops(rows.limit(0)).count() == 0
