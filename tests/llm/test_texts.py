"""Operators on documents, against plain versions over small rows; all texts are made up."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import keep_known_languages
from parkops.llm.decontaminate import decontaminate, find_leaks
from parkops.llm.jobs import tokenizer_file
from parkops.llm.language import Model, _Words, identify_language, learn_languages, least_fits
from parkops.llm.licenses import NOTICES, PHRASES, Template, find_licenses
from parkops.llm.lines import drop_repeated_lines
from parkops.llm.neardups import group_near_duplicates, linked
from parkops.llm.packing import pack_documents, plan_patterns
from parkops.llm.repeats import multikey_quicksort, remove_repeats
from parkops.llm.shards import places, read_shard, write_shards
from parkops.session import shared_dir

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("l", "n", "rt", "st")]


def prose(seed: int, n: int) -> str:
    words = [WORDS[zlib.crc32(f"{seed}-{i}".encode()) % len(WORDS)] for i in range(n)]
    return "".join(w + ("\n" if i % 9 == 8 else " ") for i, w in enumerate(words)).strip()


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    rows = [(1, base), (2, base), (3, base.replace(" ", "  ", 3) + " end"), (4, prose(2, 150)), (5, None), (6, ""), (7, "one two"), (8, "One two"),
            (None, base), (9, prose(3, 6000)), (9, prose(3, 6000)), (10, "¡Él <|endoftext|> İ 日本 \x1c it's 5.5"), (11, prose(4, 40) + "\n" + prose(2, 60)),
            (12, "bell\x07 a\x01b \x7f x\x00")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", F.lit("clash")).repartition(3)


def test_packing_holds_every_token_once(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = pack_documents(docs, tokenizer_file(), size=64, with_ids=True).collect()
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert sequences.get(p.sequence_id, 0) == p.offset and p.length == len(p.ids)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 64
    whole = Counter()
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        whole.update((row.doc_id, at, tuple(ids[at:at + 64])) for at in range(0, len(ids), 64))
    assert Counter((p.doc_id, p.start, tuple(p.ids)) for p in pieces) == whole


def test_patterns_use_each_length_as_often_as_given():
    histogram = {1: 1000, 7: 13, 60: 4, 64: 2, 33: 5}
    used = Counter()
    for count, lengths in plan_patterns(histogram, 64):
        assert sum(lengths) <= 64
        used.update({length: count * n for length, n in Counter(lengths).items()})
    assert used == histogram


def test_leaks_in_one_or_many_blocks(spark, docs):
    items = spark.createDataFrame([("a", prose(2, 30)), ("b", "Two, one!"), ("c", None), ("d", "one TWO"), (None, prose(4, 12))], "item_id string, text string")
    for block in (4_000_000, 150):
        found = {r.doc_id: r.leaks for r in find_leaks(docs, items, block_chars=block).collect()}
        assert [tuple(x) for x in found[4].spans] == [(0, 30)] and found[4]["items"] == ["a"]
        assert found[7]["items"] == found[8]["items"] == ["d"] and found[5].n_words == found[6].n_words == 0
        assert [tuple(x) for x in found[11].spans] == [(0, 12), (40, 70)] and found[11]["items"] == ["a"]
    left = {r.doc_id: r.text for r in decontaminate(docs, items).collect()}
    assert 7 not in left and left[5] is None and left[1] == prose(1, 200) and prose(2, 30).split()[0] not in left[4][:3]


def test_texts_are_scanned_for_benchmark_passages_once(spark):
    docs, items = spark.createDataFrame([(1, "some text")], "doc_id long, text string"), spark.createDataFrame([("a", "an item")], "item_id string, text string")
    assert decontaminate(docs, items)._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_repeated_passages_go_and_single_lines_stay(spark):
    rows = [(2, "x\na\nb \nc\nd\ny"), (1, "a\nb\nc\nd"), (3, "a\nb"), (4, None), (5, ""), (6, "q\nq\nq\nq"), (None, "r\ns\nt"), (7, "r\ns\nt")]
    frame = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, lines string")
    out = {r.doc_id: r for r in drop_repeated_lines(frame, counts=True).collect()}
    assert {k: r.text for k, r in out.items()} == {1: "a\nb\nc\nd", 2: "x\ny", 3: "a\nb", 4: None, 5: "", 6: "q", None: "r\ns\nt", 7: ""}
    assert out[2].n_removed == 4 and out[2].lines == "kept"


def test_gaps_between_paragraphs_stay(spark):
    text = "a\n\n\n\nb\n\n\n\nc\n---\n\n---\nd\n---\n\n---"
    assert drop_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().text == text


def test_long_sets_just_below_the_limit_stay_apart():
    size, common = 185 * 2135, 170 * 2135  # 85 % exactly
    sets = lambda shared: [np.arange(size), np.arange(size - shared, 2 * size - shared)]
    assert linked(sets(common), 85).tolist() == [0, 0] and linked(sets(common - 1), 85).tolist() == [0, 1]


def test_shards_hold_all_tokens_in_slot_order(docs, scratch_dir):
    assert sorted(places(np.arange(1000), 3, 1000)) == list(range(1000))
    folder = f"file://{scratch_dir}/shards"
    index = write_shards(docs, tokenizer_file(), folder, key=9, size=32, shards=4).orderBy("slot").collect()
    assert [r.slot for r in index] == list(range(len(index)))
    for shard in {r.shard for r in index}:
        own = [r for r in index if r.shard == shard]
        assert [zlib.crc32(x.tobytes()) for x in read_shard(folder, shard, 1, 32)] == [r.crc32 for r in own[1:]]
        assert [r.byte_offset for r in own] == [i * 64 for i in range(len(own))]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert sum(r.n_tokens for r in index) == sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())


def test_token_ids_beyond_the_width_stop_the_job(docs, scratch_dir):
    with pytest.raises(Exception, match="doesn't fit the width"):
        write_shards(docs, tokenizer_file(), f"file://{scratch_dir}/shards", key=9, width="<u1")


def test_language_of_held_out_documents(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    model = learn_languages(rows.where("doc_id % 2 = 0"), tokenizer_file("piece_bpe_32k.model"), rounds=2)
    found = identify_language(rows.where("doc_id % 2 = 1"), model).collect()
    assert sum(r.language.lang == r.lang for r in found) >= 0.95 * len(found)
    odd = identify_language(spark.createDataFrame([(None,), ("",), ("12 + 3",), ("5² ½",), ("x" * 5000,)], "text string"), model).collect()
    assert [r.language.lang for r in odd[:4]] == ["und"] * 4 and 0 < odd[4].language.score <= 1
    nothing = learn_languages(rows.limit(0), tokenizer_file("piece_bpe_32k.model"))
    assert {r.language.lang for r in identify_language(rows, nothing).collect()} == {"und"}


def test_texts_in_unlearned_languages_go(spark, data_root):
    labelled = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    # made up for the test: Italian, Russian, no letters, and too short to tell
    texts = ["La mattina il mercato apre presto e la gente compra pane, frutta e formaggio prima di andare al lavoro. " * 3,
             "Утром рынок открывается рано, и люди покупают хлеб, фрукты и сыр перед работой. " * 3, "12 + 3", "Ciao"]
    more = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(texts)], labelled.schema)
    kept = {r.doc_id for r in keep_known_languages(spark, labelled.unionByName(more), "").collect()}
    assert {x for x in kept if x < 0} == {-4}
    assert len(kept) - 1 >= 0.995 * labelled.where(F.col("text").rlike(r"\p{L}")).select("doc_id").distinct().count()


def test_choosing_languages_stores_no_text_again(spark):
    rows = spark.createDataFrame([(1, "some words", "en"), (1, "12 + 3", "en"), (None, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert sorted(map(str, (r.doc_id for r in keep_known_languages(spark, rows, "").collect()))) == ["1", "None"]
    assert "text" not in spark.read.option("mergeSchema", True).parquet(f"{shared_dir(spark)}/languages-*").columns


def test_words_of_a_large_vocabulary_are_scored_once():
    known = _Words(Model(["en"], np.zeros(1), ["a"], np.array([[0.5], [1e-9]])))
    known.learn({f"{i:b}" for i in range(150_000)})
    known.learn({"a", "b" * 100})
    assert len(known) == 150_002 and np.frombuffer(known["a"], "<f4") == np.float32(np.log(0.5e-9))
    known.forget_long()
    assert len(known) == 150_001


def test_without_labels_every_text_with_a_letter_stays(spark):
    rows = spark.createDataFrame([(1, "some words", None), (2, "12 + 3", None), (3, None, None), (4, "é", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(spark, rows, "").collect()) == [1, 4]


def test_quicksort_by_keys():
    random = np.random.default_rng(1)
    keys = random.integers(0, 4, (3000, 6)).astype(np.uint64)
    assert keys[multikey_quicksort(keys, small=8)].tolist() == sorted(keys.tolist())
    assert multikey_quicksort(keys[:0]).tolist() == []


@pytest.mark.parametrize("bucket", [250_000, 300, 60])
def test_repeated_bytes_against_every_window(spark, bucket):
    tail = prose(5, 60)
    rows = [(1, "ab" * 200), (2, "x" * 99), (3, "x" * 100), (4, "y" + "x" * 101), (5, None), (6, ""), (7, "q" * 50 + "ab" * 60), (8, tail), (9, "é" + tail[:150] + "é" + tail[20:])]
    rows += [(period, prose(period, 40).replace("\n", " ")[:period - 1].ljust(period - 1, ".") + "\n") for period in (80, 81, 82)]
    rows[-3:] = [(doc, line * 4) for doc, line in rows[-3:]]
    seen, expected = set(), {}
    for doc, text in rows:
        text = (text or "").encode()
        gone = set()
        for at in range(len(text) - 99):
            gone |= set(range(at, at + 100)) if text[at:at + 100] in seen else set()
            seen.add(text[at:at + 100])
        expected[doc] = (len(gone), bytes(b for i, b in enumerate(text) if i not in gone))
    found = remove_repeats(spark.createDataFrame([*rows, rows[7], (None, tail)], "doc_id long, text string"), bucket=bucket).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in found if r.doc_id} == expected
    assert len(found) == 14


def test_license_templates(spark):
    texts = ["Released under the MIT\nLicense. under the mit license", "Apache License, Version 2.0", None, "", "under the mit-license", "copyright (c) 2020 A. B., all rights reserved",
             "grant to you use", "grant you may use", "grant to a b c use"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    own = Template("own", "grant [[to]] {{1-2}} use")
    found = {r.doc_id: [(m.label, m.first) for m in r.licenses.matches if m.template < 3 or m.label in ("own", "all-rights-reserved")]
             for r in find_licenses(frame, [*PHRASES, *NOTICES, own]).collect()}
    assert found == {0: [("mit", 1), ("mit", 5)], 1: [("apache-2", 0)], 2: [], 3: [], 4: [("mit", 0)], 5: [("all-rights-reserved", 0)], 6: [("own", 0)], 7: [("own", 0)], 8: []}


def test_only_whole_license_texts_count(spark):
    grant = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
        "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

        The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
        """
    rest = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
        DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
        OR OTHER DEALINGS IN THE SOFTWARE."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.
        """
    advertising = """3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
        This product includes software developed by the organization.
        """
    names = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission.
        """
    disclaimer = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
        LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
        CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT
        OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
        CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
        POSSIBILITY OF SUCH DAMAGE."""
    texts = {grant + rest: ["mit"], grant + "The Software shall not be sold. " + rest: [], grant: [],  # the restriction is made up for the test
             bsd + disclaimer: ["bsd-2"], bsd + "3. " + names + disclaimer: ["bsd-3"], bsd + advertising + "4. " + names + disclaimer: ["bsd-4"], bsd: [],
             "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["cc-by"],
             "Licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 2.5 License": ["cc-by-nc-sa"], "licensed under CC BY 4.0": ["cc-by"]}
    frame = spark.createDataFrame([(x,) for x in texts], "text string")
    assert {r.text: [m.label for m in r.licenses.matches] for r in find_licenses(frame, NOTICES).collect()} == texts


@pytest.mark.parametrize("most", [2000, 2])
def test_near_duplicates_against_all_pairs(docs, most):
    def shingles(text):
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\n", " ").split(" ")
        words = [w for w in words if w]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = {r.doc_id: shingles(r.text) for r in docs.where("doc_id IS NOT NULL").collect()}
    expected = {d: min([e for e, other in rows.items() if s and 100 * len(s & other) >= 80 * len(s | other)] or [d]) for d, s in rows.items()}
    found = group_near_duplicates(docs, most=most).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id} == expected
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id} == {d: len(s) for d, s in rows.items()}
    assert [r.kept for r in found if r.doc_id is None] == [True]


def test_every_labelled_text_counts_for_the_least_fit(spark):
    judged = spark.range(4000).selectExpr("if(id % 2 = 0, 'en', 'de') AS lang", "named_struct('lang', 'en', 'fit', -CAST(id AS double)) AS language")
    limits = least_fits(judged, Model(["de", "en"], np.zeros(2), [], np.empty((0, 2))))
    assert limits == {"de": float("-inf"), "en": -2000 - 3 * (3960 - 2000)}


def test_words_of_every_labelled_text_are_learned(spark):
    # "zu" stands in one text alone, among more than a thousand of its language
    rows = spark.range(1200).selectExpr("if(id = 7, 'zu zu zu', concat('the ', id)) AS text", "'en' AS lang").union(spark.createDataFrame([("der", "de")], "text string, lang string"))
    model = learn_languages(rows, tokenizer_file("piece_bpe_32k.model"), rounds=1)
    assert model.chances[model.pieces.index(" zu"), 1] > model.chances[model.pieces.index(" qu"), 1] * 10


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id string, text string")
    for result in (pack_documents(none, tokenizer_file()), find_leaks(none, items), drop_repeated_lines(none), remove_repeats(none), group_near_duplicates(none)):
        assert result.count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, scratch_dir):
    shared = "\n".join(prose(50 + i, 9) for i in range(4))
    rows = [(1, prose(1, 90)), (2, prose(1, 90)), (3, f"{prose(2, 60)}\n{shared}"), (4, f"{shared}\n{prose(3, 60)}"), (5, "12 + 3"), (6, None), (None, prose(4, 30)),
            (7, f"{prose(5, 40)} {prose(9, 20)} {prose(6, 40)}"), (8, shared)]
    spark.createDataFrame([(*r, None, "s", 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("b", prose(9, 20))], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in packed} == {None, 1, 3, 4, 7}
    tokenizer = Tokenizer.from_file(tokenizer_file())
    words = {r.doc_id: tokenizer.decode(r.ids) for r in packed}
    leaked = tokenizer.decode(tokenizer.encode(prose(9, 20), add_special_tokens=False).ids)
    assert leaked not in words[7] and sum(r.length for r in packed if r.doc_id == 4) < sum(r.length for r in packed if r.doc_id == 3)
