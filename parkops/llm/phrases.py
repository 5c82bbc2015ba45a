"""Mine phrases whose words occur together far more often than apart.

Every run of words gets a fingerprint, so counting them moves numbers and no
text.  Along with its count a fingerprint carries documents in which it occurs;
only phrases that are frequent are read there again, which also shows whether
one fingerprint stands for several.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parkops.llm.texts import slices
from parkops.session import fresh_subdir

_BASE = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
#: Words that are fingerprinted at a time.
_AT_ONCE = 2_000_000
#: Bytes of text whose fingerprints of one size are added up together.
_PART_BYTES = 2_500_000
#: Fingerprints are first told apart by so many of their last bits.
_SLOTS = np.uint64((1 << 20) - 1)


def _mixed(value: np.ndarray) -> np.ndarray:
    """``value`` itself, with the bits of each number spread over all of it."""
    for _ in range(2):
        value ^= value >> _HALF
        value *= np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> _HALF
    return value


#: What a byte is: 0 part of a word, 1 blank, 2 a break, which no phrase reaches across.
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\v\f\r")] = 2
_LETTERS = _mixed(np.arange(1, 257, dtype=np.uint64))


def _tokens(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The texts lower-cased in one run of bytes, and per word or break its first byte, its hash (a break: 0) and the number of its text."""
    texts = texts.cast(pa.binary()).to_pylist()
    run = b"\n".join([*texts, b""]).lower()  # of bytes, this changes A-Z alone
    read = np.frombuffer(run, np.uint8)
    kind = _KIND[read]
    inside = kind == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    at = np.flatnonzero(first | (kind == 2))
    codes = np.zeros(len(at), np.uint64)
    heads = np.flatnonzero(first[inside])
    if len(heads):
        letters = read[inside]
        sizes = np.diff(heads, append=len(letters))
        places = _mixed(np.arange(257, 257 + sizes.max(), dtype=np.uint64))
        codes[kind[at] == 0] = _mixed(np.add.reduceat(_LETTERS[letters] * places[np.arange(len(letters)) - np.repeat(heads, sizes)], heads))
    ends = np.cumsum([len(x) + 1 for x in texts])
    return run, at, codes, np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(at, ends), prepend=0))


def _fingerprints(codes: np.ndarray, langs: np.ndarray, longest: int, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size up to ``longest``, where runs of so many words start that no break cuts, and their fingerprints of ``bits`` bits."""
    whole, value = codes != 0, langs
    for size in range(longest + 1):
        if size > 1:
            whole = whole[:-1] & (codes[size - 1:] != 0)
        if size:
            value = value[:len(whole)] * _BASE + codes[size - 1:]
        starts = np.flatnonzero(whole)
        yield size, starts, _mixed(value[starts]) >> np.uint64(64 - bits)


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where another value begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, np.int64)


def _nearly_sorted(values: np.ndarray) -> np.ndarray:
    """The order of ``values`` by their first bits; the others hold places while sorting, which is far faster than ``argsort``.

    Few different values begin alike, so equal ones are neighbours but for rare exceptions.
    """
    places = np.uint64((1 << len(values).bit_length()) - 1)
    return (np.sort(values & ~places | np.arange(len(values), dtype=np.uint64)) & places).view(np.int64)


def _packed(numbers: np.ndarray) -> bytes:
    """First the first byte of every number, then every second one and so on: those of small numbers compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.ravel().view(kind)


def _count(longest: int, bits: int, parts: int):
    """How often each fingerprint occurs in some documents, and one of these; a row has many, all of the same of ``parts`` ranges."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, waiting = ([], [], []), 0

        def rows() -> Iterator[pa.RecordBatch]:
            codes, langs, docs = map(np.concatenate, read)
            for arrays in read:
                arrays.clear()
            for _, starts, found in _fingerprints(codes, langs, longest, bits):
                if not len(found):
                    continue
                order = _nearly_sorted(found)
                found = found[order]
                firsts = _firsts(found)
                low, grams, times = np.minimum.reduceat(docs[starts][order], firsts), found[firsts], np.diff(firsts, append=len(found)).astype(np.uint32)
                part = ((grams >> _HALF) * np.uint64(parts)) >> _HALF
                cuts = _firsts(part)
                spans = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(part)]))
                for at in range(0, len(spans), 50):
                    steps = [_packed(np.diff(grams[a:b], prepend=np.uint64(0))) for a, b in spans[at:at + 50]]  # smaller than the fingerprints
                    packed = [pa.array(x, pa.binary()) for x in (steps, *([_packed(x[a:b]) for a, b in spans[at:at + 50]] for x in (low, times)))]
                    yield pa.RecordBatch.from_arrays([pa.array(part[cuts[at:at + 50]].view(np.int64)), *packed], ["part", "grams", "docs", "times"])

        for batch in slices(batches):
            _, _, codes, text = _tokens(batch["text"])
            for arrays, new in zip(read, (codes, batch["number"].to_numpy().view(np.uint64)[text], batch["doc"].to_numpy().astype(np.uint32)[text])):
                arrays.append(new)
            waiting += len(codes)
            if waiting >= _AT_ONCE:
                yield from rows()
                waiting = 0
        if waiting:
            yield from rows()
    return count


def _add(least: int) -> Callable[[pa.Table], pa.Table]:
    """The fingerprints of a part that occur ``least`` times or more, with two of their documents if there are two."""
    def add(rows: pa.Table) -> pa.Table:
        grams = np.concatenate([np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in rows["grams"].to_pylist()])
        docs, times = (np.concatenate([_unpacked(x, np.uint32) for x in rows[name].to_pylist()]) for name in ("docs", "times"))
        # most are rare, and so are all that share their last bits: these need no sorting
        slots = (grams & _SLOTS).view(np.int64)
        left = np.flatnonzero((np.bincount(slots, times) >= least)[slots])
        left = left[np.argsort(grams[left])]
        grams, docs, times = grams[left], docs[left], times[left].astype(np.int64)
        firsts = _firsts(grams)
        if len(firsts):
            n, low = np.add.reduceat(times, firsts), np.minimum.reduceat(docs, firsts)
            none = np.uint32(0xFFFFFFFF)
            other = np.minimum.reduceat(np.where(docs == np.repeat(low, np.diff(firsts, append=len(grams))), none, docs), firsts)
            kept = n >= least
            columns = grams[firsts].view(np.int64)[kept], n[kept], low[kept].astype(np.int64), np.where(other == none, low, other)[kept].astype(np.int64)
        else:
            columns = [np.empty(0, np.int64)] * 4
        return pa.table(dict(zip(["gram", "n", "low", "other"], columns)))
    return add


def _spell(longest: int, bits: int):
    """The phrases of a document that have one of the fingerprints ``grams``, and how often they occur there."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            run, at, codes, text = _tokens(batch["text"])
            langs, numbers, uses = batch["lang"].to_pylist(), batch["number"].to_numpy().view(np.uint64), Counter()
            own = np.arange(len(langs), dtype=np.uint64) * _BASE  # tells the fingerprints of one text from those of others
            wanted = batch["grams"].flatten().to_numpy().view(np.uint64) + np.repeat(own, pc.list_value_length(batch["grams"]).to_numpy())
            maybe = np.zeros(int(_SLOTS) + 1, bool)
            maybe[wanted & _SLOTS] = True
            for size, starts, found in _fingerprints(codes, numbers[text], longest, bits):
                keys = found + own[text[starts]]
                hits = np.flatnonzero(maybe[keys & _SLOTS])
                hits = hits[np.isin(keys[hits], wanted)]
                places = starts[hits]
                for gram, doc, a, b in zip(found[hits].view(np.int64).tolist(), text[places].tolist(), at[places].tolist(), at[places + size].tolist()):
                    uses[gram, langs[doc], b" ".join(run[a:b].split()), size] += 1
            if uses:
                grams, langs, phrases, sizes = zip(*uses)
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(langs), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(sizes), pa.array(uses.values())],
                                                 ["gram", "lang", "phrase", "size", "n"])
    return spell


def count_phrases(documents: DataFrame, longest: int = 3, least: int = 10, bits: int = 64) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a language: lang, phrase, size, n.

    ``documents`` have text and lang.  The phrase of no words stands for every
    word, so its n is the number of words in the language.  A fingerprint is
    read in two of its documents; if it stands for several phrases there, these
    are counted by their text.  The driver receives such fingerprints alone; at
    64 bits hardly any exist.
    """
    spark = documents.sparkSession
    lang, text = F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.col("text").cast("string")
    docs = documents.select(F.pmod(F.xxhash64(lang, text), F.lit(1 << 32)).alias("doc"), lang.alias("lang"), F.xxhash64(lang).alias("number"), text.alias("text")).where("text IS NOT NULL")
    path, spelled = fresh_subdir(spark, "phrase-counts"), fresh_subdir(spark, "phrases")
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * longest // _PART_BYTES
    uses = docs.select("doc", "number", "text").mapInArrow(_count(longest, bits, parts), "part long, grams binary, docs binary, times binary")
    uses.groupBy("part").applyInArrow(_add(least), "gram long, n long, low long, other long").write.parquet(path)
    counts = spark.read.parquet(path)

    # every frequent phrase is read in two of its documents, and every such document once, however many copies it has
    wanted = counts.select("gram", F.explode(F.array_distinct(F.array("low", "other"))).alias("doc")).groupBy("doc").agg(F.collect_list("gram").alias("grams"))
    places = docs.join(wanted.select("doc"), "doc", "left_semi").withColumn("own", F.xxhash64("text")).dropDuplicates(["doc", "lang", "own"])
    phrase = "gram long, lang string, phrase string, size long, n long"
    (places.join(wanted, "doc").select("lang", "number", "text", "grams").mapInArrow(_spell(longest, bits), phrase)
     .select("gram", "lang", "phrase", "size").distinct().write.parquet(spelled))
    names = spark.read.parquet(spelled)

    several = [r.gram for r in names.groupBy("gram").agg(F.count(F.lit(1)).alias("phrases")).where("phrases > 1").select("gram").collect()]
    known = names.join(counts.select("gram", "n"), "gram")
    if not several:
        return known.drop("gram")
    again = docs.select("lang", "number", "text", F.lit(several).cast("array<long>").alias("grams")).mapInArrow(_spell(longest, bits), phrase)
    again = again.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return known.where(~F.col("gram").isin(several)).drop("gram").unionByName(again)


def mine_phrases(documents: DataFrame, longest: int = 3, least: int = 10, share: int = 50, keep: int = 2000, bits: int = 64) -> DataFrame:
    """The ``keep`` best phrases of each language of ``documents`` (text, lang): lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to ``longest`` words that occurs a times, ``least`` or more,
    is cut in two where that gives the lowest score, floor(1,000,000 a a /
    (l r)); l and r are the counts of its parts, n that of all words in the
    language.  A phrase is dropped if it lies in a longer one that occurs
    ``share`` % as often or more.  Ranks go by score, a, then phrase in byte order.

    A-Z are lower-cased; blanks and tabs part words, and no phrase reaches
    across punctuation or line ends.  Null and empty texts have no words; a null
    lang counts as ``und``; repeated rows count as often as they occur; an
    empty table gives no rows.  Other columns are ignored.
    """
    spark = documents.sparkSession
    path = fresh_subdir(spark, "phrase-table")
    count_phrases(documents, longest, least, bits).write.parquet(path)
    counts = spark.read.parquet(path)
    whole = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    joined = lambda first, size: F.array_join(F.slice("words", first, size), " ")

    part = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1).cast("long"), F.col("size") - size + 1), lambda first: joined(first, size)))))
    inside = whole.where("size > 2").select("lang", part.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    cut = F.explode(F.sequence(F.lit(1).cast("long"), F.col("size") - 1)).alias("k")
    cuts = whole.select("lang", "phrase", "words", "size", F.col("n").alias("a"), cut).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    known = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("uses"))
    scored = (cuts.join(known.withColumnsRenamed({"part": "first", "uses": "l"}), ["lang", "first"])
              .join(known.withColumnsRenamed({"part": "rest", "uses": "r"}), ["lang", "rest"])
              .withColumn("score", F.expr("(1000000BD * CAST(a AS DECIMAL(15, 0)) * CAST(a AS DECIMAL(15, 0))) DIV (CAST(l AS DECIMAL(15, 0)) * CAST(r AS DECIMAL(15, 0)))"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    left = (scored.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    # first the best of each of many parts, so that no task ranks a whole language
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = (left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64))).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best)))
            .where(F.col("rank") <= keep).drop("part"))
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= keep)
    totals = counts.where("size = 0").select("lang", "n")  # a row per language
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
