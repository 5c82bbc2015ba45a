"""Remove every long string of bytes that occurred before, whatever lines or words it starts in.

A suffix array over all bytes would be many times the corpus.  In every window
of ``length`` bytes the run of 20 bytes with the least hash is its anchor, so
equal windows have equal anchors.  Stretches of text around an anchor that
occur again as a whole are repeats, and so are pieces of the others.  Only
where pieces share their core but not their ends do their suffixes go into a
suffix array: sampled splitters deal them to buckets by their leading bytes,
every bucket is sorted by itself, and the ends of the buckets are compared with
each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkops.llm.texts import slices
from parkops.session import fresh_subdir

ANCHOR = 20
PIECE = 10
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    return pick(values[:len(values) - width + reach], values[width - reach:]) if width > reach else values


def _hashes(text: np.ndarray) -> np.ndarray:
    """A hash of every ``ANCHOR`` bytes in a row."""
    sums = text.astype(np.uint64) + np.uint64(1)
    four = None
    for reach in (1, 2, 4, 8):
        sums = sums[:-reach] * _FACTOR + (sums[reach:] ^ (sums[reach:] >> np.uint64(31)))
        four = sums if reach == 2 else four
    hashes = sums[:len(text) - ANCHOR + 1] * _FACTOR + four[16:]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _FACTOR
    return hashes ^ (hashes >> np.uint64(29))


def stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts with the same anchor: first start, count, anchor's hash, and whether it occurs twice there."""
    hashes = _hashes(np.frombuffer(text, np.uint8))
    width = length - ANCHOR + 1
    least = _extreme(hashes, width, np.minimum)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    count = np.diff(first, append=len(least))
    # an anchor is a hash that is the least of some window over it
    edge = np.zeros(width - 1, np.uint64)
    anchors = np.flatnonzero(_extreme(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    again = anchors[1:][(hashes[anchors[1:]] == hashes[anchors[:-1]]) & (np.diff(anchors) <= width)]
    twice = np.searchsorted(again, first + count + width - 1) > np.searchsorted(again, first)
    return first, count, least[first], twice


def _stretches_of(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns: list[list] = [[], [], [], [], [], []]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if len(text := text.encode()) >= length:
                    first, count, anchor, twice = stretches(text, length)
                    content = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), (first + count + length - 1).tolist())]
                    for column, new in zip(columns, (np.full(len(first), doc), first, count, anchor.view(np.int64), np.array(content, np.uint64).view(np.int64), twice)):
                        column.append(new)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in columns[:1]] + [pa.array(np.concatenate(x).astype(np.int32)) for x in columns[1:3]]
                                                 + [pa.array(np.concatenate(x)) for x in columns[3:]], ["doc_id", "first", "count", "anchor", "content", "twice"])
    return find


def cut_pieces(text: np.ndarray, sizes: np.ndarray, anchors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``PIECE`` windows in a row, in stretches laid end to end: first window, count, core's hash.

    Pieces are cut by the distance of a window to its anchor, so equal windows
    lie in pieces with equal cores: the bytes common to all windows at such distances.
    """
    hashes, ends = _hashes(text), np.cumsum(sizes)
    stretch = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero(np.arange(len(text)) + length <= ends[stretch])
    places = np.flatnonzero(hashes == anchors[stretch[:len(hashes)]])
    place = places[np.searchsorted(places, starts)]
    nth = (place - starts) // PIECE
    new = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 0) | (np.diff(nth) != 0) | (np.diff(starts) != 1)]))
    core, key = place[new] - nth[new] * PIECE, nth[new].astype(np.uint64)
    last = length - PIECE + 1 - ANCHOR
    for at in (*range(0, last, ANCHOR), last):
        key = (key ^ (key >> np.uint64(31))) * _FACTOR + hashes[core + at]
    return starts[new], np.diff(new, append=len(starts)), key


def _bytes_of(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            rows = []
            for doc, text, parts in zip(*(c.to_pylist() for c in batch.columns)):
                text = text.encode()
                rows += [(doc, p["first"], p["anchor"], text[p["first"]:p["first"] + p["count"] + length - 1]) for p in parts]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.binary()))],
                                             ["doc_id", "stretch", "anchor", "bytes"])
    return cut


def _pieces_of(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            doc, stretch, anchor = (batch.column(i).to_numpy() for i in range(3))
            pieces = batch.column(3).to_pylist()
            sizes, text = np.array([len(x) for x in pieces]), b"".join(pieces)
            first, count, core = cut_pieces(np.frombuffer(text, np.uint8), sizes, anchor.view(np.uint64), length)
            content = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), (first + count + length - 1).tolist())]
            row = np.searchsorted(np.cumsum(sizes), first, "right")
            starts = stretch[row] + first - (np.cumsum(sizes) - sizes)[row]
            yield pa.RecordBatch.from_arrays([pa.array(core.view(np.int64)), pa.array(np.array(content, np.uint64).view(np.int64)), pa.array(doc[row]),
                                              pa.array(stretch[row]), pa.array(starts.astype(np.int32)), pa.array(count.astype(np.int32))],
                                             ["core", "content", "doc_id", "stretch", "first", "count"])
    return cut


def _suffixes_of(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            docs, firsts, suffixes = [], [], []
            for doc, stretch, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                for run in runs:
                    windows = range(run["first"], run["first"] + run["count"])
                    docs += [doc] * len(windows)
                    firsts += windows
                    suffixes += [text[at - stretch:at - stretch + length] for at in windows]
            yield pa.RecordBatch.from_arrays([pa.array(suffixes, pa.binary()), pa.array(docs, pa.int64()), pa.array(firsts, pa.int32())], ["suffix", "doc_id", "first"])
    return cut


def multikey_quicksort(keys: np.ndarray, small: int = 4096) -> np.ndarray:
    """The order of the rows of ``keys`` (one column per key): split by a pivot in three; equal rows go on with the next key."""
    order = np.arange(len(keys))
    todo = [(0, len(keys), 0)]
    while todo:
        low, high, column = todo.pop()
        part = order[low:high]
        if column == keys.shape[1] or high - low < 2:
            continue
        if high - low <= small:
            order[low:high] = part[np.lexsort(keys[part, column:].T[::-1])]
            continue
        values = keys[part, column]
        pivot = np.partition(values, len(values) // 2)[len(values) // 2]
        less, more = values < pivot, values > pivot
        order[low:high] = np.concatenate([part[less], part[~(less | more)], part[more]])
        a, b = low + np.count_nonzero(less), high - np.count_nonzero(more)
        todo += [(low, a, column), (a, b, column + 1), (b, high, column)]
    return order


def _sort_bucket(length: int):
    """Suffixes that follow an equal one are repeats; the first of the bucket's first and last kind are its ends."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if bucket is None:
            return
        rows, words = bucket.num_rows, -(-length // 8)
        text = np.zeros((rows, 8 * words), np.uint8)
        text[:, :length] = np.frombuffer(b"".join(bucket["suffix"].to_pylist()), np.uint8).reshape(rows, length)
        doc, first = bucket["doc_id"].to_numpy(), bucket["first"].to_numpy()
        # the sign bit is flipped, so that negative ids come first among unsigned keys
        keys = np.column_stack([text.view(">u8").astype(np.uint64), doc.view(np.uint64) ^ np.uint64(1 << 63), first.astype(np.uint64)])
        order = multikey_quicksort(keys)
        keys, doc, first = keys[order], doc[order], first[order]
        new = np.concatenate([[True], (keys[1:, :words] != keys[:-1, :words]).any(axis=1)])
        heads = np.flatnonzero(new)
        head = heads[np.cumsum(new) - 1]
        later = np.flatnonzero((doc != doc[head]) | (first != first[head]))  # a row that is there twice is no repeat of itself
        ends = np.unique(heads[[0, -1]])
        chosen = np.concatenate([later, ends])
        suffixes = [None] * len(later) + [text[order[at], :length].tobytes() for at in ends]
        yield pa.RecordBatch.from_arrays([pa.array(suffixes, pa.binary()), pa.array(doc[chosen]), pa.array(first[chosen])], ["suffix", "doc_id", "first"])
    return find


class _Steps:
    """Results of steps in a new shared folder; neither they nor shuffled rows stay on disk longer than later steps need them."""

    SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession):
        self.spark, self.folder = spark, fresh_subdir(spark, "repeats")

    def __enter__(self):
        self.before = self.spark.conf.get(self.SETTING)
        self.spark.conf.set(self.SETTING, "true")
        return self

    def __exit__(self, *error):
        self.spark.conf.set(self.SETTING, self.before)

    def store(self, name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(frame.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def split(self, name: str, frame: DataFrame, key: str, *more: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Of equal contents under a key the first and the others (stored), and the keys with several contents."""
        firsts = self.store(f"{name}_firsts", frame.groupBy(key, "content").agg(F.min(F.struct("doc_id", "first", "count", *more)).alias("head")).select(key, "head.*"))
        others = self.store(f"{name}_others", frame.join(firsts, ["doc_id", "first"], "left_anti").select("doc_id", "first", "count"))
        return firsts, others, firsts.groupBy(key).agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select(key)


def find_repeats(documents: DataFrame, length: int = 100, bucket: int = 250_000) -> DataFrame:
    """Window starts whose ``length`` bytes (40 or more) also start earlier in the corpus: doc_id, starts (first, count).

    A task sorts about ``bucket`` suffixes; equal ones may lie in several
    buckets, so their number doesn't matter.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    with _Steps(documents.sparkSession) as steps:
        found = steps.store("found", docs.mapInArrow(_stretches_of(length), "doc_id long, first int, count int, anchor long, content long, twice boolean"))
        common = steps.store("common", found.groupBy("anchor").agg(F.count(F.lit(1)).alias("many"), F.max("twice").alias("twice")).where("many > 1 OR twice").select("anchor", "twice"))
        shared = steps.store("shared", found.drop("twice").join(common.select("anchor"), "anchor", "left_semi"))
        steps.drop("found")

        # whole stretches that were there before are repeats; the first of each kind may share windows with other kinds
        firsts, whole, mixed = steps.split("stretches", shared, "anchor")
        steps.drop("shared")
        mixed = mixed.union(common.where("twice").select("anchor")).distinct()
        parts = firsts.join(mixed, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "count")).alias("parts"))
        texts = steps.store("texts", docs.join(parts, "doc_id").select("doc_id", "text", "parts").mapInArrow(_bytes_of(length), "doc_id long, stretch int, anchor long, bytes binary"))
        steps.drop("common", "stretches_firsts")

        # the same for the pieces of these stretches
        pieces = steps.store("pieces", texts.mapInArrow(_pieces_of(length), "core long, content long, doc_id long, stretch int, first int, count int"))
        firsts, partly, mixed = steps.split("pieces", pieces, "core", "stretch")
        steps.drop("pieces")
        runs = firsts.join(mixed, "core").groupBy("doc_id", "stretch").agg(F.collect_list(F.struct("first", "count")).alias("runs"), F.sum("count").alias("suffixes"))
        runs = steps.store("runs", texts.join(runs, ["doc_id", "stretch"]).select("doc_id", "stretch", "bytes", "runs", "suffixes"))
        steps.drop("texts", "pieces_firsts")

        buckets = 1 + (runs.agg(F.sum("suffixes")).first()[0] or 0) // bucket
        suffixes = runs.drop("suffixes").mapInArrow(_suffixes_of(length), "suffix binary, doc_id long, first int")
        ranked = steps.store("ranked", suffixes.repartitionByRange(buckets, "suffix", "doc_id", "first").mapInArrow(_sort_bucket(length), suffixes.schema))
        steps.drop("runs")
    # suffixes on both sides of a border between buckets: all but the earliest are repeats
    ends = ranked.where("suffix IS NOT NULL").groupBy("suffix").agg(F.array_sort(F.collect_set(F.struct("doc_id", "first"))).alias("equal"))
    later = ranked.where("suffix IS NULL").select("doc_id", "first").unionByName(ends.select(F.explode(F.slice("equal", 2, F.size("equal"))).alias("end")).select("end.*"))
    return (whole.unionByName(partly).unionByName(later.withColumn("count", F.lit(1)))
            .groupBy("doc_id").agg(F.collect_list(F.struct("first", "count")).alias("starts")))


def remove_repeats(documents: DataFrame, length: int = 100, bucket: int = 250_000) -> DataFrame:
    """Every document without the bytes of ``length``-byte strings that also start earlier: doc_id, n_bytes, n_removed, n_spans, kept.

    Earlier is in a document with a smaller doc_id, or further up in the same
    one.  ``kept`` holds the remaining UTF-8 bytes; a cut may fall inside a
    character.  Strings are judged on the input, and never reach over the end
    of a document.  ``bucket`` is explained at ``find_repeats``.

    A null text counts as empty.  From rows without a doc_id nothing is
    removed.  A row that occurs twice with the same text is one document;
    different texts need different ids.
    """
    def strip(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, runs in zip(texts, starts.to_pylist()):
            text, at, kept, spans = (text.as_py() or "").encode(), 0, [], 0
            for first, beyond in sorted((r["first"], r["first"] + r["count"] + length - 1) for r in runs or ()):
                if first > at or not spans:
                    kept.append(text[at:first])
                    spans += 1
                at = max(at, beyond)
            kept = b"".join([*kept, text[at:]])
            out.append({"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": spans, "kept": kept})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    stripped = F.arrow_udf(strip, "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.join(find_repeats(documents, length, bucket), "doc_id", "left").withColumn("r", stripped("text", "starts")).select("doc_id", "r.*")
