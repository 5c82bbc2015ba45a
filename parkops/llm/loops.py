"""Find passages that repeat themselves: runs of words with a period, three times or more in a row.

Periods are searched octave by octave.  Around every multiple of an octave's
longest period lies a tile, three such periods long; within it, Z-functions of
the words before and after the multiple tell for each period how far it holds.
Every run crosses such a multiple, and what neighbouring tiles find of it
overlaps by a period or more, so the pieces are joined without looking at the
text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parkops.llm.texts import SPACED, slices
from parkops.session import fresh_subdir

#: A run has so many words at least, and so many periods.
LEAST, TIMES = 24, 3
#: The first octave holds the periods up to this; such a stretch of words occurs again one period later in every run.
_FIRST = 8
_ODD = np.random.default_rng(13).integers(0, 1 << 62, 6, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _distances(words: np.ndarray) -> np.ndarray:
    """For each stretch of eight words how far back it last occurred; beyond the text if it did not."""
    for i, apart in enumerate((1, 2, 4)):
        words = words[:-apart] * _ODD[2 * i] + words[apart:] * _ODD[2 * i + 1]
    order = np.argsort(words, kind="stable")
    back = np.full(len(words), 1 << 62)
    again = words[order[1:]] == words[order[:-1]]
    back[order[1:][again]] = np.diff(order)[again]
    return back


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles in which a run may lie: those with a stretch of words near the middle that occurred a period before."""
    for batch in slices(batches):
        rows = []
        for a, b, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = SPACED.findall(text)
            numbers = {word: i for i, word in enumerate(dict.fromkeys(found))}
            words, n, longest = np.fromiter(map(numbers.__getitem__, found), "<i4", len(found)), len(found), _FIRST
            if n < LEAST:
                continue
            back = _distances(words.astype(np.uint64))
            again = np.flatnonzero(back < n)
            back = back[again]
            while len(again) and longest < 2 * n / TIMES:
                near = again[back <= longest]
                above, below = -(-near // longest) * longest, (near + _FIRST) // longest * longest
                middles = np.concatenate([above[above <= near + _FIRST], below[below >= near]])
                for middle in sorted(set(middles[middles <= n].tolist())):
                    first = max(0, middle - 2 * longest)
                    rows.append((a, b, longest, first, middle - first, words[first:middle + longest].tobytes()))
                longest *= 2
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["text_a", "text_b", "longest", "first", "middle", "words"])


def z_function(items: list[int]) -> list[int]:
    """For each place how many items from there on equal those at the start."""
    n, z, left, right = len(items), [0] * len(items), 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and items[k] == items[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    z[:1] = [n] * bool(n)
    return z


def solve_tile(words: list[int], middle: int, longest: int) -> list[tuple[int, int, int]]:
    """Stretches (period, start, end) around ``middle`` that hold a period of the octave up to ``longest``.

    Whatever a run leaves in a tile is longer than its period by ``longest`` or more; shorter stretches are left out.
    """
    before, after = words[:middle], words[middle:]
    back, on = z_function(before[::-1]), z_function([*after, -1, *words])[len(after) + 1:]
    found = []

    def repeats(passage: list[int]) -> bool:
        """Whether the passage is a shorter one several times over, which has its own row then."""
        parts = (len(passage) // k for k in range(2, len(passage) + 1) if len(passage) % k == 0)
        return any(passage[:-part] == passage[part:] for part in parts)

    for period in range(1 if longest == _FIRST else longest // 2 + 1, min(longest, middle) + 1):
        start = middle - period - (back[period] if period < middle else 0)
        end = middle + min(on[middle - period], len(after))
        if end - start >= period + longest and not repeats(words[start:start + period]):
            found.append((period, start, end))
    return found


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = [(a, b, period, first + start, first + end) for a, b, longest, first, middle, words in zip(*(c.to_pylist() for c in batch.columns))
                for period, start, end in solve_tile(np.frombuffer(words, "<i4").tolist(), middle, longest)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["text_a", "text_b", "period", "start", "end"])


def find_loops(documents: DataFrame, text: str = "text", found: str = "runs") -> DataFrame:
    """Add ``found``, an array of start, length and period (in words), sorted: where each text repeats itself.

    A run has ``LEAST`` words or more and its smallest period ``TIMES`` times
    or more; no word beside it keeps the period.  Words are separated by ASCII
    white space and compared as they are.  Null, empty and short texts have no
    runs; texts that occur often are searched where they occur but give one
    result; an empty table gives no rows.  A column called as ``found`` is
    replaced, others stay.
    """
    keys = [F.xxhash64(F.col(text)).alias("text_a"), F.xxhash64(F.lit(1), F.col(text)).alias("text_b")]
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = (documents.where(F.length(text) >= 2 * LEAST - 1).select(*keys, F.col(text).cast("string").alias("text"))
             .mapInArrow(_tiles, "text_a long, text_b long, longest long, first long, middle long, words binary"))
    pieces = tiles.repartition(tasks, "text_a", "longest", "first").mapInArrow(_solve, "text_a long, text_b long, period long, start long, end long").distinct()

    of_text, by_start = ["text_a", "text_b"], Window.partitionBy("text_a", "text_b", "period").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("start") + F.col("period") > reached).cast("int"), F.lit(1))
    runs = (pieces.withColumn("apart", apart).withColumn("run", F.sum("apart").over(by_start))
            .groupBy(*of_text, "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .where((F.col("end") - F.col("start") >= LEAST) & (F.col("end") - F.col("start") >= TIMES * F.col("period")))
            .groupBy(*of_text).agg(F.array_sort(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period"))).alias("_runs")))
    path = fresh_subdir(documents.sparkSession, "loops")  # written first, so the shuffles of the search are free again when the texts move
    runs.write.parquet(path)
    runs = documents.sparkSession.read.schema(runs.schema).parquet(path)
    none = F.array().cast("array<struct<start: long, length: long, period: long>>")
    own = [F.col(c) for c in documents.columns if c != found]
    keyed = documents.select(F.struct(*own).alias("_row"), *keys)
    return keyed.join(runs.hint("merge"), of_text, "left").select("_row.*", F.coalesce("_runs", none).alias(found))


def collapse_loops(documents: DataFrame, text: str = "text", runs: str = "runs") -> DataFrame:
    """Keep the first period of every run in ``runs`` and drop its repeats; words are then joined by one blank.

    Null texts become empty.
    """
    def collapse(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            out = []
            for value, own in zip(texts, found):
                words, own = SPACED.findall(value.as_py() or ""), own.as_py()
                if own:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, [r["start"] + r["period"] for r in own], 1)
                    np.add.at(change, [r["start"] + r["length"] for r in own], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out.append(" ".join(words))
            yield pa.array(out, pa.string())
    return documents.withColumn(text, F.arrow_udf(collapse, "string")(F.col(text), F.col(runs)))
