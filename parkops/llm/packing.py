"""Pack documents into sequences of a fixed number of tokens with little padding.

The planner never sees documents, only how many pieces have each length: it
places lengths longest first, each into the open patterns with the least in
them, and counts how often a pattern of lengths is used.  Pieces then find
their places by their rank among the pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parkops.llm.texts import slices
from parkops.llm.tokens import word_tokens
from parkops.session import fresh_subdir


def plan_patterns(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths with at most ``size`` in all, and how many sequences use each.

    Shortest pack first: the next length, longest first, goes into the packs
    that hold the least so far, as long as it fits; the rest open new packs.
    """
    packs: list[tuple[int, tuple[int, ...], int]] = []  # (filled, lengths, count), least filled first
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and packs[0][0] + length <= size:
                filled, lengths, count = heappop(packs)
                used = min(count, left)
                if count > used:
                    heappush(packs, (filled, lengths, count - used))
                heappush(packs, (filled + length, (*lengths, length), used))
                left -= used
            else:
                each = min(size // length, left)
                heappush(packs, (each * length, (length,) * each, left // each))
                left %= each
    return [(count, lengths) for _, lengths, count in packs]


def _pieces_of(path: str, size: int, end_id: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, seen, part = word_tokens(path), np.zeros(size + 1, np.int64), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4")
        for batch in slices(batches):
            rows, kept = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.concatenate([tokens.ids(text), end])
                for start in range(0, len(ids), size):
                    piece = ids[start:start + size]
                    rows.append((doc, start, len(piece), len(ids), zlib.crc32(piece.tobytes()), part, int(seen[len(piece)])))
                    seen[len(piece)] += 1
                    if with_ids:
                        kept.append(piece.astype(np.int32))
            columns = [pa.array(x, pa.int64()) for x in zip(*rows)]
            if with_ids:
                ends = np.concatenate([[0], np.cumsum([len(x) for x in kept])]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept))))
            yield pa.RecordBatch.from_arrays(columns, [*_PIECE, *["ids"] * with_ids])
    return cut


_PIECE = ["doc_id", "start", "length", "doc_tokens", "ids_crc32", "part", "nth"]


def pack_documents(documents: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Place every token of ``documents`` (doc_id, text) in sequences of at most ``size`` tokens.

    A document's ids end with ``end_id``; it is cut only where it is longer
    than a sequence.  Returns a row per piece: doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset in the sequence, and with
    ``with_ids`` the ids themselves.  Offsets leave no gaps.

    Null and empty texts give a piece with the end id alone; repeated rows are
    packed as often as they occur; a null doc_id stays null; an empty table
    gives no rows.  Columns besides doc_id and text are ignored.

    The pieces are written once to the shared checkpoint folder, so ranks stay
    the same when executors are lost.  The driver sees one count per
    length and the patterns made of them, both bounded by ``size``.
    """
    spark = documents.sparkSession
    schema = ", ".join(f"{x} long" for x in _PIECE) + ", ids array<int>" * with_ids
    path = fresh_subdir(spark, "packing")
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs.mapInArrow(_pieces_of(tokenizer_path, size, end_id, with_ids), schema).write.parquet(path)
    pieces = spark.read.schema(schema).parquet(path)

    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, sequence = [], 0
    ranked = dict.fromkeys(histogram, 0)
    for count, lengths in plan_patterns(histogram, size):
        offset = 0
        for length in lengths:
            slots.append((length, ranked[length], ranked[length] + count, sequence - ranked[length], offset))
            ranked[length] += count
            offset += length
        sequence += count
    places = spark.createDataFrame(slots, "length long, first long, beyond long, shift long, offset long")

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("nth")
    return (pieces.join(ranks, ["length", "part"])
            .join(F.broadcast(places), "length").where((rank >= F.col("first")) & (rank < F.col("beyond")))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("shift") + rank).alias("sequence_id"),
                    "offset", *["ids"] * with_ids))
