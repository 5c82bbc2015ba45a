"""Link vectors with nearly the same direction, without missing a pair.

Unit vectors are rotated at random and cut into blocks.  If two of them differ
by no more than a squared distance, then in one block at least they differ by
no more than that block's share of it.  So blocks propose pairs, which are
confirmed on the whole vectors.

Vectors that point alike are packed together, and packs are joined by the
ranges of their coordinates.  Packs are read where they are stored, once per
task, so however many of them meet, no vector is shuffled again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from parkops.llm.components import connected_components
from parkops.session import fresh_subdir

#: Blocks per vector; vectors of fewer numbers have one block.
BLOCKS = 4
#: Room for rounding in a squared distance.
ROOM = 1e-5
#: Linked vectors that a task remembers before it sums them up.
_HELD = 1_000_000


@cache
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _blocks(size: int) -> list[slice]:
    edges = np.linspace(0, size, (BLOCKS if size >= BLOCKS else 1) + 1).astype(int).tolist()
    return [slice(*x) for x in zip(edges, edges[1:])]


def _directions(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each usable vector with its size and a number that tells its three largest coordinates, so that like directions sort together."""
    for batch in batches:
        ids, vectors = batch.columns
        sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False) * ids.is_valid().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes[sizes > 0]).tolist():
            rows = pa.array(np.flatnonzero(sizes == size))
            numbers = vectors.take(rows).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)  # nulls become NaN
            good = np.isfinite(numbers).all(axis=1) & numbers.any(axis=1)
            if not good.any():
                continue
            numbers = numbers[good]
            turned = _directions(numbers) @ _rotation(size)
            largest = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :3]
            place = np.zeros(len(numbers), np.int64)
            for column in largest.T:
                place = place * 2 * size + 2 * column + (turned[np.arange(len(turned)), column] > 0)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, numbers.size + 1, size, dtype=np.int32)), pa.array(numbers.ravel()))
            yield pa.RecordBatch.from_arrays([ids.take(rows).filter(pa.array(good)), pa.array(np.full(len(numbers), size, np.int32)), pa.array(place), lists],
                                             ["vec_id", "size", "place", "vector"])


def _pack(most: int):
    """Rows of up to ``most`` vectors of one size, with the bounds of their rotated coordinates."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, vectors = batch.column("vec_id").to_numpy(), batch.column("size").to_numpy(), batch.column("vector")
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                for own in np.array_split(rows, -(-len(rows) // most)):
                    numbers = vectors.take(pa.array(own)).flatten().to_numpy()
                    turned = _directions(numbers.reshape(-1, size)) @ _rotation(size)
                    low, high = turned.min(axis=0), turned.max(axis=0)
                    row = [size], [ids[own]], [numbers], [np.concatenate([low, -high])], [np.concatenate([high, -low])]
                    yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), *map(pa.array, row[1:])], ["size", "ids", "vectors", "low", "high"])
    return pack


def _links(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with a cosine of ``least`` or more, for some rows of ``left`` at a time."""
    size = left.shape[1]
    a, b = left @ _rotation(size), right @ _rotation(size)
    sides = []
    for part in _blocks(size):
        # the product of two rows is half of what the share exceeds (x - y)**2 by
        x, y = a[:, part], b[:, part]
        half = ((2 - 2 * least) * (part.stop - part.start) / size + ROOM) / 2
        sides.append((np.column_stack([x, half - (x * x).sum(axis=1) / 2, np.full(len(x), -1.0)]).astype(np.float32),
                      np.column_stack([y, np.ones(len(y)), (y * y).sum(axis=1) / 2]).astype(np.float32).T))
    for at in range(0, len(a), 256):
        rows, columns = np.zeros(min(256, len(a) - at), bool), np.zeros(len(b), bool)
        for x, y in sides:
            near = x[at:at + 256] @ y >= 0
            own = near.any(axis=1)
            rows |= own
            columns |= near[own].any(axis=0)
        if rows.any():
            rows, columns = at + np.flatnonzero(rows), np.flatnonzero(columns)
            i, j = np.nonzero(left[rows] @ right[columns].T >= least)
            yield rows[i], columns[j]


def _joined(first: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``first`` names a member of each node's group; join the groups of ``i`` and ``j``."""
    while (first[i] != first[j]).any():
        a, b = first[i], first[j]
        np.minimum.at(first, np.maximum(a, b), np.minimum(a, b))
        while (first[first] != first).any():
            first = first[first]
    return first


def _summed(found: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row per linked vector: its id, that of a member of its group, and its links."""
    a, b, links = map(np.concatenate, zip(*found))
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = np.split(at, 2)
    return ids, ids[_joined(np.arange(len(ids)), i, j)], np.bincount(i, links, len(ids)).astype(np.int64)


def _join(least: float):
    """Linked vectors of the pairs of packs that a task gets."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for same, size, *packs in (row for batch in batches for row in zip(*(batch.column(x) for x in ("same", "size", "ids", "vectors", "other_ids", "other_vectors")))):
            one, left, other, right = (x.values.to_numpy() for x in packs)
            left, right = (_directions(x.reshape(-1, size.as_py())) for x in (left, right))
            within = same.as_py()
            ids, shift = (one, 0) if within else (np.concatenate([one, other]), len(one))
            first, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
            for i, j in _links(left, right, least):
                j = j + shift
                own = ids[i] < ids[j] if within else ids[i] != ids[j]  # within a pack, each pair comes up twice
                i, j = i[own], j[own]
                first = _joined(first, i, j)
                links += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
            used = np.flatnonzero(links)
            if len(used):
                found.append((ids[used], ids[first[used]], links[used]))
            if sum(len(x[0]) for x in found[1:]) > _HELD:
                found = [_summed(found)]
        if found:
            yield pa.RecordBatch.from_arrays([*map(pa.array, _summed(found))], ["a", "b", "links"])
    return join


def link_vectors(vectors: DataFrame, least: float = 0.9, most: int = 4_000) -> DataFrame:
    """Groups of ``vectors`` (vec_id, embedding) linked by a cosine of ``least`` or more.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable) and kept (it is its own component's).  Vectors
    are compared in packs of up to ``most``; pairs are counted there and never
    listed.  Packs whose coordinates lie too far apart are not compared; if
    vectors point everywhere alike, the time grows with the square of their
    number, while storage and memory don't.

    Vectors that are null, empty, zero, or hold a null or a number that isn't
    finite link with nothing, nor do vectors of different lengths or without
    an id.  Rows of one vec_id don't link with each other; each counts for others.
    """
    spark = vectors.sparkSession
    kind = vectors.schema["embedding"].dataType
    number = "float" if isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType) else "double"
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(f"array<{number}>").alias("embedding"))
    order = ["size", "place", "vec_id"]
    packs = (given.mapInArrow(_place, f"vec_id long, size int, place long, vector array<{number}>")
             .repartitionByRange(spark.sparkContext.defaultParallelism, *order).sortWithinPartitions(*order)
             .mapInArrow(_pack(most), f"size int, ids array<long>, vectors array<{number}>, low array<double>, high array<double>")
             .withColumn("pack", F.monotonically_increasing_id()))
    path = fresh_subdir(spark, "vectors")
    packs.write.parquet(path)
    one, other = spark.read.schema(packs.schema).parquet(path).alias("one"), spark.read.schema(packs.schema).parquet(path).alias("other")

    gap = F.aggregate(F.zip_with("one.low", "other.high", lambda low, high: F.greatest(low - high, F.lit(0.0))), F.lit(0.0), lambda total, x: total + x * x)
    # sizes are compared as a range, since an equality would send all vectors of a size to one task
    meet = (F.col("one.pack") <= F.col("other.pack")) & (F.abs(F.col("one.size") - F.col("other.size")) < 1) & (gap <= 2 - 2 * least + ROOM)
    links = (one.join(other, meet)
             .select((F.col("one.pack") == F.col("other.pack")).alias("same"), "one.size", "one.ids", "one.vectors",
                     F.col("other.ids").alias("other_ids"), F.col("other.vectors").alias("other_vectors"))
             .mapInArrow(_join(least), "a long, b long, links long").checkpoint())

    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("n_links"))
    components = connected_components(links).withColumnRenamed("node", "vec_id")
    return (given.select("vec_id").join(counts, "vec_id", "left").join(components, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
