"""Group documents whose sets of word shingles are nearly the same.

Min-max hashing keeps the smallest and the largest value of each permutation,
so a signature takes half the hash evaluations.  Bands of it propose groups of
candidates; links inside a group are then confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkops.llm.components import connected_components
from parkops.llm.texts import SPACED, TextCoder, ascii_lower, slices
from parkops.session import fresh_subdir

BANDS = 32
#: Permutations per band; each gives two values.
PERMUTATIONS = 4
_RANDOM = np.random.default_rng(20)
_ODD = _RANDOM.integers(0, 1 << 31, BANDS * PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MIX = _RANDOM.integers(0, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(32))) * _MIX[-1]
    values = (values ^ (values >> np.uint64(29))) * _MIX[-2]
    return values ^ (values >> np.uint64(32))


def word_coder() -> TextCoder:
    code = lambda piece: np.array([xxhash.xxh3_64_intdigest(w) for w in SPACED.findall(ascii_lower(piece))], "<u8").tobytes()
    return TextCoder(code, "<u8")


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """The sorted set of hashed runs of ``size`` words; fewer words are one run, none are an empty set."""
    size = min(size, len(words))
    if not size:
        return words
    runs = np.zeros(len(words) - size + 1, np.uint64) + np.uint64(size)
    for i in range(size):
        runs = _mixed(runs + words[i:len(words) - size + 1 + i] * _MIX[i]) if i else runs + words[:len(runs)] * _MIX[0]
    return np.unique(_mixed(runs))


def bands_of(shingle_set: np.ndarray) -> np.ndarray:
    """A 64-bit value for each band of the set's min-max signature."""
    short = (shingle_set >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(len(_ODD), 2**32 - 1, np.uint32), np.zeros(len(_ODD), np.uint32)
    for at in range(0, len(short), 1024):
        permuted = short[at:at + 1024, None] * _ODD
        low, high = np.minimum(low, permuted.min(axis=0)), np.maximum(high, permuted.max(axis=0))
    values = np.stack([low, high], axis=1).reshape(BANDS, -1).astype(np.uint64)
    return _mixed((values * _MIX[:values.shape[1]]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    coder = word_coder()
    for batch in slices(batches):
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = shingles(coder.array(text))
            rows.append((doc, len(found), *np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64).tolist(),
                         bands_of(found).view(np.int64) if len(found) else None))
        *numbers, bands = zip(*rows)
        yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in numbers), pa.array(bands, pa.list_(pa.int64()))],
                                         ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    coder = word_coder()
    for batch in slices(batches):
        sets = [shingles(coder.array(text)).view(np.int64) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["part", "doc_id", "shingles"])


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is connected with by Jaccard similarities of ``percent`` or more."""
    n, sizes = len(sets), np.array([len(x) for x in sets], np.int64)
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(n), sizes)
    shared = counts > 1  # the others are in one set only
    numbers = np.cumsum(shared) - 1
    rows, columns = rows[shared[columns]], numbers[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((n, n), np.int32)
    for at in range(0, int(shared.sum()), 2048):
        part = slice(*np.searchsorted(columns, [at, at + 2048]))
        block = np.zeros((n, 2048), np.float32)
        block[rows[part], columns[part] - at] = 1
        common += (block @ block.T).astype(np.int32)
    first = np.full(n, -1)
    for start in range(n):
        todo = [start] if first[start] < 0 else []
        first[todo] = start
        while todo:
            one = todo.pop()
            new = np.flatnonzero((common[one].astype(np.int64) * (100 + percent) >= percent * (sizes[one] + sizes)) & (first < 0))
            first[new] = start
            todo += new.tolist()
    return first


def _confirm(percent: int):
    def rows_of(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for part, doc, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                yield part, doc, found.values.to_numpy()

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(rows_of(batches), lambda row: row[0]):
            _, docs, sets = zip(*group)
            first = linked(sets, percent)
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(np.array(docs)[first], pa.int64())], ["a", "b"])
    return confirm


def group_near_duplicates(documents: DataFrame, percent: int = 80, most: int = 2_000, most_shingles: int = 3_000_000) -> DataFrame:
    """Groups of ``documents`` (doc_id, text) whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (it is its own component's).  Shingles are five
    words; words are separated by ASCII white space, A-Z lower-cased.

    Documents with equal sets are one candidate.  Groups of over ``most``
    candidates, or with more than ``most_shingles`` in all, are compared part
    by part in several tasks, and lose no pair by it.  Two sets at the limit
    of 80 % share a band with a probability of 99.7 %, at 85 % of 99.99 %.

    Null and empty texts have an empty set and link with nothing; rows without
    a doc_id neither, and are kept; rows of one doc_id count as one document.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    path = fresh_subdir(spark, "shingle-profiles")
    docs.mapInArrow(_profile, schema).write.parquet(path)
    profiles = spark.read.schema(schema).parquet(path)

    known = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    sets = known.join(firsts, ["set_a", "set_b"]).where("doc_id = first")
    rows = sets.select("doc_id", F.explode("bands").alias("band"))
    buckets = rows.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last").select("band", "b")
    groups = connected_components(rows.join(buckets, "band").select(F.col("doc_id").alias("a"), "b"))

    members = groups.join(sets.select(F.col("doc_id").alias("node"), "n_shingles").distinct(), "node")
    sizes = members.groupBy("component").agg(F.ceil(F.greatest(F.count(F.lit(1)) / most, F.sum("n_shingles") / most_shingles)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(other, own).alias("low"), F.greatest(other, own).alias("high")))
    dealt = members.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", F.explode(others).alias("pair"))
    texts = docs.join(dealt, "doc_id").select(F.xxhash64("component", "pair.low", "pair.high").alias("part"), "doc_id", "text")
    confirmed = (texts.mapInArrow(_sets, "part long, doc_id long, shingles array<long>").repartition("part").sortWithinPartitions("part", "doc_id")
                 .mapInArrow(_confirm(percent), "a long, b long"))
    components = connected_components(confirmed)

    own = profiles.drop("bands").join(firsts, ["set_a", "set_b"], "left").join(components, F.col("first") == F.col("node"), "left")
    found = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first"))
    return (own.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce(found, "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
