"""Write token sequences in training order to binary shards that are read from front to back.

A keyed permutation shuffles the whole corpus: it gives each sequence a place
in a fixed range of numbers, ranges of places become shards, and a sequence's
slot is its rank among all places.  No random state is kept, so the same key
and tables give the same order again, also after a lost executor, as long as
Spark splits the files in the same way.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parkops.llm.texts import slices
from parkops.llm.tokens import word_tokens

#: Sequences are numbered task by task; a task makes fewer than this many.
PER_TASK = 1_000_000
#: Numbers that the permutation covers: a million tasks.
NUMBERS = PER_TASK * 1_000_000


def _feistel(values: np.ndarray, key: int, bits: int, rounds: int = 4) -> np.ndarray:
    """A keyed permutation of the numbers below 4**bits, in two halves of so many bits."""
    half, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    left, right = values >> half, values & mask
    for i in range(rounds):
        mixed = (right + np.uint64((key + i * 0x9E3779B9) % (1 << 32))) * np.uint64(0x9E3779B97F4A7C15)
        left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32) & mask)
    return (left << half) | right


def places(numbers: np.ndarray, key: int, size: int = NUMBERS) -> np.ndarray:
    """Permute the numbers below ``size``: whatever leaves the range is permuted again until it is back."""
    bits = -(-(size - 1).bit_length() // 2)  # the permuted range is less than four times ``size``
    out = _feistel(numbers.astype(np.uint64), key, bits)
    while (outside := out >= size).any():
        out[outside] = _feistel(out[outside], key, bits)
    return out.astype(np.int64)


def _sequences(path: str, size: int, end_id: int, key: int, width: str):
    """Tokens of a task's documents in a row, cut every ``size``; the last sequence is filled up with the end id."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, made, end = word_tokens(path), 0, np.array([end_id], "<u4")
        ids, owners = np.empty(0, "<u4"), np.empty(0, np.int64)

        def rows(last: bool) -> pa.RecordBatch:
            nonlocal ids, owners, made
            n = -(-len(ids) // size) if last else len(ids) // size
            if made + n > PER_TASK:
                raise ValueError(f"a task makes over {PER_TASK} sequences; read the documents in more partitions")
            out = []
            for at in range(0, n * size, size):
                own, filled = ids[at:at + size], np.full(size, end_id, width)
                filled[:len(own)] = own
                docs = owners[at:at + size]
                out.append((len(own), docs[np.flatnonzero(np.diff(docs, prepend=docs[0] - 1))], filled.tobytes()))
            place = places(TaskContext.get().partitionId() * PER_TASK + made + np.arange(n), key)
            ids, owners, made = ids[n * size:], owners[n * size:], made + n
            lengths, docs, data = zip(*out) if out else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), pa.array(lengths, pa.int64()), pa.array(docs, pa.list_(pa.int64())),
                                               pa.array(data, pa.binary())], ["place", "n_tokens", "doc_ids", "data"])

        for batch in slices(batches):
            new = [np.concatenate([tokens.ids(text), end]) for text in batch.column(1).to_pylist()]
            ids = np.concatenate([ids, *new])
            if ids.max(initial=0) > np.iinfo(width).max:
                raise ValueError(f"token id {ids.max()} doesn't fit the width {width}")
            owners = np.concatenate([owners, np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(x) for x in new])])
            yield rows(False)
        yield rows(True)
    return cut


def _write(folder: str):
    """Write the rows of a partition, one after the other, to its shard; a repeated task replaces the file by the same one."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, at, context = None, 0, TaskContext.get()
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                shard = batch.column("shard")[0].as_py()
                final = f"{root}/shard-{shard:06d}.bin"
                draft = f"{final}.attempt-{context.taskAttemptId()}"
                out = store.open_output_stream(draft)
            data = batch.column("data").to_pylist()
            for x in data:
                out.write(x)
            yield pa.RecordBatch.from_arrays([batch.column("shard"), pa.array(np.arange(at, at + len(data))), batch.column("n_tokens"), batch.column("doc_ids"),
                                              pa.array([zlib.crc32(x) for x in data], pa.int64())], ["shard", "at", "n_tokens", "doc_ids", "crc32"])
            at += len(data)
        if out is not None:
            out.close()
            store.move(draft, final)
    return write


def write_shards(documents: DataFrame, tokenizer_path: str, folder: str, key: int, size: int = 2048, end_id: int = 1,
                 shards: int = 64, width: str = "<u2") -> DataFrame:
    """Write the tokens of ``documents`` (doc_id, text) to ``folder`` as sequences of ``size`` ids in an order set by ``key``.

    ``folder`` is a URI of a new folder that all executors share.  Slot s of
    shard k is the ``size`` ids from byte (s - first slot of k) x stride on,
    the stride being ``size`` x the bytes of ``width``.  Returns the index,
    a row per sequence: slot, shard, byte_offset, n_tokens (without filling),
    doc_ids in their order there, crc32 of the bytes.  The index is stored
    in the same folder under ``index``, after the shards.

    Every document ends with ``end_id``; null and empty texts are that id
    alone.  A null doc_id counts as -1.  Repeated rows are written as often as
    they occur; an empty table gives no shards and an empty index.  A token id
    that ``width`` can't hold stops the job.
    """
    spark = documents.sparkSession
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    docs = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    sequences = docs.mapInArrow(_sequences(tokenizer_path, size, end_id, key, width), "place long, n_tokens long, doc_ids array<long>, data binary")
    shard = F.floor(F.col("place") / (NUMBERS // shards + 1)).cast("int")
    dealt = sequences.withColumn("shard", shard).repartitionById(shards, F.col("shard")).sortWithinPartitions("place")
    schema = "shard int, at long, n_tokens long, doc_ids array<long>, crc32 long"
    dealt.mapInArrow(_write(folder), schema).write.parquet(f"{folder}/index")

    index = spark.read.schema(schema).parquet(f"{folder}/index")
    sizes = index.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))  # a row per shard
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stride = size * np.dtype(width).itemsize
    return (index.join(sizes.select("shard", before.alias("first")), "shard")
            .select((F.col("first") + F.col("at")).alias("slot"), "shard", (F.col("at") * stride).alias("byte_offset"), "n_tokens", "doc_ids", "crc32"))


def read_shard(folder: str, shard: int, first: int = 0, size: int = 2048, width: str = "<u2") -> Iterator[np.ndarray]:
    """The sequences of a shard from its ``first`` on, in training order; a stopped reader goes on where it was."""
    store, root = fs.FileSystem.from_uri(folder)
    stride = size * np.dtype(width).itemsize
    with store.open_input_file(f"{root}/shard-{shard:06d}.bin") as file:
        file.seek(first * stride)
        while data := file.read(stride):
            yield np.frombuffer(data, width)
