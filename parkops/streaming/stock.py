"""Streaming twin of the stock replay.

Movements arrive as files; each micro-batch is de-duplicated on ``seq``
against everything seen before (state store), joined to the static item
table, and folded per item by ``applyInPandasWithState``, whose state is the
item's balance and the last ``seq`` applied.  Within a micro-batch rows apply
in ``seq`` order; a row whose ``seq`` is below the last one applied to its
item is rejected as ``late``.  Event time plays no part.

Each micro-batch's ledger rows, rejects and low-stock notices are written by
``foreachBatch`` to folders keyed by batch ID, so a batch replayed after a
restart overwrites its own output instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from parkops.functions.text import ci
from parkops.operators import stock
from parkops.streaming.sources import read_stream

LEDGER_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("ItemID", LongType()), StructField("Kind", StringType()),
    StructField("Quantity", IntegerType()), StructField("Accepted", BooleanType()),
    StructField("Reason", StringType()), StructField("BalanceAfter", LongType()),
    StructField("ts", TimestampNTZType()),
])
STATE_SCHEMA = StructType([StructField("balance", LongType()), StructField("last_seq", LongType())])


def _apply_item(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    known = bool(pdf["_known"].iloc[0])
    if state.exists:
        balance, last_seq = state.get
    else:
        opening = pdf["_opening"].iloc[0]
        balance = int(opening) if known and not pd.isna(opening) else None
        last_seq = None
    accepted, reasons, after = [], [], []
    for seq, kind, qty, reason in zip(pdf["seq"], pdf["KindKey"], pdf["Quantity"], pdf["Reason"]):
        if not known:
            accepted.append(False)
            reasons.append("unknown_item")
            after.append(None)
            continue
        if last_seq is not None and seq < last_seq:
            accepted.append(False)
            reasons.append("late")
            after.append(balance)
            continue
        last_seq = int(seq)
        if isinstance(reason, str):
            accepted.append(False)
            reasons.append(reason)
        elif kind == "restock":
            balance += int(qty)
            accepted.append(True)
            reasons.append(None)
        elif kind == "adjust":
            balance = int(qty)
            accepted.append(True)
            reasons.append(None)
        elif int(qty) > balance:
            accepted.append(False)
            reasons.append("insufficient_stock")
        else:
            balance -= int(qty)
            accepted.append(True)
            reasons.append(None)
        after.append(balance)
    if known:
        state.update((balance, last_seq))
    yield pd.DataFrame({"seq": pdf["seq"], "ItemID": pdf["ItemID"], "Kind": pdf["Kind"],
                        "Quantity": pdf["Quantity"], "Accepted": accepted, "Reason": reasons,
                        "BalanceAfter": pd.array(after, dtype="Int64"), "ts": pdf["ts"]})


def stock_ledger_stream(movements: DataFrame, retailitem: DataFrame) -> DataFrame:
    """Streaming ledger rows (with ``ts``) from a streaming movement frame."""
    items = retailitem.select("ItemID", F.col("Quantity").cast("bigint").alias("_opening"),
                              F.lit(True).alias("_known"))
    rows = (movements.dropDuplicates(["seq"]).join(items, "ItemID", "left")
            .withColumn("_known", F.coalesce("_known", F.lit(False)))
            .withColumn("KindKey", ci("Kind")))
    rows = rows.withColumn("Reason", stock._reason(F.col("_known")))
    return rows.groupBy("ItemID").applyInPandasWithState(
        _apply_item, LEDGER_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def run_stock_stream(spark: SparkSession, source: str, retailitem: DataFrame, retailplace: DataFrame,
                     out_dir: str, checkpoint: str, files_per_batch: int | None = 1,
                     available_now: bool = True):
    """Start the streaming replay; ledger, rejects and notices land under ``out_dir``."""
    ledger = stock_ledger_stream(read_stream(spark, "stock_movement", source, files_per_batch), retailitem)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(f"{out_dir}/ledger/batch={batch_id}")
        batch.filter(~F.col("Accepted")).write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={batch_id}")
        notices = stock.low_stock_notifications(None, retailitem, retailplace, ledger=batch)
        notices.write.mode("overwrite").parquet(f"{out_dir}/notices/batch={batch_id}")
        batch.unpersist()

    writer = ledger.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start()


def read_stream_output(spark: SparkSession, out_dir: str, part: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/{part}")
