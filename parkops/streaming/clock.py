"""Streaming twin of punch pairing: sessions open and close as punches arrive.

Punches are grouped by employee in ``applyInPandasWithState``; the state is
the last counted punch kind and the open clock-in time.  A clock-in while
one is open and a clock-out with none open are ignored, exactly as in
:func:`parkops.operators.workforce.pair_clock_events`.  Each clock-in emits
an open session row and each clock-out the closed row, so the latest row per
(EmployeeID, ClockIn) is the session's current state.  Punches older than the
last one counted for the employee are dropped as late.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType, StringType
from pyspark.sql.window import Window

PUNCH_SCHEMA = "EmployeeID long, PunchTime timestamp_ntz, Punch string"
SESSION_SCHEMA = StructType([
    StructField("EmployeeID", LongType()), StructField("ClockIn", TimestampNTZType()),
    StructField("ClockOut", TimestampNTZType()), StructField("HoursWorked", DoubleType()),
])
STATE_SCHEMA = StructType([StructField("last_kind", StringType()), StructField("open_in", TimestampNTZType()),
                           StructField("last_time", TimestampNTZType())])


def _round_half_up(value: float) -> float:
    """Two decimals, half-up on the value's shortest decimal form, as Spark's ``round`` does."""
    return float(Decimal(repr(value)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _pair(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf["_kind"] = pdf["Punch"].astype(str).str.strip().str.lower()
    pdf = pdf[pdf["_kind"].isin(["in", "out"])].sort_values(["PunchTime", "_kind"], kind="stable")
    if state.exists:
        last_kind, open_in, last_time = state.get
    else:
        last_kind, open_in, last_time = "out", None, None
    out = []
    for t, kind in zip(pdf["PunchTime"], pdf["_kind"]):
        if last_time is not None and t < last_time:
            continue
        last_time = t
        if kind == last_kind:
            continue
        last_kind = kind
        if kind == "in":
            open_in = t
            out.append((key[0], t, None, None))
        else:
            hours = _round_half_up(max((t - open_in).total_seconds() / 3600.0, 0.0))
            out.append((key[0], open_in, t, hours))
            open_in = None
    state.update((last_kind, open_in, last_time))
    yield pd.DataFrame(out, columns=["EmployeeID", "ClockIn", "ClockOut", "HoursWorked"])


def session_stream(punches: DataFrame) -> DataFrame:
    return punches.groupBy("EmployeeID").applyInPandasWithState(
        _pair, SESSION_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def run_clock_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     files_per_batch: int | None = 1, available_now: bool = True):
    reader = spark.readStream.schema(PUNCH_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = session_stream(reader.parquet(source))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start()


def current_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest state of every session: closed if a clock-out arrived, else open."""
    rows = spark.read.parquet(out_dir)
    latest = Window.partitionBy("EmployeeID", "ClockIn").orderBy(
        F.col("ClockOut").isNotNull().desc(), F.col("batch").desc())
    return (rows.withColumn("_r", F.row_number().over(latest)).filter("_r = 1")
            .select("EmployeeID", "ClockIn", "ClockOut", "HoursWorked"))
