"""Stream of open maintenance alerts, each emitted once.

The alert table is read as a stream; unhandled alerts are de-duplicated on
``AlertID`` in the streaming state store, and the file sink's commit log
makes output exactly-once, so a restart from the checkpoint never emits an
alert again.  Equal messages under different IDs stay separate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkops.functions.text import ci
from parkops.streaming.sources import read_stream

OUTPUT_COLUMNS = ["AlertID", "AttractionID", "AlertMessage", "CreatedAt"]


def new_alerts(alerts: DataFrame) -> DataFrame:
    """Open alerts from a streaming (or batch) alert frame, one row per AlertID."""
    return alerts.filter(ci("Handled") == "no").dropDuplicates(["AlertID"]).select(OUTPUT_COLUMNS)


def run_new_alert_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream into a Parquet sink; with ``available_now`` it stops when caught up."""
    stream = new_alerts(read_stream(spark, "maintenancealert", source, files_per_batch))
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start(sink)
