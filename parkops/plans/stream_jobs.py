"""Streaming jobs run to completion over the tables present now (available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkops.session import fresh_subdir
from parkops.sources.tables import table_path
from parkops.streaming import alerts


def run_stream_new_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the alert table once through and return the emitted alerts."""
    root = fresh_subdir(spark, "new-alerts")
    query = alerts.run_new_alert_stream(spark, table_path(tables_dir, "maintenancealert"),
                                        f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out")


STREAM_NEW_ALERTS_SQL = """
SELECT DISTINCT ON (AlertID) AlertID, AttractionID, AlertMessage, CreatedAt FROM maintenancealert
WHERE lower(rtrim(Handled)) = 'no'
"""
