"""Data-quality report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkops.operators import data_quality as q
from parkops.sources.tables import Tables

AS_OF = "2026-06-30"


def run_alert_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.alert_bursts(Tables(spark, tables_dir).maintenancealert)


def run_repair_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.repair_anomalies(Tables(spark, tables_dir).maintenance)


def run_stale_ticket_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.stale_ticket_flags(Tables(spark, tables_dir).ticket, AS_OF)


def run_email_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.email_conflicts(Tables(spark, tables_dir).visitor)
