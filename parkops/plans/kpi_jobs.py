"""Dashboard and report KPI jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkops.operators import kpis
from parkops.sources.tables import Tables

AS_OF = "2026-06-30"
REPORT_RANGE = ("2025-07-01", "2025-12-31")


def run_operations_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.operations_summary(t.visitor, t.attraction, t.maintenancealert, t.maintenanceassignment,
                                   t.retailitem, AS_OF, t.employee, t.incidentreport)


def run_lifetime_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.lifetime_snapshot(t.visitor, t.ticket, t.transactionlog, t.review, AS_OF, t.incidentreport)


def run_range_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.range_snapshot(t.visitor, t.ticket, t.transactionlog, t.review, *REPORT_RANGE, t.incidentreport)


def run_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.daily_series(t.ticket, t.transactionlog, t.review, *REPORT_RANGE, t.incidentreport)


def run_report_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    parts = kpis.report_snapshot(t.visitor, t.ticket, t.transactionlog, t.review, *REPORT_RANGE, t.incidentreport)
    return kpis.report_snapshot_long(parts)
