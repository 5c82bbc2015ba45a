"""Export jobs: write a report to files under the shared folder and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from parkops.operators import visitors
from parkops.session import fresh_subdir
from parkops.sources import export
from parkops.sources.tables import Tables

REVIEW_REPORT_COLUMNS = ["ReviewID", "VisitorID", "VisitorName", "AreaID", "AreaName", "Rating", "Comment",
                         "DateSubmitted"]

ALERT_SCHEMA = StructType([
    StructField("AlertID", LongType()), StructField("AttractionID", LongType()),
    StructField("AlertMessage", StringType()), StructField("CreatedAt", StringType()),
    StructField("Handled", StringType()),
])


def export_review_report_csv(spark: SparkSession, tables_dir: str, out_dir: str,
                             limit: int = 10000) -> DataFrame:
    """Write the review report (up to ``limit`` rows) as CSV and return it read back as text."""
    t = Tables(spark, tables_dir)
    report = visitors.review_report(t.review, t.area, t.visitor, limit=limit)
    export.export_csv(report, out_dir)
    return export.read_csv_text(spark, out_dir, REVIEW_REPORT_COLUMNS)


def run_export_reviews_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_review_report_csv(spark, tables_dir, fresh_subdir(spark, "review-report-csv"))


def export_alerts_json(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write every maintenance alert as a JSON line and return the lines read back."""
    alerts = Tables(spark, tables_dir).maintenancealert
    export.export_json(alerts, out_dir)
    return export.read_json_lines(spark, out_dir, ALERT_SCHEMA)


def run_export_alerts_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_alerts_json(spark, tables_dir, fresh_subdir(spark, "alerts-json"))


EXPORT_REVIEWS_CSV_SQL = """
WITH c AS (SELECT r.*, a.AreaName FROM review r JOIN area a ON a.AreaID = r.AreaID WHERE r.IsActive
           ORDER BY r.ReviewID DESC LIMIT 10000)
SELECT CAST(c.ReviewID AS VARCHAR) AS ReviewID, CAST(c.VisitorID AS VARCHAR) AS VisitorID,
       COALESCE(v.Name, '') AS VisitorName, CAST(c.AreaID AS VARCHAR) AS AreaID, COALESCE(c.AreaName, '') AS AreaName,
       CAST(c.Feedback AS VARCHAR) AS Rating, COALESCE(c.Comment, '') AS Comment,
       strftime(c.DateSubmitted, '%Y-%m-%d') AS DateSubmitted
FROM c LEFT JOIN visitor v ON v.VisitorID = c.VisitorID
"""

EXPORT_ALERTS_JSON_SQL = """
SELECT AlertID, AttractionID, AlertMessage, strftime(CreatedAt, '%Y-%m-%d %H:%M:%S') AS CreatedAt, Handled
FROM maintenancealert
"""
