"""Visitor activity jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkops.operators import activity
from parkops.sources.tables import Tables


def run_visit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return activity.activity_history(t.ticket, t.review, t.transactionlog)


def run_validate_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return activity.validate_intake(t.visitor, t.ticket, t.review, t.retailitem)
