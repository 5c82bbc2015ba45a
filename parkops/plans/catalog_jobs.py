"""Attraction catalogue and event schedule jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkops.operators import catalog
from parkops.sources.tables import Tables

AS_OF = "2026-06-30"


def run_attraction_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.attraction_catalog(t.attraction, t.area)


def run_enrich_attractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.enrich_attractions(catalog.attraction_catalog(t.attraction, t.area))


def run_event_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.event_schedule(Tables(spark, tables_dir).attraction, AS_OF)
