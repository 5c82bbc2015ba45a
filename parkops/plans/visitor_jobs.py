"""Ticket, visitor and review jobs with the standard parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkops.operators import visitors as v
from parkops.sources.tables import Tables

AS_OF = "2026-06-30"
YEAR_2025 = ("2025-01-01", "2025-12-31")


def run_expired_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.expired_tickets(Tables(spark, tables_dir).ticket, AS_OF)


def run_visitor_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.visitor_tickets(Tables(spark, tables_dir).ticket)


def run_tickets_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.tickets_by_type(Tables(spark, tables_dir).ticket, *YEAR_2025)


def run_ticket_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.ticket_sales_summary(Tables(spark, tables_dir).ticket)


def run_visitor_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return v.visitor_spend(t.visitor, t.ticket)


def run_ticket_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return v.ticket_ledger(t.ticket, t.visitor, limit=250)


def run_visitors_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.visitors_by_gender(Tables(spark, tables_dir).visitor)


def run_visitors_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.visitors_by_age_group(Tables(spark, tables_dir).visitor)


def run_normalize_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.normalize_tickets(Tables(spark, tables_dir).ticket)


def run_migrate_ticket_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.migrate_ticket_types(Tables(spark, tables_dir).ticket)


def run_area_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return v.area_reviews(t.review, t.area)


def run_recent_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return v.recent_reviews(t.review, t.visitor, t.area, AS_OF, days=30)


def run_area_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return v.area_ratings(t.area, t.review)


def run_top_rated_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return v.top_rated_areas(t.area, t.review, min_avg=8)


def run_popular_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return v.popular_areas(t.area, t.review)


def run_review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return v.review_report(t.review, t.area, t.visitor, limit=200)


def run_review_previews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.review_previews(Tables(spark, tables_dir).review, max_len=120)


def run_search_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.search_visitors(Tables(spark, tables_dir).visitor, "ren", limit=200)
