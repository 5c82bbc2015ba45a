"""Retail report jobs with the standard reporting periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkops.operators import retail
from parkops.sources.tables import Tables

SECOND_HALF_2025 = ("2025-07-01", "2025-12-31")
YEAR_2025 = ("2025-01-01", "2025-12-31")
WHOLE_LOG = ("2025-01-01", "2026-12-31")


def run_profit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retail.profit_report(t.transactionlog, t.retailitem, t.retailplace, *SECOND_HALF_2025)


def run_daily_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retail.daily_profit(t.transactionlog, t.retailitem, t.retailplace)


def run_profit_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retail.profit_ranking(t.transactionlog, t.retailitem, t.retailplace, *YEAR_2025)


def run_items_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retail.items_bought(t.transactionlog, t.retailitem, t.retailplace, *SECOND_HALF_2025)


def run_inventory_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retail.inventory_status(t.retailitem, t.retailplace)


def run_inventory_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retail.inventory_losses(t.transactionlog, t.retailitem, t.retailplace, *WHOLE_LOG)


def run_transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retail.transaction_history(t.transactionlog, t.retailitem, t.retailplace)


def run_item_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retail.item_catalog(t.retailitem, t.retailplace, t.area, active_only=True)


def run_transactions_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retail.transactions_by_type(t.transactionlog, *YEAR_2025)


def run_merchandise_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retail.merchandise_search(t.retailitem, t.retailplace, t.area, q="mug", max_price=0)


def run_merchandise_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retail.merchandise_price_stats(t.retailitem, t.retailplace, t.area)


def run_check_retail_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retail.check_retail_constraints(t.retailitem, t.transactionlog, t.retailplace, t.visitor)


def run_duplicate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parkops.operators import sale_log_quality
    return sale_log_quality.duplicate_sales(Tables(spark, tables_dir).transactionlog)


def run_backdated_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parkops.operators import sale_log_quality
    return sale_log_quality.backdated_sales(Tables(spark, tables_dir).transactionlog)


def run_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parkops.operators import sale_log_quality
    t = Tables(spark, tables_dir)
    return sale_log_quality.price_drift(t.transactionlog, t.retailitem)


def run_inventory_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parkops.operators import sale_log_quality
    t = Tables(spark, tables_dir)
    return sale_log_quality.inventory_valuation(t.retailitem, t.retailplace)


def run_sales_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parkops.operators import sale_log_quality
    return sale_log_quality.sales_by_hour(Tables(spark, tables_dir).transactionlog)
