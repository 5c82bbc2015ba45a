import io
from contextlib import redirect_stdout

import pytest

from parkops.plans import kpi_jobs, maintenance_jobs, retail_jobs, stock_jobs, visitor_jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_date_filter_and_projection_reach_the_scan(spark, small_dir):
    text = plan_text(retail_jobs.run_profit_report(spark, small_dir))
    assert "GreaterThanOrEqual(Date,2025-07-01)" in text and "LessThanOrEqual(Date,2025-12-31)" in text
    sale_schema = [line for line in text.splitlines() if "ReadSchema" in line and "TotalCost" in line][0]
    assert "Time" not in sale_schema and "TransactionID" not in sale_schema


REPORTS = [retail_jobs.run_profit_report, retail_jobs.run_daily_profit, retail_jobs.run_items_bought,
           maintenance_jobs.run_ride_operations, maintenance_jobs.run_area_frequency,
           visitor_jobs.run_visitor_spend, visitor_jobs.run_popular_areas, kpi_jobs.run_range_snapshot]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_stay_in_the_jvm(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_stock_replay_keeps_safe_rows_in_the_jvm_and_has_no_global_window(spark, small_dir):
    text = plan_text(stock_jobs.run_stock_ledger(spark, small_dir))
    safe_rows = [line for line in text.splitlines() if line.startswith("   :")]  # the first branch of the union
    assert safe_rows and not any(node in line for line in safe_rows for node in ("MapInPandas", "MapInArrow", "ArrowEvalPython"))
    windows = [line for line in text.splitlines() if line.startswith("Arguments:") and "windowspecdefinition" in line]
    assert windows and all("windowspecdefinition(ItemID" in w for w in windows)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in stock_jobs.run_stock_ledger(spark, small_dir).collect())
        report_one = sorted(tuple(r) for r in retail_jobs.run_profit_report(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in stock_jobs.run_stock_ledger(spark, small_dir).collect())
        report_many = sorted(tuple(r) for r in retail_jobs.run_profit_report(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and report_one == report_many
