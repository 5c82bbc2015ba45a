import pytest

from parkops.operators import kpis
from parkops.plans import kpi_jobs as j
from tests.conftest import duck_for
from tests.oracle import assert_same

NAMES = ["operations_summary", "lifetime_snapshot", "range_snapshot", "daily_series"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_independent_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    assert_same(getattr(j, f"run_{name}")(spark, tables_dir), duck_for(tables_dir),
                getattr(kpis, f"{name.upper()}_SQL"))


def test_series_sums_to_snapshot(spark, data_root):
    tables_dir = f"{data_root}/odd"
    snap = j.run_range_snapshot(spark, tables_dir).first()
    series = j.run_daily_series(spark, tables_dir).collect()
    assert len(series) == 184
    assert sum(r.TicketsIssued for r in series) == snap.TicketsIssued
    assert sum(r.SaleLogRevenue for r in series) == snap.SaleLogRevenue
    assert sum(r.ActiveReviews for r in series) == snap.ActiveReviews


@pytest.mark.parametrize("start,end", [(None, "2025-01-01"), ("2025-02-01", "2025-01-01"),
                                       ("2025-01-01", "2026-01-02"), ("2025-13-01", "2025-12-31")])
def test_bad_ranges_are_refused(start, end):
    with pytest.raises(kpis.ReportRangeError):
        kpis.check_range(start, end)


def test_leap_year_allows_366_days():
    assert kpis.check_range("2028-01-01", "2028-12-31")


def test_report_snapshot_sections(spark, data_root):
    long = j.run_report_snapshot(spark, f"{data_root}/odd")
    sections = {r.Section for r in long.select("Section").distinct().collect()}
    assert sections == {"kpi", "daily", "tickets_by_type", "sales_by_type"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_snapshot_matches_independent_sql(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    assert_same(j.run_report_snapshot(spark, tables_dir), duck_for(tables_dir), kpis.REPORT_SNAPSHOT_SQL)
