import pytest

from parkops.operators import intake, records, shoppers, spans
from parkops.plans import office_jobs as j
from tests.conftest import duck_for
from tests.oracle import assert_same

SQL = {
    j.run_employee_records: records.EMPLOYEE_RECORDS_SQL, j.run_visitor_records: records.VISITOR_RECORDS_SQL,
    j.run_dimension_list: records.DIMENSION_LIST_SQL, j.run_staffed_repair_history: records.STAFFED_REPAIRS_SQL,
    j.run_attraction_availability: spans.ATTRACTION_AVAILABILITY_SQL, j.run_ticket_holders_by_day: spans.TICKET_HOLDERS_SQL,
    j.run_items_bought_together: shoppers.ITEMS_TOGETHER_SQL, j.run_visitor_value_scores: shoppers.VISITOR_VALUE_SQL,
    j.run_weather_sales: shoppers.WEATHER_SALES_SQL, j.run_check_park_constraints: intake.PARK_CONSTRAINTS_SQL,
    j.run_validate_requests: intake.REQUESTS_SQL, j.run_apply_ticket_changes: intake.TICKET_CHANGES_SQL,
    j.run_export_incidents_csv: j.EXPORT_INCIDENTS_SQL, j.run_export_tickets_csv: j.EXPORT_TICKETS_SQL,
    j.run_employee_directory: j.EMPLOYEE_DIRECTORY_SQL, j.run_salary_stats: j.SALARY_STATS_SQL, j.run_recent_incidents: j.RECENT_INCIDENTS_SQL,
    
}


@pytest.mark.parametrize("job", SQL, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_independent_sql(spark, data_root, folder, job):
    tables_dir = f"{data_root}/{folder}"
    assert_same(job(spark, tables_dir), duck_for(tables_dir), SQL[job])


def test_overlapping_and_adjacent_repairs_are_one_outage(spark):
    rides = spark.createDataFrame([(1, "Wheel"), (2, "Slide")], "AttractionID long, AttractionName string")
    repairs = spark.createDataFrame([(1, "2025-01-02", "2025-01-04"), (1, "2025-01-03", "2025-01-03"), (1, "2025-01-05", "2025-01-06"),
                                     (1, "2025-01-09", None), (1, "2025-01-08", "2025-01-07")], "AttractionID long, s string, e string").selectExpr(
        "AttractionID", "date(s) DateStart", "date(e) DateEnd")
    got = {r.AttractionID: (r.DownDays, r.LongestOutage, float(r.AvailabilityPct)) for r in
           spans.attraction_availability(rides, repairs, "2025-01-01", "2025-01-10").collect()}
    assert got == {1: (7, 5, 30.0), 2: (0, 0, 100.0)}
