"""Park-wide KPIs for the admin dashboard and the date-range report.

Each KPI group is one conditional aggregate per table (a single scan with
partial aggregation), and the one-row results are cross-joined into one
row.  The staff roster and incident reports are optional inputs: without
them the staff and incident figures are null rather than guessed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkops.functions.text import ci, ci_in
from parkops.operators.common import SUM_MONEY, as_date, count_if

MAX_RANGE_DAYS = 366


class ReportRangeError(ValueError):
    """The requested report range is missing, reversed or too long."""


def check_range(start, end) -> tuple[dt.date, dt.date]:
    """Validate an inclusive report range: both ends, in order, at most 366 days."""
    def parse(v):
        if v is None:
            return None
        if isinstance(v, dt.date):
            return v
        try:
            return dt.date.fromisoformat(str(v).strip())
        except ValueError:
            return None
    s, e = parse(start), parse(end)
    if s is None or e is None:
        raise ReportRangeError("both start and end are required as YYYY-MM-DD (inclusive)")
    if s > e:
        raise ReportRangeError("start must be on or before end")
    if (e - s).days + 1 > MAX_RANGE_DAYS:
        raise ReportRangeError(f"range cannot exceed {MAX_RANGE_DAYS} days")
    return s, e


def _one_row(df: DataFrame, *aggs) -> DataFrame:
    return df.agg(*aggs)


def _cross(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.crossJoin(f)
    return out


def _null_count(spark: SparkSession, name: str) -> DataFrame:
    return spark.range(1).select(F.lit(None).cast("bigint").alias(name))


def _in_days(c, start, end) -> F.Column:
    d = F.to_date(c)
    return (d >= as_date(start)) & (d <= as_date(end))


def operations_summary(visitor: DataFrame, attraction: DataFrame, maintenancealert: DataFrame,
                       maintenanceassignment: DataFrame, retailitem: DataFrame, as_of,
                       employee: DataFrame | None = None,
                       incidentreport: DataFrame | None = None) -> DataFrame:
    """Nine dashboard counts: staff, active visitors, attractions, rides, open alerts,
    open tasks, active items, low-stock items and incidents in the last 30 days."""
    spark = visitor.sparkSession
    parts = [
        (employee.agg(F.count(F.lit(1)).alias("Employees")) if employee is not None
         else _null_count(spark, "Employees")),
        visitor.agg(count_if(F.col("IsActive")).alias("ActiveVisitors")),
        attraction.agg(F.count(F.lit(1)).alias("Attractions"), count_if(ci("AttractionType") == "ride").alias("Rides")),
        maintenancealert.agg(count_if(ci("Handled") == "no").alias("OpenAlerts")),
        maintenanceassignment.agg(count_if(ci_in("Status", ("Pending", "In Progress"))).alias("OpenTasks")),
        retailitem.agg(count_if(F.col("IsActive")).alias("ActiveItems"),
                       count_if(F.col("IsActive") & (F.col("Quantity") <= F.col("LowStockThreshold"))).alias("LowStockItems")),
        (incidentreport.agg(count_if(F.to_date("ReportDate") >= F.date_sub(as_date(as_of), 30)).alias("RecentIncidents"))
         if incidentreport is not None else _null_count(spark, "RecentIncidents")),
    ]
    return _cross(parts).select("Employees", "ActiveVisitors", "Attractions", "Rides", "OpenAlerts", "OpenTasks",
                                "ActiveItems", "LowStockItems", "RecentIncidents")


def lifetime_snapshot(visitor: DataFrame, ticket: DataFrame, transactionlog: DataFrame, review: DataFrame,
                      as_of, incidentreport: DataFrame | None = None) -> DataFrame:
    """Ten lifetime KPIs; the 30-day review mean stays null when there are no reviews."""
    spark = visitor.sparkSession
    recent = F.col("IsActive") & (F.col("DateSubmitted") >= F.date_sub(as_date(as_of), 30))
    parts = [
        visitor.agg(F.count(F.lit(1)).alias("VisitorsTotal"), count_if(F.col("IsActive")).alias("VisitorsActive")),
        ticket.agg(F.count(F.lit(1)).alias("TicketsTotal"), count_if(F.col("IsActive")).alias("TicketsActive")),
        transactionlog.agg(F.count(F.lit(1)).alias("SaleLogRows"),
                           F.coalesce(F.sum("TotalCost"), F.lit(0)).cast(SUM_MONEY).alias("SaleLogRevenue")),
        (incidentreport.agg(count_if(F.to_date("ReportDate") >= F.date_sub(as_date(as_of), 90)).alias("Incidents90d"))
         if incidentreport is not None else _null_count(spark, "Incidents90d")),
        review.agg(count_if(F.col("IsActive")).alias("ActiveReviews"),
                   count_if(recent).alias("ActiveReviews30d"),
                   F.avg(F.when(recent, F.col("Feedback"))).cast("double").alias("AvgRating30d")),
    ]
    return _cross(parts)


def range_snapshot(visitor: DataFrame, ticket: DataFrame, transactionlog: DataFrame, review: DataFrame,
                   start, end, incidentreport: DataFrame | None = None) -> DataFrame:
    """Nine KPIs over a checked inclusive date range (active visitors are not ranged)."""
    s, e = check_range(start, end)
    spark = visitor.sparkSession
    issued = _in_days("IssueDate", s, e)
    reviewed = F.col("IsActive") & _in_days("DateSubmitted", s, e)
    parts = [
        visitor.agg(count_if(_in_days("CreatedAt", s, e)).alias("VisitorSignups"),
                    count_if(F.col("IsActive")).alias("VisitorsActiveNow")),
        ticket.filter(issued).agg(F.count(F.lit(1)).alias("TicketsIssued"),
                                  count_if(F.col("IsActive")).alias("TicketsActiveIssued")),
        transactionlog.filter(_in_days("Date", s, e)).agg(
            F.count(F.lit(1)).alias("SaleLogRows"),
            F.coalesce(F.sum("TotalCost"), F.lit(0)).cast(SUM_MONEY).alias("SaleLogRevenue")),
        (incidentreport.agg(count_if(_in_days("ReportDate", s, e)).alias("Incidents"))
         if incidentreport is not None else _null_count(spark, "Incidents")),
        review.filter(reviewed).agg(F.count(F.lit(1)).alias("ActiveReviews"),
                                    F.avg("Feedback").cast("double").alias("AvgRating")),
    ]
    return _cross(parts)


def daily_series(ticket: DataFrame, transactionlog: DataFrame, review: DataFrame, start, end,
                 incidentreport: DataFrame | None = None) -> DataFrame:
    """A row for every day of a checked range: tickets, sale-log revenue, incidents, active reviews.

    Each fact is grouped by day inside the range (at most 366 groups) and
    left-joined to a calendar of the range, so days without activity are 0.
    """
    s, e = check_range(start, end)
    spark = ticket.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(as_date(s), as_date(e))).alias("Day"))
    tickets = (ticket.filter(_in_days("IssueDate", s, e)).groupBy(F.col("IssueDate").alias("Day"))
               .agg(F.count(F.lit(1)).alias("TicketsIssued")))
    revenue = (transactionlog.filter(_in_days("Date", s, e)).groupBy(F.col("Date").alias("Day"))
               .agg(F.sum("TotalCost").cast(SUM_MONEY).alias("SaleLogRevenue")))
    reviews = (review.filter(F.col("IsActive") & _in_days("DateSubmitted", s, e))
               .groupBy(F.col("DateSubmitted").alias("Day")).agg(F.count(F.lit(1)).alias("ActiveReviews")))
    out = days.join(tickets, "Day", "left").join(revenue, "Day", "left").join(reviews, "Day", "left")
    if incidentreport is not None:
        inc = (incidentreport.filter(_in_days("ReportDate", s, e)).groupBy(F.to_date("ReportDate").alias("Day"))
               .agg(F.count(F.lit(1)).alias("Incidents")))
        out = out.join(inc, "Day", "left")
    else:
        out = out.withColumn("Incidents", F.lit(None).cast("bigint"))
    zero = F.lit(0)
    return out.select("Day", F.coalesce("TicketsIssued", zero).cast("bigint").alias("TicketsIssued"),
                      F.coalesce("SaleLogRevenue", zero.cast(SUM_MONEY)).cast(SUM_MONEY).alias("SaleLogRevenue"),
                      (F.coalesce("Incidents", zero).cast("bigint") if incidentreport is not None
                       else F.col("Incidents")).alias("Incidents"),
                      F.coalesce("ActiveReviews", zero).cast("bigint").alias("ActiveReviews"))


def report_snapshot(visitor: DataFrame, ticket: DataFrame, transactionlog: DataFrame, review: DataFrame,
                    start, end, incidentreport: DataFrame | None = None) -> dict[str, DataFrame]:
    """The whole range report: validated range, KPI row, daily series and per-type breakdowns."""
    s, e = check_range(start, end)
    from parkops.operators.retail import transactions_by_type
    from parkops.operators.visitors import tickets_by_type
    return {
        "kpis": range_snapshot(visitor, ticket, transactionlog, review, s, e, incidentreport),
        "daily": daily_series(ticket, transactionlog, review, s, e, incidentreport),
        "tickets_by_type": tickets_by_type(ticket, s, e),
        "sales_by_type": transactions_by_type(transactionlog, s, e),
    }


def report_snapshot_long(parts: dict[str, DataFrame]) -> DataFrame:
    """The report's parts as one long table: Section, Day, Label, Count, Amount, Mean."""
    kpis = parts["kpis"]
    counts = [c for c, t in kpis.dtypes if t == "bigint"]
    kpi_rows = kpis.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("Label"), F.col(c).alias("Count"),
                 F.lit(None).cast(SUM_MONEY).alias("Amount"), F.lit(None).cast("double").alias("Mean"))
        for c in counts] + [
        F.struct(F.lit("SaleLogRevenue").alias("Label"), F.lit(None).cast("bigint").alias("Count"),
                 F.col("SaleLogRevenue").alias("Amount"), F.lit(None).cast("double").alias("Mean")),
        F.struct(F.lit("AvgRating").alias("Label"), F.lit(None).cast("bigint").alias("Count"),
                 F.lit(None).cast(SUM_MONEY).alias("Amount"), F.col("AvgRating").alias("Mean"))])).alias("k"))
    kpi_rows = kpi_rows.select(F.lit("kpi").alias("Section"), F.lit(None).cast("date").alias("Day"), "k.*")
    daily = parts["daily"]
    daily_rows = daily.select(F.lit("daily").alias("Section"), "Day", F.explode(F.array(
        F.struct(F.lit("TicketsIssued").alias("Label"), F.col("TicketsIssued").alias("Count"),
                 F.lit(None).cast(SUM_MONEY).alias("Amount")),
        F.struct(F.lit("SaleLogRevenue").alias("Label"), F.lit(None).cast("bigint").alias("Count"),
                 F.col("SaleLogRevenue").alias("Amount")),
        F.struct(F.lit("Incidents").alias("Label"), F.col("Incidents").alias("Count"),
                 F.lit(None).cast(SUM_MONEY).alias("Amount")),
        F.struct(F.lit("ActiveReviews").alias("Label"), F.col("ActiveReviews").alias("Count"),
                 F.lit(None).cast(SUM_MONEY).alias("Amount")))).alias("k")).select(
        "Section", "Day", "k.*", F.lit(None).cast("double").alias("Mean"))
    tickets = parts["tickets_by_type"].select(
        F.lit("tickets_by_type").alias("Section"), F.lit(None).cast("date").alias("Day"),
        F.col("TicketType").alias("Label"), F.col("Tickets").alias("Count"),
        F.lit(None).cast(SUM_MONEY).alias("Amount"), F.lit(None).cast("double").alias("Mean"))
    sales = parts["sales_by_type"].select(
        F.lit("sales_by_type").alias("Section"), F.lit(None).cast("date").alias("Day"),
        F.col("Type").alias("Label"), F.col("Transactions").alias("Count"), F.col("Revenue").alias("Amount"),
        F.lit(None).cast("double").alias("Mean"))
    return kpi_rows.unionByName(daily_rows).unionByName(tickets).unionByName(sales)


RANGE_SNAPSHOT_SQL = """
SELECT
  (SELECT CAST(COUNT(*) AS BIGINT) FROM visitor WHERE CAST(CreatedAt AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2025-12-31') AS VisitorSignups,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM visitor WHERE IsActive) AS VisitorsActiveNow,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM ticket WHERE IssueDate BETWEEN DATE '2025-07-01' AND DATE '2025-12-31') AS TicketsIssued,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM ticket WHERE IsActive AND IssueDate BETWEEN DATE '2025-07-01' AND DATE '2025-12-31') AS TicketsActiveIssued,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM transactionlog WHERE Date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31') AS SaleLogRows,
  (SELECT CAST(COALESCE(SUM(TotalCost), 0) AS DECIMAL(38,2)) FROM transactionlog WHERE Date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31') AS SaleLogRevenue,
  (SELECT COUNT(*) FROM incidentreport WHERE CAST(ReportDate AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2025-12-31') AS Incidents,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM review WHERE IsActive AND DateSubmitted BETWEEN DATE '2025-07-01' AND DATE '2025-12-31') AS ActiveReviews,
  (SELECT AVG(Feedback)::DOUBLE FROM review WHERE IsActive AND DateSubmitted BETWEEN DATE '2025-07-01' AND DATE '2025-12-31') AS AvgRating
"""

LIFETIME_SNAPSHOT_SQL = """
SELECT
  (SELECT CAST(COUNT(*) AS BIGINT) FROM visitor) AS VisitorsTotal,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM visitor WHERE IsActive) AS VisitorsActive,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM ticket) AS TicketsTotal,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM ticket WHERE IsActive) AS TicketsActive,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM transactionlog) AS SaleLogRows,
  (SELECT CAST(COALESCE(SUM(TotalCost), 0) AS DECIMAL(38,2)) FROM transactionlog) AS SaleLogRevenue,
  (SELECT COUNT(*) FROM incidentreport WHERE ReportDate >= DATE '2026-04-01') AS Incidents90d,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM review WHERE IsActive) AS ActiveReviews,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM review WHERE IsActive AND DateSubmitted >= DATE '2026-05-31') AS ActiveReviews30d,
  (SELECT AVG(Feedback)::DOUBLE FROM review WHERE IsActive AND DateSubmitted >= DATE '2026-05-31') AS AvgRating30d
"""

OPERATIONS_SUMMARY_SQL = """
SELECT (SELECT COUNT(*) FROM employee) AS Employees,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM visitor WHERE IsActive) AS ActiveVisitors,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM attraction) AS Attractions,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM attraction WHERE lower(rtrim(AttractionType)) = 'ride') AS Rides,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM maintenancealert WHERE lower(rtrim(Handled)) = 'no') AS OpenAlerts,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM maintenanceassignment WHERE lower(rtrim(Status)) IN ('pending', 'in progress')) AS OpenTasks,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM retailitem WHERE IsActive) AS ActiveItems,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM retailitem WHERE IsActive AND Quantity <= LowStockThreshold) AS LowStockItems,
  (SELECT COUNT(*) FROM incidentreport WHERE ReportDate >= DATE '2026-05-31') AS RecentIncidents
"""

DAILY_SERIES_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2025-07-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS Day),
t AS (SELECT IssueDate AS Day, COUNT(*) AS n FROM ticket WHERE IssueDate BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' GROUP BY 1),
r AS (SELECT Date AS Day, SUM(TotalCost) AS s FROM transactionlog WHERE Date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' GROUP BY 1),
v AS (SELECT DateSubmitted AS Day, COUNT(*) AS n FROM review WHERE IsActive AND DateSubmitted BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' GROUP BY 1)
SELECT d.Day, CAST(COALESCE(t.n, 0) AS BIGINT) AS TicketsIssued, CAST(COALESCE(r.s, 0) AS DECIMAL(38,2)) AS SaleLogRevenue,
       (SELECT COUNT(*) FROM incidentreport WHERE CAST(ReportDate AS DATE) = d.Day) AS Incidents, CAST(COALESCE(v.n, 0) AS BIGINT) AS ActiveReviews
FROM d LEFT JOIN t USING (Day) LEFT JOIN r USING (Day) LEFT JOIN v USING (Day)
"""

_LONG_COUNTS = ("VisitorSignups", "VisitorsActiveNow", "TicketsIssued", "TicketsActiveIssued", "SaleLogRows", "Incidents",
                "ActiveReviews")
_NO_DAY = "CAST(NULL AS DATE)"
_NO_COUNT = "CAST(NULL AS BIGINT)"
_NO_AMOUNT = "CAST(NULL AS DECIMAL(38,2))"
_NO_MEAN = "CAST(NULL AS DOUBLE)"

REPORT_SNAPSHOT_SQL = (
    "WITH k AS (" + RANGE_SNAPSHOT_SQL + "), ds AS (" + DAILY_SERIES_SQL + ")\n"
    + "\nUNION ALL ".join(
        [f"SELECT 'kpi' AS Section, {_NO_DAY} AS Day, '{c}' AS Label, {c} AS Count, {_NO_AMOUNT} AS Amount, "
         f"{_NO_MEAN} AS Mean FROM k" for c in _LONG_COUNTS]
        + [f"SELECT 'kpi', {_NO_DAY}, 'SaleLogRevenue', {_NO_COUNT}, SaleLogRevenue, {_NO_MEAN} FROM k",
           f"SELECT 'kpi', {_NO_DAY}, 'AvgRating', {_NO_COUNT}, {_NO_AMOUNT}, AvgRating FROM k",
           f"SELECT 'daily', Day, 'TicketsIssued', TicketsIssued, {_NO_AMOUNT}, {_NO_MEAN} FROM ds",
           f"SELECT 'daily', Day, 'SaleLogRevenue', {_NO_COUNT}, SaleLogRevenue, {_NO_MEAN} FROM ds",
           f"SELECT 'daily', Day, 'Incidents', Incidents, {_NO_AMOUNT}, {_NO_MEAN} FROM ds",
           f"SELECT 'daily', Day, 'ActiveReviews', ActiveReviews, {_NO_AMOUNT}, {_NO_MEAN} FROM ds",
           f"SELECT 'tickets_by_type', {_NO_DAY}, TicketType, CAST(COUNT(*) AS BIGINT), {_NO_AMOUNT}, {_NO_MEAN} FROM ticket "
           "WHERE IssueDate BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' GROUP BY TicketType",
           f"SELECT 'sales_by_type', {_NO_DAY}, Type, CAST(COUNT(*) AS BIGINT), "
           f"CAST(COALESCE(SUM(TotalCost), 0) AS DECIMAL(38,2)), {_NO_MEAN} FROM transactionlog "
           "WHERE Date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' GROUP BY Type"]))
