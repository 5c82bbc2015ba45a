"""Jobs for the park's offices: records, intake rules, ticket edits, availability, loyalty and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkops.operators import intake, records, shoppers, spans, workforce
from parkops.session import fresh_subdir
from parkops.sources.export import export_csv, read_csv_text
from parkops.sources.tables import Tables

PERIOD = ("2025-01-01", "2026-12-31")


def run_employee_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return records.employee_records(t.employee, t.maintenanceassignment, t.maintenance, t.incidentreport)


def run_visitor_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return records.visitor_records(t.visitor, t.ticket, t.ticket_change, t.review, t.transactionlog)


def run_dimension_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return records.dimension_list(t.area, t.retailplace, t.employee)


def run_staffed_repair_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return records.staffed_repairs(t.maintenance, t.attraction, t.employee, t.area)


def run_attraction_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return spans.attraction_availability(t.attraction, t.maintenance, *PERIOD)


def run_ticket_holders_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spans.ticket_holders_by_day(Tables(spark, tables_dir).ticket, *PERIOD)


def run_items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shoppers.items_bought_together(Tables(spark, tables_dir).transactionlog)


def run_visitor_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shoppers.visitor_value_scores(Tables(spark, tables_dir).transactionlog)


def run_weather_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return shoppers.weather_sales(t.weather, t.transactionlog, t.ticket, *PERIOD)


def run_check_park_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return intake.park_constraint_breaches(t.visitor, t.ticket, t.review, t.area, t.stock_movement, t.retailitem)


def run_validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the records that break no rule to a folder per table, and return the others' broken rules."""
    t, out, found = Tables(spark, tables_dir), fresh_subdir(spark, "accepted-requests"), None
    for name, checked in intake.check_requests(t.maintenanceassignment, t.incidentreport, t.employee).items():
        checked.where(F.size("broken") == 0).drop("broken").write.parquet(f"{out}/{name}")
        rows = checked.select(F.lit(name).alias("TableName"), F.col(checked.columns[0]).alias("RecordID"), F.explode("broken").alias("Rule"))
        found = rows if found is None else found.unionByName(rows)
    return found


def run_apply_ticket_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected edits with their reasons, and return every ticket after the others."""
    t = Tables(spark, tables_dir)
    after, rejected = intake.apply_ticket_changes(t.ticket, t.ticket_change)
    rejected.write.parquet(fresh_subdir(spark, "rejected-ticket-edits"))
    return after


def run_employee_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return workforce.employee_directory(t.employee.withColumn("HasAdminAccess", ~F.col("AdminPortalAccessRevoked")), t.area)


def run_salary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workforce.salary_stats(Tables(spark, tables_dir).employee)


def run_recent_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return workforce.recent_incidents(t.incidentreport, t.employee, limit=100)


def _exported(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_subdir(df.sparkSession, purpose)
    export_csv(df, path)
    return read_csv_text(df.sparkSession, path, df.columns)


def run_export_incidents_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all incident reports with the reporter's name as CSV, and return the file's rows as text."""
    t = Tables(spark, tables_dir)
    named = t.incidentreport.join(t.employee.select("EmployeeID", F.col("Name").alias("EmployeeName")), "EmployeeID", "left")
    return _exported(named.select("ReportID", "EmployeeName", "ReportType", "AttractionID", "ItemID", "ReportDate", "Description"), "incidents-csv")


def run_export_tickets_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all tickets with their holder's name and e-mail as CSV, and return the file's rows as text."""
    t = Tables(spark, tables_dir)
    held = t.ticket.join(t.visitor.select("VisitorID", F.col("Name").alias("VisitorName"), F.col("Email").alias("VisitorEmail")), "VisitorID")
    return _exported(held.select("TicketNumber", "VisitorName", "VisitorEmail", "TicketType", "DiscountFor", "Price", "IssueDate", "ExpiryDate",
                                 F.col("IsActive").cast("int").alias("IsActive")), "tickets-csv")


EXPORT_INCIDENTS_SQL = """
SELECT CAST(ReportID AS VARCHAR) AS ReportID, COALESCE(Name, '') AS EmployeeName, COALESCE(ReportType, '') AS ReportType, COALESCE(CAST(AttractionID AS VARCHAR), '') AS AttractionID,
       COALESCE(CAST(ItemID AS VARCHAR), '') AS ItemID, COALESCE(strftime(ReportDate, '%Y-%m-%d %H:%M:%S'), '') AS ReportDate, COALESCE(Description, '') AS Description
FROM incidentreport LEFT JOIN employee USING (EmployeeID)
"""

EXPORT_TICKETS_SQL = """
SELECT CAST(TicketNumber AS VARCHAR) AS TicketNumber, COALESCE(Name, '') AS VisitorName, COALESCE(Email, '') AS VisitorEmail, COALESCE(TicketType, '') AS TicketType,
       COALESCE(DiscountFor, '') AS DiscountFor, COALESCE(CAST(Price AS VARCHAR), '') AS Price, COALESCE(CAST(IssueDate AS VARCHAR), '') AS IssueDate,
       COALESCE(CAST(ExpiryDate AS VARCHAR), '') AS ExpiryDate, COALESCE(CAST(CAST(t.IsActive AS INTEGER) AS VARCHAR), '') AS IsActive
FROM ticket t JOIN visitor USING (VisitorID)
"""

EMPLOYEE_DIRECTORY_SQL = """
SELECT e.EmployeeID, e.Name, e.AreaID, a.AreaName, e.HireDate, COALESCE(NOT e.AdminPortalAccessRevoked, false) AS HasAdminAccess
FROM employee e LEFT JOIN area a USING (AreaID)
"""

SALARY_STATS_SQL = "SELECT AVG(Salary) AS AvgSalary, MIN(Salary) AS MinSalary, MAX(Salary) AS MaxSalary FROM employee"

RECENT_INCIDENTS_SQL = """
SELECT i.EmployeeID, ReportID, ReportType, Description, AttractionID, ItemID, ReportDate, e.Name AS EmployeeName
FROM (FROM incidentreport ORDER BY ReportDate DESC NULLS LAST, ReportID DESC LIMIT 100) i LEFT JOIN employee e USING (EmployeeID)
"""
