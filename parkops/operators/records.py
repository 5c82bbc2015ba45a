"""Records of staff and visitors in one listing each, and the choices of the portals' pick lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _listing(df: DataFrame, person: str, kind: str, date) -> DataFrame:
    return df.select(person, F.lit(kind).alias("Kind"), F.col(df.columns[0]).alias("RecordID"), F.to_date(date).alias("RecordDate"))


def employee_records(employee: DataFrame, tasks: DataFrame, repairs: DataFrame, incidents: DataFrame) -> DataFrame:
    """Tasks, repairs and incident reports of each employee; who has left keeps the records, without a name."""
    records = (_listing(tasks, "EmployeeID", "task", "CreatedAt").unionByName(_listing(repairs, "EmployeeID", "repair", "DateStart"))
               .unionByName(_listing(incidents, "EmployeeID", "incident", "ReportDate")).where("EmployeeID IS NOT NULL"))
    return (records.join(employee.select("EmployeeID", F.col("Name").alias("EmployeeName")), "EmployeeID", "left")
            .select("EmployeeID", "EmployeeName", "Kind", "RecordID", "RecordDate"))


def visitor_records(visitor: DataFrame, ticket: DataFrame, ticket_change: DataFrame, review: DataFrame, sales: DataFrame) -> DataFrame:
    """All that is stored about each visitor, to answer a request for personal data."""
    others = (_listing(ticket, "VisitorID", "ticket", "IssueDate").unionByName(_listing(ticket_change, "VisitorID", "ticket_change", "ChangedAt"))
              .unionByName(_listing(review, "VisitorID", "review", "DateSubmitted")).unionByName(_listing(sales, "VisitorID", "transactionlog", "Date")))
    account = visitor.select("VisitorID", F.lit("visitor").alias("Kind"), F.col("VisitorID").alias("RecordID"), F.to_date("CreatedAt").alias("RecordDate"))
    # hashing the visitors spares sorting all their records
    return account.unionByName(others.join(visitor.select("VisitorID").hint("shuffle_hash"), "VisitorID", "left_semi"))


def dimension_list(area: DataFrame, retailplace: DataFrame, employee: DataFrame) -> DataFrame:
    """Every area, store and employee as an entry of a pick list."""
    entry = lambda df, kind, key, name: df.select(F.lit(kind).alias("Kind"), F.col(key).alias("EntryID"), F.col(name).alias("EntryName"), "AreaID")
    return (entry(area, "area", "AreaID", "AreaName").unionByName(entry(retailplace, "store", "RetailID", "RetailName"))
            .unionByName(entry(employee, "employee", "EmployeeID", "Name")))


def staffed_repairs(maintenance: DataFrame, attraction: DataFrame, employee: DataFrame, area: DataFrame) -> DataFrame:
    """Repairs with the names of attraction, employee and area; the employee's area stands in where the attraction has none."""
    rides = attraction.select("AttractionID", "AttractionName", F.col("AreaID").alias("_ride_area"))
    staff = employee.select("EmployeeID", F.col("Name").alias("EmployeeName"), F.col("AreaID").alias("_staff_area"))
    areas = area.select("AreaID", "AreaName", F.col("AreaID").alias("_area"))
    return (maintenance.join(rides, "AttractionID", "left").join(staff, "EmployeeID", "left")
            .join(areas.drop("AreaID"), F.coalesce("_ride_area", "_staff_area") == F.col("_area"), "left")
            .select("MaintenanceID", "AttractionID", "AttractionName", "EmployeeID", "EmployeeName", F.col("_area").alias("AreaID"), "AreaName",
                    "DateStart", "DateEnd", "Severity", "Status"))


EMPLOYEE_RECORDS_SQL = """
WITH r AS (SELECT EmployeeID, 'task' AS Kind, MaintenanceAssignmentID AS RecordID, CAST(CreatedAt AS DATE) AS RecordDate FROM maintenanceassignment
  UNION ALL SELECT EmployeeID, 'repair', MaintenanceID, DateStart FROM maintenance
  UNION ALL SELECT EmployeeID, 'incident', ReportID, CAST(ReportDate AS DATE) FROM incidentreport)
SELECT r.EmployeeID, e.Name AS EmployeeName, Kind, RecordID, RecordDate FROM r LEFT JOIN employee e USING (EmployeeID) WHERE r.EmployeeID IS NOT NULL
"""

VISITOR_RECORDS_SQL = """
WITH r AS (SELECT VisitorID, 'visitor' AS Kind, VisitorID AS RecordID, CAST(CreatedAt AS DATE) AS RecordDate FROM visitor
  UNION ALL SELECT VisitorID, 'ticket', TicketNumber, IssueDate FROM ticket
  UNION ALL SELECT VisitorID, 'ticket_change', seq, CAST(ChangedAt AS DATE) FROM ticket_change
  UNION ALL SELECT VisitorID, 'review', ReviewID, DateSubmitted FROM review
  UNION ALL SELECT VisitorID, 'transactionlog', TransactionID, Date FROM transactionlog)
SELECT * FROM r WHERE VisitorID IN (SELECT VisitorID FROM visitor)
"""

DIMENSION_LIST_SQL = """
SELECT 'area' AS Kind, AreaID AS EntryID, AreaName AS EntryName, AreaID FROM area
UNION ALL SELECT 'store', RetailID, RetailName, AreaID FROM retailplace UNION ALL SELECT 'employee', EmployeeID, Name, AreaID FROM employee
"""

STAFFED_REPAIRS_SQL = """
SELECT m.MaintenanceID, m.AttractionID, a.AttractionName, m.EmployeeID, e.Name AS EmployeeName, r.AreaID, r.AreaName, m.DateStart, m.DateEnd, m.Severity, m.Status
FROM maintenance m LEFT JOIN attraction a ON a.AttractionID = m.AttractionID LEFT JOIN employee e ON e.EmployeeID = m.EmployeeID
LEFT JOIN area r ON r.AreaID = COALESCE(a.AreaID, e.AreaID)
"""
