"""Workforce: staff directory, workload, reviews, shifts and time sheets.

Punches (clock-in and clock-out events) pair into work sessions with two
per-employee windows: a punch counts only when it differs from the one
before it (a second clock-in and a stray clock-out are ignored), and each
counted clock-in pairs with the next counted punch.  One employee's punches
are a few per day, so the per-employee window partitions stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parkops.functions.text import ci
from parkops.operators.common import as_date, clamp_limit, count_if, head
from parkops.operators.working_time import subtract_periods


def employee_directory(employee: DataFrame, area: DataFrame, employee_id=None) -> DataFrame:
    """Staff with area name and admin-access flag; listings sort by area (missing last), then name."""
    e = employee if employee_id is None else employee.filter(F.col("EmployeeID") == employee_id)
    return (e.join(area.select("AreaID", "AreaName"), "AreaID", "left")
            .select("EmployeeID", "Name", "AreaID", "AreaName", "HireDate",
                    F.coalesce(F.col("HasAdminAccess"), F.lit(False)).alias("HasAdminAccess")))


def manager_directory(manager: DataFrame, hrmanager: DataFrame, area: DataFrame) -> DataFrame:
    """Every manager with the area they run HR for, if any (two left joins)."""
    return (manager.join(hrmanager.select("ManagerID", F.col("AreaID").alias("HRAreaID")), "ManagerID", "left")
            .join(area.select(F.col("AreaID").alias("HRAreaID"), F.col("AreaName").alias("HRAreaName")),
                  "HRAreaID", "left")
            .select("ManagerID", "ManagerName", "ManagerEmail", "HRAreaID", "HRAreaName"))


def managers_of(employee: DataFrame) -> DataFrame:
    """Everyone who is somebody's manager: ManagerID, ManagerName, AreaID; managers who have left are missing."""
    named = employee.select(F.col("ManagerID").alias("EmployeeID")).distinct()
    return employee.join(named, "EmployeeID", "left_semi").select(F.col("EmployeeID").alias("ManagerID"), F.col("Name").alias("ManagerName"), "AreaID")


def area_managers(employee: DataFrame) -> DataFrame:
    """One manager per AreaID: of several, the one with the lowest ID."""
    return managers_of(employee).where("AreaID IS NOT NULL").groupBy("AreaID").agg(F.min_by("ManagerName", "ManagerID").alias("ManagerName"))


def employee_workload(employee: DataFrame, tasks: DataFrame, as_of, area_id=None) -> DataFrame:
    """Task totals and status counts per employee, including staff with no tasks."""
    k = ci("Status")
    overdue = (F.col("DueDate") < as_date(as_of)) & ~F.coalesce(k == "completed", F.lit(False))
    counts = tasks.groupBy("EmployeeID").agg(
        F.count(F.lit(1)).alias("Total"), count_if(k == "pending").alias("Pending"),
        count_if(k == "in progress").alias("InProgress"), count_if(k == "completed").alias("Completed"),
        count_if(overdue).alias("Overdue"))
    e = employee if area_id is None else employee.filter(F.col("AreaID") == area_id)
    out = e.select("EmployeeID", "Name", "AreaID").join(counts, "EmployeeID", "left")
    return out.select("EmployeeID", "Name", "AreaID",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ["Total", "Pending", "InProgress", "Completed", "Overdue"]])


def performance_reviews(performance: DataFrame, employee: DataFrame) -> DataFrame:
    """Performance scores with the employee's name (inner join); listings show newest first."""
    return performance.join(employee.select("EmployeeID", "Name"), "EmployeeID")


def salary_stats(employee: DataFrame) -> DataFrame:
    """Mean, minimum and maximum salary over all staff."""
    return employee.agg(F.avg("Salary").alias("AvgSalary"), F.min("Salary").alias("MinSalary"),
                        F.max("Salary").alias("MaxSalary"))


def shift_roster(shift: DataFrame, employee: DataFrame, limit: int | None = 200) -> DataFrame:
    """The latest shifts (date, then start, descending) with the employee's name (left join)."""
    s = head(shift, [F.col("ShiftDate").desc(), F.col("StartTime").desc(), F.col("ShiftID").desc()],
             clamp_limit(limit, 200, 500))
    return s.join(employee.select("EmployeeID", F.col("Name").alias("EmployeeName")), "EmployeeID", "left")


def recent_incidents(incidents: DataFrame, employee: DataFrame, limit: int | None = 100) -> DataFrame:
    """The newest incident reports with the reporting employee's name (left join)."""
    i = head(incidents, [F.col("ReportDate").desc(), F.col("ReportID").desc()], clamp_limit(limit, 100, 500))
    return i.join(employee.select("EmployeeID", F.col("Name").alias("EmployeeName")), "EmployeeID", "left")


def hr_activity(activity: DataFrame, limit: int | None = 200) -> DataFrame:
    """The latest HR portal audit rows by time, then ID, descending."""
    return head(activity, [F.col("CreatedAt").desc(), F.col("ActivityID").desc()], limit)


def workforce_counts(employee: DataFrame, manager: DataFrame, area: DataFrame, hrmanager: DataFrame,
                     tasks: DataFrame, performance: DataFrame) -> DataFrame:
    """Row counts of staff, managers, areas, HR managers, tasks and performance reviews."""
    parts = [employee.agg(F.count(F.lit(1)).alias("Employees")),
             manager.agg(F.count(F.lit(1)).alias("Managers")),
             area.agg(F.count(F.lit(1)).alias("Areas")),
             hrmanager.agg(F.count(F.lit(1)).alias("HRManagers")),
             tasks.agg(F.count(F.lit(1)).alias("Tasks")),
             performance.agg(F.count(F.lit(1)).alias("PerformanceReviews"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out


def pair_clock_events(punches: DataFrame) -> DataFrame:
    """Work sessions (EmployeeID, ClockIn, ClockOut, HoursWorked) from clock punches.

    ``punches``: EmployeeID, PunchTime, Punch ('in' or 'out').  An open
    session has a null ClockOut and HoursWorked.  Hours are never negative
    and are rounded to 2 places.
    """
    kind = F.lower(F.trim("Punch"))
    order = Window.partitionBy("EmployeeID").orderBy("PunchTime", "_kind")
    p = punches.select("EmployeeID", "PunchTime", kind.alias("_kind")).filter(F.col("_kind").isin("in", "out"))
    prev = F.lag("_kind").over(order)
    counted = p.withColumn("_prev", prev).filter(
        F.when(F.col("_prev").isNull(), F.col("_kind") == "in").otherwise(F.col("_kind") != F.col("_prev")))
    nxt = Window.partitionBy("EmployeeID").orderBy("PunchTime", "_kind")
    sessions = (counted.withColumn("ClockOut", F.lead("PunchTime").over(nxt))
                .filter(F.col("_kind") == "in").withColumnRenamed("PunchTime", "ClockIn"))
    micros = F.timestamp_diff("MICROSECOND", F.col("ClockIn"), F.col("ClockOut"))
    hours = F.when(F.col("ClockOut").isNotNull(),
                   F.round(F.greatest(micros / F.lit(3_600_000_000), F.lit(0.0)), 2))
    return sessions.select("EmployeeID", "ClockIn", "ClockOut", hours.alias("HoursWorked"))


def timesheet(timelog: DataFrame, sessions: DataFrame, employee_id=None) -> DataFrame:
    """One time sheet: stored time-log rows, and closed and open sessions from punches where the log has nothing yet."""
    stored = timelog.select("EmployeeID", F.col("LogID").cast("string").alias("LogID"), "ClockIn", "ClockOut",
                            F.col("HoursWorked").cast("double").alias("HoursWorked"), F.lit("stored").alias("Source"))
    period = lambda df: df.select("EmployeeID", F.col("ClockIn").alias("Start"), F.col("ClockOut").alias("End"))
    hours = F.round(F.timestamp_diff("MICROSECOND", F.col("Start"), F.col("End")) / 3_600_000_000, 2)
    sessions = subtract_periods(period(sessions), period(timelog)).select(
        "EmployeeID", F.col("Start").alias("ClockIn"), F.col("End").alias("ClockOut"), hours.alias("HoursWorked"))
    live = sessions.select("EmployeeID", F.when(F.col("ClockOut").isNull(), F.lit("open")).otherwise(
        F.concat(F.lit("S-"), F.col("EmployeeID").cast("string"), F.lit("-"),
                 F.date_format("ClockIn", "yyyyMMddHHmmss"))).alias("LogID"),
        "ClockIn", "ClockOut", "HoursWorked", F.lit("punches").alias("Source"))
    out = stored.unionByName(live)
    return out if employee_id is None else out.filter(F.col("EmployeeID") == employee_id)
