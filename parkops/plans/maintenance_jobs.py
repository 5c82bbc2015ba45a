"""Maintenance report jobs, evaluated as of the standard reporting day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkops.operators import maintenance as m
from parkops.sources.tables import Tables

AS_OF = "2026-06-30"
HISTORY_WINDOW = ("2025-03-01", "2025-09-30")


def run_task_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.task_board(t.maintenanceassignment, t.area, AS_OF)


def run_overdue_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.task_board(t.maintenanceassignment, t.area, AS_OF, overdue=True, keyword="brake")


def run_attractions_needing_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.attractions_needing_maintenance(Tables(spark, tables_dir).attraction)


def run_active_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.active_alerts(t.maintenancealert, t.attraction)


def run_attraction_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.attraction_directory(t.attraction, t.area)


def run_search_attractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.search_attractions(t.attraction, t.area, "loop")


def run_maintenance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.maintenance_history(t.maintenance, t.attraction, t.area, *HISTORY_WINDOW)


def run_ride_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.ride_operations(t.attraction, t.area, t.maintenancealert, t.maintenance, AS_OF)


def run_ride_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.ride_status_summary(run_ride_operations(spark, tables_dir))


def run_unalerted_shutdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.unalerted_shutdowns(t.attraction, t.area, t.maintenancealert)


def run_task_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.task_status_summary(Tables(spark, tables_dir).maintenanceassignment, AS_OF)


def run_tasks_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.tasks_by_area(t.maintenanceassignment, t.area, AS_OF)


def run_area_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.area_workload(t.maintenanceassignment, t.area, AS_OF)


def run_most_affected_attraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.most_affected_attraction(t.area, t.attraction, t.maintenance)


def run_area_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.area_frequency(t.area, t.attraction, t.maintenance, t.maintenanceassignment)


def run_area_maintenance_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.area_maintenance_share(run_area_frequency(spark, tables_dir))


def run_average_repair_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.average_repair_days(t.maintenance, t.attraction)


def run_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.downtime(t.maintenance, t.attraction)


def run_maintenance_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.maintenance_per_day(Tables(spark, tables_dir).maintenance)


def run_maintenance_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.maintenance_history_summary(Tables(spark, tables_dir).maintenance)


def run_maintenance_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.maintenance_calendar(t.maintenanceassignment, t.maintenance, t.attraction, t.area)


def run_maintenance_alerts_from_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.maintenance_alerts(Tables(spark, tables_dir).attraction)


def run_dedupe_attraction_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.dedupe_attraction_names(Tables(spark, tables_dir).attraction)


def run_attractions_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.attractions_by_zone(t.attraction, t.area, pinned="Entrance")


def run_assignment_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.assignment_board(t.maintenanceassignment, t.area, t.employee, order="due")


def run_problem_attractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return m.problem_attractions(t.attraction, t.maintenance, t.incidentreport)


def run_notification_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parkops.operators import notifications
    t = Tables(spark, tables_dir)
    return notifications.notification_feed(t.maintenancealert, t.maintenanceassignment, t.retailitem,
                                           t.incidentreport, AS_OF)


def run_stock_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Park-wide low-stock listing (newest 100) over the notices the stock replay raises."""
    from parkops.operators import notifications, stock, workforce
    t = Tables(spark, tables_dir)
    notices = stock.low_stock_notifications(t.stock_movement, t.retailitem, t.retailplace)
    return notifications.stock_notifications(notices, t.retailitem, t.retailplace, workforce.area_managers(t.employee), limit=100)
