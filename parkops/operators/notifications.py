"""Notification listings over alerts, tasks, stock and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkops.functions.text import ci
from parkops.operators.common import as_date


def notification_feed(maintenancealert: DataFrame, maintenanceassignment: DataFrame, retailitem: DataFrame,
                      incidentreport: DataFrame, as_of, each: int = 25) -> DataFrame:
    """The newest notifications of every kind, newest first: RaisedAt, Kind, SourceID, Text.

    Open alerts and incidents count from when they were raised, open tasks
    from their creation, and items at or below their stock threshold from
    ``as_of``, the lowest stock first.  Each kind gives at most ``each`` rows,
    by a top-k over its own table.
    """
    def newest(rows: DataFrame, kind: str, at, key: str, text, *first) -> DataFrame:
        found = rows.select(at.cast("timestamp_ntz").alias("RaisedAt"), F.lit(kind).alias("Kind"), F.col(key).alias("SourceID"), text.alias("Text"), *first)
        return found.orderBy(F.col("RaisedAt").desc_nulls_last(), *[c for c in found.columns[4:]], F.desc("SourceID")).limit(each).select("RaisedAt", "Kind", "SourceID", "Text")

    low = retailitem.where(F.col("IsActive") & (F.col("Quantity") <= F.col("LowStockThreshold")))
    left = F.concat("ItemName", F.lit(": "), F.col("Quantity").cast("string"), F.lit(" left"))
    feed = (newest(maintenancealert.where(ci("Handled") == "no"), "alert", F.col("CreatedAt"), "AlertID", F.col("AlertMessage"))
            .unionByName(newest(maintenanceassignment.where(~F.coalesce(ci("Status") == "completed", F.lit(False))), "task", F.col("CreatedAt"),
                                "MaintenanceAssignmentID", F.col("TaskDescription")))
            .unionByName(newest(low, "stock", as_date(as_of), "ItemID", left, "Quantity"))
            .unionByName(newest(incidentreport, "incident", F.col("ReportDate"), "ReportID", F.coalesce("Description", "ReportType"))))
    return feed.orderBy(F.col("RaisedAt").desc_nulls_last(), "Kind", F.desc("SourceID"))


def stock_notifications(notices: DataFrame, retailitem: DataFrame, retailplace: DataFrame,
                        managers: DataFrame | None = None, area_id=None, limit: int | None = 100) -> DataFrame:
    """Low-stock notices with item, store and manager names, newest first.

    Scoped to one area the joins are inner; park-wide they are left joins,
    so a notice whose item or store has gone still shows.  ``managers`` maps
    ``AreaID`` to ``ManagerName`` when a roster is available.
    """
    how = "inner" if area_id is not None else "left"
    n = notices
    if area_id is not None:
        n = n.filter(F.col("AreaID") == area_id)
    out = (n.join(retailitem.select("ItemID", "ItemName", "RetailID"), "ItemID", how)
           .join(retailplace.select("RetailID", "RetailName"), "RetailID", how))
    if managers is not None:
        out = out.join(managers.select("AreaID", "ManagerName"), "AreaID", "left")
    else:
        out = out.withColumn("ManagerName", F.lit(None).cast("string"))
    out = out.select("seq", "ItemID", "ItemName", "RetailID", "RetailName", "AreaID", "ManagerName", "Kind",
                     "Message", "CreatedAt")
    if limit is not None:
        out = out.orderBy(F.col("CreatedAt").desc(), F.col("seq").desc()).limit(limit)
    return out


NOTIFICATION_FEED_SQL = """
WITH kinds AS (
  SELECT CreatedAt AS RaisedAt, 'alert' AS Kind, AlertID AS SourceID, AlertMessage AS Text, 0 AS First
  FROM maintenancealert WHERE lower(rtrim(Handled)) = 'no'
  UNION ALL SELECT CreatedAt, 'task', MaintenanceAssignmentID, TaskDescription, 0
  FROM maintenanceassignment WHERE lower(rtrim(Status)) IS DISTINCT FROM 'completed'
  UNION ALL SELECT TIMESTAMP '2026-06-30', 'stock', ItemID, ItemName || ': ' || CAST(Quantity AS VARCHAR) || ' left', Quantity
  FROM retailitem WHERE IsActive AND Quantity <= LowStockThreshold
  UNION ALL SELECT ReportDate, 'incident', ReportID, COALESCE(Description, ReportType), 0 FROM incidentreport)
SELECT RaisedAt, Kind, SourceID, Text FROM kinds
QUALIFY row_number() OVER (PARTITION BY Kind ORDER BY RaisedAt DESC NULLS LAST, First, SourceID DESC) <= 25
"""
