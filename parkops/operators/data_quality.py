"""Data-quality reports over the operational tables.

Each report points at a known way the application's data goes wrong:
repeated alerts, impossible or overlapping repairs, ticket flags that went
stale, and e-mail addresses that collide once case is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parkops.operators.common import as_date, count_if

BURST_GAP_MINUTES = 30


def alert_bursts(maintenancealert: DataFrame, gap_minutes: int = BURST_GAP_MINUTES) -> DataFrame:
    """Bursts of alerts with the same attraction and message, each within ``gap_minutes`` of the last.

    An alert fires on every qualifying status update, so one fault often
    raises a run of identical alerts.  A new burst starts when the gap to
    the previous alert of the same attraction and message exceeds the limit.
    One row per burst: first and last alert, count and time span.  Alerts
    without a time are left out.
    """
    key = ["AttractionID", F.coalesce(F.col("AlertMessage"), F.lit("")).alias("_msg")]
    a = maintenancealert.filter(F.col("CreatedAt").isNotNull()).select(
        "AlertID", "CreatedAt", "Handled", *key)
    order = Window.partitionBy("AttractionID", "_msg").orderBy("CreatedAt", "AlertID")
    gap = F.timestamp_diff("MICROSECOND", F.lag("CreatedAt").over(order), F.col("CreatedAt"))
    starts = F.when(gap.isNull() | (gap > F.lit(gap_minutes * 60 * 1_000_000)), 1).otherwise(0)
    a = a.withColumn("_start", starts).withColumn(
        "_burst", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (a.groupBy("AttractionID", "_msg", "_burst")
            .agg(F.min_by("AlertID", F.struct("CreatedAt", "AlertID")).alias("FirstAlertID"),
                 F.max_by("AlertID", F.struct("CreatedAt", "AlertID")).alias("LastAlertID"),
                 F.count(F.lit(1)).alias("Alerts"), F.min("CreatedAt").alias("FirstAt"),
                 F.max("CreatedAt").alias("LastAt"),
                 count_if(F.lower(F.rtrim("Handled")) == "no").alias("OpenAlerts"))
            .select("AttractionID", F.col("_msg").alias("AlertMessage"), "FirstAlertID", "LastAlertID", "Alerts",
                    "OpenAlerts", "FirstAt", "LastAt"))


ALERT_BURSTS_SQL = """
WITH a AS (SELECT AlertID, CreatedAt, Handled, AttractionID, COALESCE(AlertMessage, '') AS msg
           FROM maintenancealert WHERE CreatedAt IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(CreatedAt) OVER w IS NULL OR CreatedAt - lag(CreatedAt) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s
      FROM a WINDOW w AS (PARTITION BY AttractionID, msg ORDER BY CreatedAt, AlertID)),
b AS (SELECT *, SUM(s) OVER (PARTITION BY AttractionID, msg ORDER BY CreatedAt, AlertID
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM g)
SELECT AttractionID, msg AS AlertMessage, arg_min(AlertID, (CreatedAt, AlertID)) AS FirstAlertID,
       arg_max(AlertID, (CreatedAt, AlertID)) AS LastAlertID, CAST(COUNT(*) AS BIGINT) AS Alerts,
       CAST(COUNT(*) FILTER (WHERE lower(rtrim(Handled)) = 'no') AS BIGINT) AS OpenAlerts,
       MIN(CreatedAt) AS FirstAt, MAX(CreatedAt) AS LastAt
FROM b GROUP BY AttractionID, msg, burst
"""


def repair_anomalies(maintenance: DataFrame) -> DataFrame:
    """Repairs that end before they start, or start before an earlier repair of the same attraction ended.

    Overlap is found with a sweep, not pairs: in start order, a repair
    overlaps when it starts on or before the latest end seen so far for its
    attraction (open repairs count as never ending).
    """
    m = maintenance.filter(F.col("DateStart").isNotNull() & F.col("AttractionID").isNotNull())
    order = Window.partitionBy("AttractionID").orderBy("DateStart", "MaintenanceID").rowsBetween(
        Window.unboundedPreceding, -1)
    far = F.lit("9999-12-31").cast("date")
    latest_end = F.max(F.coalesce(F.col("DateEnd"), far)).over(order)
    flagged = m.select("MaintenanceID", "AttractionID", "DateStart", "DateEnd",
                       (F.col("DateEnd") < F.col("DateStart")).alias("EndsBeforeStart"),
                       F.coalesce(F.col("DateStart") <= latest_end, F.lit(False)).alias("OverlapsEarlier"))
    return flagged.filter(F.coalesce(F.col("EndsBeforeStart"), F.lit(False)) | F.col("OverlapsEarlier"))


REPAIR_ANOMALIES_SQL = """
WITH m AS (SELECT MaintenanceID, AttractionID, DateStart, DateEnd,
                  MAX(COALESCE(DateEnd, DATE '9999-12-31')) OVER (PARTITION BY AttractionID ORDER BY DateStart, MaintenanceID
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
           FROM maintenance WHERE DateStart IS NOT NULL AND AttractionID IS NOT NULL)
SELECT MaintenanceID, AttractionID, DateStart, DateEnd, DateEnd < DateStart AS EndsBeforeStart,
       COALESCE(DateStart <= latest, false) AS OverlapsEarlier
FROM m WHERE COALESCE(DateEnd < DateStart, false) OR COALESCE(DateStart <= latest, false)
"""


def stale_ticket_flags(ticket: DataFrame, as_of) -> DataFrame:
    """Per ticket type: tickets still flagged active although expired before ``as_of``."""
    expired = F.col("ExpiryDate") < as_date(as_of)
    return (ticket.groupBy("TicketType")
            .agg(F.count(F.lit(1)).alias("Tickets"), count_if(F.col("IsActive")).alias("FlaggedActive"),
                 count_if(F.col("IsActive") & expired).alias("StaleActive"),
                 count_if(~F.col("IsActive") & ~expired).alias("InactiveUnexpired")))


STALE_TICKET_FLAGS_SQL = """
SELECT TicketType, CAST(COUNT(*) AS BIGINT) AS Tickets, CAST(COUNT(*) FILTER (WHERE IsActive) AS BIGINT) AS FlaggedActive,
       CAST(COUNT(*) FILTER (WHERE IsActive AND ExpiryDate < DATE '2026-06-30') AS BIGINT) AS StaleActive,
       CAST(COUNT(*) FILTER (WHERE NOT IsActive AND NOT (ExpiryDate < DATE '2026-06-30')) AS BIGINT) AS InactiveUnexpired
FROM ticket GROUP BY TicketType
"""


def email_conflicts(visitor: DataFrame) -> DataFrame:
    """Visitor e-mails that collide once case and surrounding spaces are ignored."""
    key = F.lower(F.trim("Email"))
    return (visitor.filter(F.col("Email").isNotNull()).groupBy(key.alias("EmailKey"))
            .agg(F.count(F.lit(1)).alias("Accounts"), F.array_sort(F.collect_list("VisitorID")).alias("VisitorIDs"))
            .filter(F.col("Accounts") > 1))


EMAIL_CONFLICTS_SQL = """
SELECT lower(trim(Email)) AS EmailKey, CAST(COUNT(*) AS BIGINT) AS Accounts, list_sort(list(VisitorID)) AS VisitorIDs
FROM visitor WHERE Email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
"""
