"""Clean-up, load and control jobs that publish several tables together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkops.functions.text import ci_in, name_key
from parkops.operators.buyers import daily_buyers
from parkops.operators.references import Reference, delete_with_references, merge_same_names
from parkops.operators.shop_goods import load_goods
from parkops.operators.versions import compare_versions
from parkops.operators.working_time import hours_by_month, pair_punches
from parkops.session import fresh_subdir
from parkops.sources import publish
from parkops.sources.tables import Tables

VISITOR_REFERENCES = [
    Reference("ticket", "VisitorID", "visitor"), Reference("review", "VisitorID", "visitor"),
    Reference("ticket_change", "VisitorID", "visitor"), Reference("ticket_change", "TicketNumber", "ticket"),
    Reference("transactionlog", "VisitorID", "visitor", "refuse"),
]
AREA_REFERENCES = [Reference(table, "AreaID", "area") for table in ("retailplace", "attraction", "maintenanceassignment", "review", "employee")]


def publish_together(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write all tables, then make them visible at once; returns them as stored."""
    run_id = publish.new_run_id()
    for name, table in tables.items():
        publish.write_version(table, root, name, run_id)
    publish.commit(spark, root, run_id, list(tables))
    return {name: publish.read_published(spark, root, name, run_id) for name in tables}


def erase_inactive_visitors(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Delete inactive accounts with their tickets, reviews and ticket edits; accounts with sales are refused."""
    t = Tables(spark, tables_dir)
    changing = ["visitor", "ticket", "review", "ticket_change"]
    result = delete_with_references({name: t[name] for name in [*changing, "transactionlog"]}, VISITOR_REFERENCES, "visitor",
                                    t.visitor.where("NOT IsActive").select("VisitorID"))
    return publish_together(spark, out_root, {name: result[name] for name in [*changing, "outcome"]})["outcome"]


def run_erase_inactive_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return erase_inactive_visitors(spark, tables_dir, fresh_subdir(spark, "erased-visitors"))


ERASE_INACTIVE_VISITORS_SQL = """
WITH wanted AS (SELECT VisitorID FROM visitor WHERE NOT IsActive),
gone AS (SELECT VisitorID FROM wanted WHERE VisitorID NOT IN (SELECT VisitorID FROM transactionlog)),
tickets AS (SELECT TicketNumber FROM ticket WHERE VisitorID IN (SELECT VisitorID FROM gone))
SELECT 'visitor' AS TableName, VisitorID AS RowKey, 'deleted' AS Action FROM gone
UNION ALL SELECT 'visitor', VisitorID, 'refused' FROM wanted WHERE VisitorID NOT IN (SELECT VisitorID FROM gone)
UNION ALL SELECT 'ticket', TicketNumber, 'deleted' FROM tickets
UNION ALL SELECT 'review', ReviewID, 'deleted' FROM review WHERE VisitorID IN (SELECT VisitorID FROM gone)
UNION ALL SELECT DISTINCT 'ticket_change', seq, 'deleted' FROM ticket_change
WHERE VisitorID IN (SELECT VisitorID FROM gone) OR TicketNumber IN (SELECT TicketNumber FROM tickets)
"""


def merge_duplicate_areas(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Merge areas that were created twice under one name, and point every table at the area that stays."""
    t = Tables(spark, tables_dir)
    names = ["area", *(r.table for r in AREA_REFERENCES)]
    result = merge_same_names({name: t[name] for name in names}, AREA_REFERENCES, "area", name_key("AreaName"))
    changes = publish_together(spark, out_root, {name: result[name] for name in [*names, "outcome"]})["outcome"]
    return changes.withColumnsRenamed({"OldKey": "OldAreaID", "NewKey": "NewAreaID"})


def run_merge_duplicate_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_duplicate_areas(spark, tables_dir, fresh_subdir(spark, "merged-areas"))


MERGE_DUPLICATE_AREAS_SQL = """
WITH named AS (SELECT DISTINCT AreaID, lower(regexp_replace(AreaName, '^\\s+|\\s+$', '', 'g')) AS n FROM area),
dropped AS (SELECT AreaID AS o, k FROM (SELECT AreaID, MIN(AreaID) OVER (PARTITION BY n) AS k FROM named WHERE n <> '') WHERE AreaID <> k)
SELECT 'area' AS TableName, o AS RowKey, o AS OldAreaID, k AS NewAreaID FROM dropped
UNION ALL SELECT 'retailplace', RetailID, o, k FROM retailplace JOIN dropped ON AreaID = o
UNION ALL SELECT 'attraction', AttractionID, o, k FROM attraction JOIN dropped ON AreaID = o
UNION ALL SELECT 'maintenanceassignment', MaintenanceAssignmentID, o, k FROM maintenanceassignment JOIN dropped ON AreaID = o
UNION ALL SELECT 'review', ReviewID, o, k FROM review JOIN dropped ON AreaID = o
UNION ALL SELECT 'employee', EmployeeID, o, k FROM employee JOIN dropped ON AreaID = o
"""


def load_shop_goods(spark: SparkSession, tables_dir: str, entries: DataFrame, out_root: str) -> DataFrame:
    """Take suppliers' goods into the shop tables; returns the added items."""
    t = Tables(spark, tables_dir)
    return publish_together(spark, out_root, load_goods(t.retailplace, t.retailitem, t.area, entries))["added"]


def record_changes(before: DataFrame, after: DataFrame, key: str, out_root: str) -> DataFrame:
    """Write an audit row for every row that differs between two versions of a table, with its old and new values."""
    return publish_together(before.sparkSession, out_root, {"audit": compare_versions(before, after, key)})["audit"]


def pay_hours(punches: DataFrame, log: DataFrame, out_root: str) -> DataFrame:
    """Hours worked per employee and month, from the time log (EmployeeID, Start, End) and punches; unpaired punches are written apart."""
    paired = pair_punches(punches)
    hours = hours_by_month(log.select("EmployeeID", "Start", "End").unionByName(paired["periods"]))
    return publish_together(log.sparkSession, out_root, {"hours": hours, "unpaired": paired["unpaired"]})["hours"]


def load_sales(spark: SparkSession, out_root: str, sales: DataFrame, days: int = 30) -> DataFrame:
    """Take a load of the sale log into the table of buyers per day under ``out_root``, and return that table.

    Sales that an earlier load had, by TransactionID and Date, count once.  Only
    days up to ``days`` after a new sale are worked out again; the others are
    taken over as stored.  The driver sees the days of the load, not its rows.
    """
    columns = ["TransactionID", "Date", "VisitorID", "TotalCost"]
    new = sales.where(ci_in("Type", ("Normal", "Discount"))).select(columns).dropDuplicates(["TransactionID"])
    runs = publish.committed_runs(spark, out_root)
    if runs:
        stored = spark.read.parquet(*[publish.version_path(out_root, "sales", run) for run in runs])
        table = publish.read_published(spark, out_root, "buyers", runs[-1])
        own_days = [r.Date for r in new.select("Date").distinct().collect()]
        new = new.join(stored.where(F.col("Date").isin(own_days)).select("TransactionID"), "TransactionID", "left_anti").select(columns)
    run_id = publish.new_run_id()
    new = spark.read.schema(new.schema).parquet(publish.write_version(new, out_root, "sales", run_id))

    touched = new.select(F.explode(F.sequence("Date", F.date_add("Date", days - 1))).alias("Date")).distinct()
    result = daily_buyers(new, days)
    if runs:
        changed = [r.Date for r in touched.collect()]
        needed = [r.Date for r in touched.select(F.explode(F.sequence(F.date_sub("Date", days - 1), "Date")).alias("Date")).distinct().collect()]
        again = daily_buyers(stored.unionByName(new).where(F.col("Date").isin(needed)), days).where(F.col("Date").isin(changed))
        result = table.where(~F.col("Date").isin(changed)).unionByName(again)
    publish.write_version(result, out_root, "buyers", run_id)
    publish.commit(spark, out_root, run_id, ["sales", "buyers"])
    return publish.read_published(spark, out_root, "buyers", run_id)
