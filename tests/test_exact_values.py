"""Cases with hand-written results: table versions, keys, patches, task moves and rounding."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parkops.operators.changes import append_rows, complete_tasks, update_rows
from parkops.sources.tables import check_files, read_table

@pytest.mark.parametrize("old_first", [True, False])
def test_folder_of_old_and_new_ticket_files(spark, scratch_dir, old_first):
    old = spark.sql("SELECT 1L TicketNumber, 'Basic' TicketType, 40.00BD Price, DATE'2025-01-01' IssueDate, DATE'2025-01-02' ExpiryDate, 7L VisitorID, true IsActive")
    new = old.withColumn("TicketNumber", F.lit(2).cast("long")).withColumn("DiscountFor", F.lit("Child"))
    for frame in ([old, new] if old_first else [new, old]):
        frame.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/ticket.parquet")
    assert {r.TicketNumber: r.DiscountFor for r in read_table(spark, scratch_dir, "ticket").collect()} == {1: "None", 2: "Child"}
    old.drop("VisitorID").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/ticket.parquet")
    with pytest.raises(ValueError, match="VisitorID"):
        check_files(spark, scratch_dir, "ticket")


def test_new_keys_start_after_given_ones(spark):
    table = spark.createDataFrame([(1, "a")], "K long, V string")
    rows = spark.createDataFrame([(1, 2, "given"), (2, None, "next")], "seq long, K long, V string")
    assert {r.V: r.K for r in append_rows(table, rows, "K")["table"].collect()} == {"a": 1, "given": 2, "next": 3}


def test_patch_that_does_not_convert_is_ignored(spark):
    table = spark.createDataFrame([(1, 5), (2, 6)], "K long, N int")
    patches = spark.createDataFrame([(1, 1, "N", "7"), (2, 1, "N", "many"), (3, 2, "N", None)], "seq long, K long, Column string, Value string")
    assert {r.K: r.N for r in update_rows(table, patches, "K", ["N"]).collect()} == {1: 7, 2: None}


def test_update_without_status_keeps_a_task_completed(spark):
    tasks = spark.sql("SELECT 1L MaintenanceAssignmentID, 'Pending' Status, DATE'2025-02-01' DueDate, 3L EmployeeID")
    history = spark.createDataFrame([], "MaintenanceID long, AttractionID long, DateStart date, DateEnd date, Severity string, Status string, EmployeeID long")
    updates = spark.createDataFrame([(1, 1, "Completed"), (2, 1, None), (3, 1, "Completed"), (4, 1, None)], "seq long, MaintenanceAssignmentID long, Status string")
    out = complete_tasks(tasks, history, updates, "2025-01-15")
    assert out["history_added"].count() == 1 and out["tasks"].first().Status == "Completed"
