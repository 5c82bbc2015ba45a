import datetime as dt
from decimal import Decimal

import pytest

from parkops.operators import changes


def test_append_continues_keys_and_rejects(spark):
    tasks = spark.createDataFrame(
        [(7, 1, 3, "Oil chain", "Pending", None, dt.datetime(2026, 1, 1), "Low")],
        "MaintenanceAssignmentID long, EmployeeID long, AreaID long, TaskDescription string, Status string, "
        "DueDate date, CreatedAt timestamp_ntz, Severity string")
    new = spark.createDataFrame(
        [(2, 4, "Paint rail", dt.date(2026, 7, 5)), (1, 5, "Fix gate", None), (3, 6, " ", None),
         (4, 7, "Late", dt.date(2026, 1, 1))],
        "seq long, EmployeeID long, TaskDescription string, DueDate date")
    out = changes.append_tasks(tasks, new, "2026-06-30")
    got = {r.MaintenanceAssignmentID: (r.TaskDescription, r.Status) for r in out["appended"].collect()}
    assert got == {8: ("Fix gate", "Pending"), 9: ("Paint rail", "Pending")}
    assert {r.seq: r.Reason for r in out["rejected"].collect()} == {3: "missing_field", 4: "due_in_past"}
    assert out["table"].count() == 3


def test_patch_latest_wins_and_may_set_null(spark):
    items = spark.createDataFrame(
        [(1, "Mug", Decimal("2.00"), Decimal("5.00"), Decimal("4.00"), 3, 2, True, 1)],
        "ItemID long, ItemName string, BuyPrice decimal(10,2), SellPrice decimal(10,2), "
        "DiscountPrice decimal(10,2), Quantity int, LowStockThreshold int, IsActive boolean, RetailID long")
    patches = spark.createDataFrame(
        [(1, 1, "LowStockThreshold", "4"), (2, 1, "LowStockThreshold", "9"), (3, 1, "DiscountPrice", None),
         (4, 1, "Quantity", "1"), (5, 2, "ItemName", "x"), (6, 1, "SellPrice", "abc")],
        "seq long, ItemID long, Column string, Value string")
    out = changes.patch_items(items, patches)
    row = out["table"].first()
    assert (row.LowStockThreshold, row.DiscountPrice, row.Quantity, float(row.SellPrice)) == (9, None, 3, 5.0)
    assert {r.seq: r.Reason for r in out["rejected"].collect()} == {
        4: "unknown_column", 5: "unknown_item", 6: "bad_value"}


def test_delete_cascades_and_sales_block(spark):
    visitor = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "VisitorID long, Name string")
    ticket = spark.createDataFrame([(10, 2), (11, 3), (12, 3)], "TicketNumber long, VisitorID long")
    review = spark.createDataFrame([(20, 3)], "ReviewID long, VisitorID long")
    log = spark.createDataFrame([(30, 2)], "TransactionID long, VisitorID long")
    req = spark.createDataFrame([(1, 2), (2, 3), (3, 9)], "seq long, VisitorID long")
    out = changes.delete_visitors(visitor, ticket, review, log, req)
    res = {r.VisitorID: (r.Deleted, r.Reason, r.TicketsRemoved, r.ReviewsRemoved) for r in out["outcome"].collect()}
    assert res == {2: (False, "has_sales", 0, 0), 3: (True, None, 2, 1), 9: (False, "unknown_visitor", 0, 0)}
    assert sorted(r.VisitorID for r in out["visitor"].collect()) == [1, 2]
    assert [r.TicketNumber for r in out["ticket"].collect()] == [10]


def test_upsert_and_insert_missing_are_idempotent(spark):
    table = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "K long, Name string, V int")
    rows = spark.createDataFrame([(1, 1, "z", 11), (2, 3, "c", 30)], "seq long, K long, Name string, V int")
    once = changes.upsert(table, rows, "K", ["V"])
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a", 11), (2, "b", 20), (3, "c", 30)]
    twice = changes.upsert(once, rows, "K", ["V"])
    assert sorted(once.collect()) == sorted(twice.collect())
    area = spark.createDataFrame([(0, "Entrance"), (5, None)], "AreaID long, AreaName string")
    names = spark.createDataFrame([(1, "entrance "), (2, "Lagoon"), (3, "Lagoon"), (4, None)],
                                  "seq long, AreaName string")
    added = changes.insert_missing_by_name(area, names, "AreaID", "AreaName")
    assert [tuple(r) for r in added["added"].collect()] == [(6, "Lagoon")]
    again = changes.insert_missing_by_name(added["table"], names, "AreaID", "AreaName")
    assert again["added"].count() == 0


def test_alert_marks_and_status_changes(spark):
    alerts = spark.createDataFrame([(1, 5, "No"), (2, 5, "Yes"), (3, 6, None)],
                                   "AlertID long, AttractionID long, Handled string")
    marks = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 1)], "seq long, AlertID long")
    out = changes.mark_alerts_handled(alerts, marks)
    assert {r.AlertID: r.Handled for r in out["table"].collect()} == {1: "Yes", 2: "Yes", 3: None}
    assert [r.AlertID for r in out["changed"].collect()] == [1]
    attraction = spark.createDataFrame([(5, "Comet", "Open", "Severe"), (6, "Swing", "Open", "None")],
                                       "AttractionID long, AttractionName string, Status string, SeverityLevel string")
    chg = spark.createDataFrame([(1, 5, "needsmaintenance"), (2, 5, "NeedsMaintenance "), (3, 6, "NeedsMaintenance"),
                                 (4, 6, "Broken"), (5, 6, "Open")], "seq long, AttractionID long, Status string")
    res = changes.set_attraction_status(attraction, chg)
    assert {r.AttractionID: r.Status for r in res["table"].collect()} == {5: "NeedsMaintenance", 6: "Open"}
    assert res["alerts"].count() == 2
    assert [r.Reason for r in res["rejected"].collect()] == ["unknown_status"]


def test_completion_writes_history_once_per_transition(spark):
    tasks = spark.createDataFrame([(1, 9, "Pending", dt.date(2026, 5, 1)), (2, 8, "Completed", None)],
                                  "MaintenanceAssignmentID long, EmployeeID long, Status string, DueDate date")
    hist = spark.createDataFrame([(40, None, None, None, None, None, None)],
                                 "MaintenanceID long, AttractionID long, DateStart date, DateEnd date, "
                                 "Severity string, Status string, EmployeeID long")
    upd = spark.createDataFrame([(1, 1, "Completed"), (2, 1, "Completed"), (3, 1, "Pending"), (4, 1, "completed"),
                                 (5, 2, "Completed")], "seq long, MaintenanceAssignmentID long, Status string")
    out = changes.complete_tasks(tasks, hist, upd, "2026-06-30")
    rows = sorted(out["history_added"].collect())
    assert [(r.MaintenanceID, r.EmployeeID, r.DateStart, r.DateEnd, r.Severity) for r in rows] == [
        (41, 9, dt.date(2026, 6, 30), dt.date(2026, 5, 1), "Low"),
        (42, 9, dt.date(2026, 6, 30), dt.date(2026, 5, 1), "Low")]


def test_distributed_dense_rank_matches_window(spark):
    import random

    from pyspark.sql import functions as F
    from pyspark.sql.window import Window

    from parkops.operators.keys import dense_rank_desc
    rng = random.Random(3)
    rows = [(i, rng.choice([None] + list(range(40)))) for i in range(500)]
    df = spark.createDataFrame(rows, "K long, V int")
    got = {r.K: r.R for r in dense_rank_desc(df, "V", "R", partitions=7).collect()}
    want = {r.K: r.R for r in df.select("K", F.dense_rank().over(Window.orderBy(F.col("V").desc_nulls_last()))
                                        .alias("R")).collect()}
    assert got == want


@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_assign_ids_are_dense_and_ordered(spark, block):
    import random

    from parkops.operators.keys import assign_ids
    rng = random.Random(block)
    seqs = rng.sample(range(1, 5000), 300)
    df = spark.createDataFrame([(s,) for s in seqs], "seq long")
    got = sorted((r.seq, r.K) for r in assign_ids(df, ["seq"], "K", 41, block_col="seq", block=block).collect())
    assert [k for _, k in got] == list(range(42, 42 + len(seqs)))
