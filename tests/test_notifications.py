import datetime as dt

from parkops.operators import notifications


def test_feed_has_every_kind_newest_first(spark):
    # made-up rows for the test
    day = lambda n: dt.datetime(2026, 6, n, 9)
    alerts = spark.createDataFrame([(1, "Check brakes", day(3), "No"), (2, "Old", day(1), "No"), (3, "Done", day(9), "yes ")],
                                   "AlertID long, AlertMessage string, CreatedAt timestamp_ntz, Handled string")
    tasks = spark.createDataFrame([(5, "Oil", "Pending", day(4)), (6, "Paint", "completed ", day(8))],
                                  "MaintenanceAssignmentID long, TaskDescription string, Status string, CreatedAt timestamp_ntz")
    items = spark.createDataFrame([(7, "Mug", 2, 5, True), (8, "Cap", 9, 5, True), (9, "Pin", 0, 5, False)],
                                  "ItemID long, ItemName string, Quantity int, LowStockThreshold int, IsActive boolean")
    incidents = spark.createDataFrame([(4, None, "Stolen Item", None), (3, "Fell", "Broken Attraction", day(5))],
                                      "ReportID long, Description string, ReportType string, ReportDate timestamp_ntz")
    feed = notifications.notification_feed(alerts, tasks, items, incidents, "2026-06-30", each=1)
    assert [(r.Kind, r.SourceID, r.Text) for r in feed.collect()] == [
        ("stock", 7, "Mug: 2 left"), ("incident", 3, "Fell"), ("task", 5, "Oil"), ("alert", 1, "Check brakes")]
