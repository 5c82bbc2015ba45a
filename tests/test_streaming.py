import os
import time

from pyspark.sql import functions as F

from parkops.operators import stock
from parkops.plans import stream_jobs
from parkops.sources.tables import Tables, table_path
from parkops.streaming import alerts
from parkops.streaming import stock as stock_stream
from tests.conftest import duck_for
from tests.oracle import assert_same


def test_new_alerts_once_even_after_restart(spark, data_root, scratch_dir):
    tables_dir = f"{data_root}/odd"
    src = os.path.join(scratch_dir, "alerts")
    feed = Tables(spark, tables_dir).maintenancealert
    feed.filter(F.col("AlertID") % 2 == 0).coalesce(1).write.parquet(f"{src}/part-0")
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")
    alerts.run_new_alert_stream(spark, f"{src}/*", sink, ck).awaitTermination()
    time.sleep(1.1)
    # the whole table arrives again, re-delivering every even alert
    feed.coalesce(1).write.parquet(f"{src}/part-1")
    alerts.run_new_alert_stream(spark, f"{src}/*", sink, ck).awaitTermination()
    alerts.run_new_alert_stream(spark, f"{src}/*", sink, ck).awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == got.select("AlertID").distinct().count()
    assert_same(got, duck_for(tables_dir), stream_jobs.STREAM_NEW_ALERTS_SQL)


def _stage(spark, feed, target, parts):
    lo, hi = [int(x) for x in feed.agg(F.min("seq"), F.max("seq")).first()]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = feed.filter((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(f"{target}/part-{i:04d}")
        time.sleep(1.1)


def test_stock_stream_equals_batch_across_restart(spark, data_root, scratch_dir):
    tables_dir = f"{data_root}/odd"
    t = Tables(spark, tables_dir)
    feed = t.stock_movement
    src, out, ck = (os.path.join(scratch_dir, p) for p in ("src", "out", "ck"))
    lo, hi = [int(x) for x in feed.agg(F.min("seq"), F.max("seq")).first()]
    middle = (lo + hi) // 2
    _stage(spark, feed.filter(F.col("seq") <= middle), f"{src}/first", 2)
    stock_stream.run_stock_stream(spark, f"{src}/*/*", t.retailitem, t.retailplace, out, ck).awaitTermination()
    # stop, then more files arrive and the stream resumes from its checkpoint
    _stage(spark, feed.filter(F.col("seq") > middle), f"{src}/second", 2)
    stock_stream.run_stock_stream(spark, f"{src}/*/*", t.retailitem, t.retailplace, out, ck).awaitTermination()
    got = {r.seq: (r.Accepted, r.Reason, r.BalanceAfter)
           for r in stock_stream.read_stream_output(spark, out, "ledger").collect()}
    batch = {r.seq: (r.Accepted, r.Reason, r.BalanceAfter)
             for r in stock.stock_ledger(feed, t.retailitem).collect()}
    assert got == batch
    notices = stock_stream.read_stream_output(spark, out, "notices").select("seq", "Message").collect()
    expected = stock.low_stock_notifications(feed, t.retailitem, t.retailplace).select("seq", "Message").collect()
    assert sorted(notices) == sorted(expected)


def test_late_row_is_rejected(spark, scratch_dir):
    items = spark.createDataFrame([(1, 10)], "ItemID long, Quantity int")
    stores = spark.createDataFrame([(1, 1)], "RetailID long, AreaID long")
    schema = "seq long, ts timestamp_ntz, ItemID long, Kind string, Quantity int, VisitorID long"
    src, out, ck = (os.path.join(scratch_dir, p) for p in ("src", "out", "ck"))
    first = spark.createDataFrame([(5, None, 1, "Normal", 2, None)], schema)
    first.coalesce(1).write.parquet(f"{src}/a")
    items_full = items.withColumn("ItemName", F.lit("Cap")).withColumn("LowStockThreshold", F.lit(1)) \
        .withColumn("RetailID", F.lit(1).cast("long"))
    stock_stream.run_stock_stream(spark, f"{src}/*", items_full, stores, out, ck).awaitTermination()
    time.sleep(1.1)
    spark.createDataFrame([(3, None, 1, "Normal", 1, None), (5, None, 1, "Normal", 2, None)], schema) \
        .coalesce(1).write.parquet(f"{src}/b")
    stock_stream.run_stock_stream(spark, f"{src}/*", items_full, stores, out, ck).awaitTermination()
    got = {r.seq: (r.Accepted, r.Reason, r.BalanceAfter)
           for r in stock_stream.read_stream_output(spark, out, "ledger").collect()}
    assert got == {5: (True, None, 8), 3: (False, "late", 8)}


def test_alert_stream_keeps_null_times_and_drops_repeats(spark, scratch_dir):
    import datetime as dt
    src, sink, ck = (os.path.join(scratch_dir, p) for p in ("src", "sink", "ck"))
    schema = "AlertID long, AttractionID long, AlertMessage string, CreatedAt timestamp_ntz, Handled string"
    # made-up alerts for the test
    first = [(1, 5, "Check brakes", None, "No"), (2, 5, "Check brakes", dt.datetime(2026, 1, 1, 9), "no "),
             (3, 6, "Loose bar", dt.datetime(2026, 1, 1, 9), "Yes"), (4, 6, None, dt.datetime(2026, 1, 2), None)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{src}/a")
    alerts.run_new_alert_stream(spark, f"{src}/*", sink, ck).awaitTermination()
    time.sleep(1.1)
    spark.createDataFrame([first[0], (5, 5, "Check brakes", None, "No")], schema).coalesce(1).write.parquet(f"{src}/b")
    alerts.run_new_alert_stream(spark, f"{src}/*", sink, ck).awaitTermination()
    assert sorted(r.AlertID for r in spark.read.parquet(sink).collect()) == [1, 2, 5]
