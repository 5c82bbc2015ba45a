import datetime as dt
import os
import time

from parkops.operators import workforce
from parkops.streaming import clock


def test_stream_sessions_equal_batch_pairing(spark, scratch_dir):
    t = lambda d, h, m=0: dt.datetime(2026, 6, d, h, m)
    rows = [(1, t(1, 8), "in"), (1, t(1, 9), "in"), (1, t(1, 17), "out"), (1, t(1, 18), "out"),
            (2, t(1, 7), "out"), (2, t(1, 8), "in"), (1, t(2, 8), "in"), (2, t(2, 16, 30), "out"),
            (1, t(3, 8), "in")]
    schema = clock.PUNCH_SCHEMA
    src, out, ck = (os.path.join(scratch_dir, p) for p in ("src", "out", "ck"))
    spark.createDataFrame(rows[:5], schema).coalesce(1).write.parquet(f"{src}/a")
    clock.run_clock_stream(spark, f"{src}/*", out, ck).awaitTermination()
    time.sleep(1.1)
    spark.createDataFrame(rows[5:], schema).coalesce(1).write.parquet(f"{src}/b")
    clock.run_clock_stream(spark, f"{src}/*", out, ck).awaitTermination()
    streamed = sorted(tuple(r) for r in clock.current_sessions(spark, out).collect())
    batch = sorted(tuple(r) for r in workforce.pair_clock_events(spark.createDataFrame(rows, schema)).collect())
    assert streamed == batch


def test_hours_round_like_spark(spark):
    from pyspark.sql import functions as F
    values = [0.125, 0.015, 2.675, 1.005, 0.0, 7.5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    spark_rounded = [r.r for r in df.select(F.round("v", 2).alias("r")).collect()]
    assert [clock._round_half_up(v) for v in values] == spark_rounded
