import os
import time

from parkops.streaming import attraction_status as st


def test_stream_applies_latest_event_per_attraction(spark, scratch_dir):
    attractions = spark.createDataFrame(
        [(1, "Comet", "Ride", "Open", "Severe"), (2, "Stage", "Show", "Open", "Low"), (3, "Loop", "Ride", "Open", "None")],
        "AttractionID long, AttractionName string, AttractionType string, Status string, SeverityLevel string")
    src, out, ck = (os.path.join(scratch_dir, p) for p in ("src", "out", "ck"))
    first = spark.createDataFrame([(1, "status", 1, "NeedsMaintenance", None), (2, "weather", None, None, "Medium"),
                                   (3, "status", 3, "Open", None)], st.EVENT_SCHEMA)
    first.coalesce(1).write.parquet(f"{src}/a")
    st.run_status_stream(spark, f"{src}/*", attractions, out, ck).awaitTermination()
    after_first = {r.AttractionID: r.Status for r in st.latest_table(spark, out).collect()}
    assert after_first == {1: "ClosedDueToWeather", 2: "Open", 3: "Open"}
    time.sleep(1.1)
    spark.createDataFrame([(4, "weather", None, None, "High"), (5, "status", 2, "NeedsMaintenance", None)],
                          st.EVENT_SCHEMA).coalesce(1).write.parquet(f"{src}/b")
    st.run_status_stream(spark, f"{src}/*", attractions, out, ck).awaitTermination()
    final = {r.AttractionID: r.Status for r in st.latest_table(spark, out).collect()}
    assert final == {1: "ClosedDueToWeather", 2: "NeedsMaintenance", 3: "ClosedDueToWeather"}
    raised = spark.read.parquet(f"{out}/alerts").select("AttractionID", "Urgency").collect()
    assert sorted(tuple(r) for r in raised) == [(1, "immediate"), (2, "scheduled")]
