import datetime as dt

import pytest

from parkops.operators import activity
from parkops.plans import activity_jobs
from tests.conftest import duck_for
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_intake_matches_independent_sql(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    assert_same(activity_jobs.run_validate_intake(spark, tables_dir), duck_for(tables_dir), activity.VALIDATE_INTAKE_SQL)


def test_feedback_becomes_reviews(spark):
    # made-up feedback messages for the test
    subs = spark.createDataFrame(
        [(1, 7, 10, 9.0, "Ride", " Loved it ", dt.datetime(2026, 1, 2)), (2, 7, None, 5.0, None, "ok", dt.datetime(2026, 1, 3)),
         (3, 8, 99, 11.0, "Food", "x", dt.datetime(2026, 1, 3)), (4, 8, 10, 7.5, None, "x", dt.datetime(2026, 1, 3)),
         (5, 8, 10, 6.0, None, "   ", dt.datetime(2026, 1, 3))],
        "seq long, VisitorID long, AttractionID long, Rating double, FeedbackType string, Message string, SubmittedAt timestamp_ntz")
    attraction = spark.createDataFrame([(10, 4)], "AttractionID long, AreaID long")
    area = spark.createDataFrame([(0, "Gate"), (4, "North")], "AreaID long, AreaName string")
    out = activity.submit_feedback(subs, attraction, area, 100)
    got = {r.ReviewID: (r.AreaID, r.Feedback, r.Comment) for r in out["reviews"].collect()}
    assert got == {101: (4, 9, "[Ride] Loved it"), 102: (0, 5, "ok")}
    assert {r.seq: r.Reason for r in out["rejected"].collect()} == {3: "rating", 4: "rating", 5: "message_required"}
