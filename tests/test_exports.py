import json
import os

import pytest

from parkops.plans import export_jobs
from parkops.sources import export
from tests.conftest import duck_for
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_review_csv_round_trip(spark, data_root, scratch_dir, folder):
    tables_dir = f"{data_root}/{folder}"
    got = export_jobs.export_review_report_csv(spark, tables_dir, os.path.join(scratch_dir, "csv"))
    assert_same(got, duck_for(tables_dir), export_jobs.EXPORT_REVIEWS_CSV_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alert_json_lines(spark, data_root, scratch_dir, folder):
    tables_dir = f"{data_root}/{folder}"
    out = os.path.join(scratch_dir, "json")
    got = export_jobs.export_alerts_json(spark, tables_dir, out)
    assert_same(got, duck_for(tables_dir), export_jobs.EXPORT_ALERTS_JSON_SQL)
    first = next(f for f in sorted(os.listdir(out)) if f.endswith(".json"))
    with open(os.path.join(out, first), encoding="utf-8") as fh:
        record = json.loads(fh.readline())
    assert set(record) == {"AlertID", "AttractionID", "AlertMessage", "CreatedAt", "Handled"}


def test_csv_keeps_awkward_text(spark, scratch_dir):
    # made-up comments for the test: quotes, commas, line breaks, padding, emoji
    rows = [(1, 'He said "wow", twice'), (2, "line one\nline two\r\nthree"), (3, "  padded  "),
            (4, None), (5, ""), (6, "naïve café 🎢")]
    df = spark.createDataFrame(rows, "ID long, Comment string")
    path = os.path.join(scratch_dir, "awkward")
    export.export_csv(df, path)
    back = {r.ID: r.Comment for r in export.read_csv_text(spark, path, ["ID", "Comment"]).collect()}
    assert back == {"1": 'He said "wow", twice', "2": "line one\nline two\r\nthree", "3": "  padded  ",
                    "4": "", "5": "", "6": "naïve café 🎢"}


def test_json_lines_write_explicit_nulls_and_seconds(spark, scratch_dir):
    import datetime as dt
    df = spark.createDataFrame([(1, None, dt.datetime(2026, 1, 2, 3, 4, 5, 678000))],
                               "AlertID long, AlertMessage string, CreatedAt timestamp_ntz")
    out = os.path.join(scratch_dir, "nulls")
    export.export_json(df, out)
    lines = []
    for part in sorted(f for f in os.listdir(out) if f.endswith(".json")):
        with open(os.path.join(out, part), encoding="utf-8") as fh:
            lines += [line for line in fh if line.strip()]
    assert [json.loads(line) for line in lines] == [
        {"AlertID": 1, "AlertMessage": None, "CreatedAt": "2026-01-02 03:04:05"}]
