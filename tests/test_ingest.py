import os

import pytest
from pyspark.sql import functions as F

from parkops.plans.ingest_job import LOAD_PARK_TABLES_SQL, load_park_tables, split_rows
from parkops.sources import publish
from parkops.sources.tables import conform
from tests.conftest import duck_for
from tests.oracle import assert_same


def test_summary_matches_independent_sql(spark, data_root, scratch_dir):
    tables_dir = f"{data_root}/odd"
    got = load_park_tables(spark, tables_dir, os.path.join(scratch_dir, "out"))
    assert_same(got, duck_for(tables_dir), LOAD_PARK_TABLES_SQL)


def test_rerun_writes_same_tables(spark, data_root, scratch_dir):
    tables_dir = f"{data_root}/odd"
    root = os.path.join(scratch_dir, "out")
    load_park_tables(spark, tables_dir, root, tables=("maintenance", "stock_movement"))
    first = publish.latest_run(spark, root)
    load_park_tables(spark, tables_dir, root, tables=("maintenance", "stock_movement"))
    second = publish.latest_run(spark, root)
    assert first != second
    for table in ("maintenance", "stock_movement"):
        a = publish.read_published(spark, root, table, first)
        b = publish.read_published(spark, root, table, second)
        assert sorted(a.collect()) == sorted(b.collect())
    statuses = {r.Status for r in publish.read_published(spark, root, "maintenance").select("Status").collect()}
    assert {"Pending", "In Progress", "Completed"} >= {s for s in statuses if s and s.lower() in
                                                       ("pending", "in progress", "completed")}


def test_split_reasons(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (2, "d")], "AreaID long, AreaName string")
    kept, aside = split_rows(df, "area")
    assert sorted(tuple(r) for r in kept.collect()) == [(1, "a"), (1, "b"), (2, "d")]
    assert sorted(((r.AreaID, r.Reason) for r in aside.collect()), key=repr) == [(1, "duplicate_row"),
                                                                                  (None, "null_key")]


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([(1,)], "AreaID long")
    assert conform(df, "area").first().AreaName is None
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([(1,)], "X long"), "area")


def test_old_ticket_files_get_default_beneficiary(spark):
    old = spark.createDataFrame([(1, "Basic", 40.0, "2025-01-01", "2025-01-01", 5, True)],
                                "TicketNumber long, TicketType string, Price double, IssueDate string, "
                                "ExpiryDate string, VisitorID long, IsActive boolean")
    row = conform(old, "ticket").first()
    assert row.DiscountFor == "None"
