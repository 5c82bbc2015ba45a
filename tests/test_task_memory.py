"""Large tables are neither sorted whole nor collected per task to look up keys."""

import pytest

from parkops.operators import records, retail
from parkops.sources.tables import Tables

PROMOS = "PromoCodeID long, Code string, DiscountType string, DiscountValue decimal(10,2), ActiveFrom date, ActiveTo date, IsActive boolean"
REQUESTS = ("id AS seq, id AS VisitorID, 'Merchandise' AS OrderType, id AS ItemID, CAST(NULL AS string) AS ItemName, CAST(5 AS decimal(10,2)) AS UnitPrice, "
            "1 AS Quantity, 'X' AS PromoCode, DATE '2025-07-01' AS OrderDate, 'Card' AS PaymentMethod")


@pytest.fixture
def tables(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    yield Tables(spark, small_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_are_not_sorted_to_check_references(tables):
    found = plan(retail.check_retail_constraints(tables.retailitem, tables.transactionlog, tables.retailplace, tables.visitor))
    assert found.count("SortMergeJoin") == 2  # of the items alone


def test_records_are_not_sorted_to_find_their_visitors(tables):
    found = plan(records.visitor_records(tables.visitor, tables.ticket, tables.ticket_change, tables.review, tables.transactionlog))
    assert "SortMergeJoin" not in found


def test_broken_sales_are_listed_once_per_rule(spark, tables):
    sale = tables.transactionlog.limit(1)
    known = sale.selectExpr("ItemID").first()[0]
    rows = [(1, known, None, "Normal"), (1, known, None, "Normal"), (2, -5, -6, "normal "), (None, -5, None, "Gift"), (None, None, None, None)]
    broken = spark.createDataFrame(rows, "TransactionID long, ItemID long, VisitorID long, Type string").selectExpr(
        "*", "CAST(1 AS decimal(10,2)) AS Price", "CAST(1 AS decimal(10,2)) AS TotalCost", "1 AS Quantity")
    found = retail.check_retail_constraints(tables.retailitem, broken, tables.retailplace, tables.visitor).where("TableName = 'transactionlog'").collect()
    assert sorted((r.RowKey or 0, r.Rule) for r in found) == [(0, "item"), (0, "type"), (1, "duplicate_key"), (2, "item"), (2, "visitor")]
