"""Deletes, merges, loads and comparisons of whole tables, on small hand-written rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from parkops.operators.buyers import daily_buyers
from parkops.operators.references import Reference, delete_with_references, merge_same_names
from parkops.operators.shop_goods import load_goods
from parkops.operators.versions import compare_versions
from parkops.operators.working_time import hours_by_month, pair_punches, subtract_periods
from parkops.plans import upkeep_jobs
from parkops.sources import publish


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_changes_between_versions(spark):
    schema = "id long, a string, b string, n int"
    before = spark.createDataFrame([(1, "x", None, 1), (2, "x", "y", 1), (3, None, "y", 2), (4, "same", None, None)], schema)
    after = spark.createDataFrame([(1, None, "x", 1), (3, None, "y", 3), (4, "same", None, None), (5, "new", None, 0)], schema)
    found = {r.id: r for r in compare_versions(before, after, "id").collect()}
    # the value of row 1 only moved to another column
    assert {k: (r.Change, r.ChangedColumns) for k, r in found.items()} == {1: ("changed", ["a", "b"]), 2: ("deleted", []), 3: ("changed", ["n"]), 5: ("added", [])}
    assert found[3].Old.n == 2 and found[3].New.n == 3 and found[2].New is None and found[5].Old is None
    assert compare_versions(after, after, "id").count() == 0


def test_deletes_follow_references_over_three_levels(spark):
    tables = {"visitor": spark.createDataFrame([(i, i - 1 if i == 6 else None) for i in range(1, 7)], "V long, Guardian long"),
              "ticket": spark.createDataFrame([(10, 1), (20, 2), (30, 3), (40, 4)], "T long, V long"),
              "entry": spark.createDataFrame([(100, 10), (101, 10), (200, 20), (400, None)], "E long, T long"),
              "photo": spark.createDataFrame([(7, 100), (8, 200), (9, None)], "P long, E long"),
              "refund": spark.createDataFrame([(1, 200)], "R long, E long")}
    references = [Reference("ticket", "V", "visitor"), Reference("entry", "T", "ticket"), Reference("photo", "E", "entry", "set_null"),
                  Reference("refund", "E", "entry", "refuse"), Reference("visitor", "Guardian", "visitor")]
    out = delete_with_references(tables, references, "visitor", spark.createDataFrame([(1,), (2,), (5,), (99,)], "V long"))
    # entry 200 of visitor 2 was refunded, so all of visitor 2 stays; visitor 6 goes with their guardian 5
    assert rows(out["outcome"]) == [("entry", 100, "deleted"), ("entry", 101, "deleted"), ("ticket", 10, "deleted"), ("visitor", 1, "deleted"),
                                    ("visitor", 2, "refused"), ("visitor", 5, "deleted"), ("visitor", 6, "deleted")]
    assert [r[0] for r in rows(out["visitor"])] == [2, 3, 4] and rows(out["photo"]) == [(7, None), (8, 200), (9, None)]
    assert rows(out["entry"]) == [(200, 20), (400, None)] and rows(out["refund"]) == [(1, 200)]
    again = delete_with_references({k: v for k, v in out.items() if k != "outcome"}, references, "visitor", spark.createDataFrame([(1,)], "V long"))
    assert again["outcome"].count() == 0


def test_areas_of_one_name_become_one(spark):
    tables = {"area": spark.createDataFrame([(3, "Lake"), (1, " lake"), (2, None), (4, None), (5, " ")], "AreaID long, AreaName string"),
              "shop": spark.createDataFrame([(1, 3), (2, 1), (3, None), (4, 77)], "ShopID long, AreaID long")}
    merged = merge_same_names(tables, [Reference("shop", "AreaID", "area")], "area", F.lower(F.trim("AreaName")))
    assert rows(merged["outcome"]) == [("area", 3, 3, 1), ("shop", 1, 3, 1)]
    assert rows(merged["shop"]) == [(1, 1), (2, 1), (3, None), (4, 77)] and merged["area"].count() == 4


def test_buyers_of_the_last_days(spark):
    day = lambda n: dt.date(2026, 1, n)
    sales = spark.createDataFrame([(day(1), 5, 2), (day(1), 5, 2), (day(3), 5, 1), (day(3), 1, 1), (day(4), 6, 1), (day(9), 1, 4)], "Date date, VisitorID long, TotalCost int")
    assert rows(daily_buyers(sales, days=3)) == [(day(1), 2, Decimal(4), 1, 1), (day(3), 2, Decimal(2), 1, 1), (day(4), 1, Decimal(1), 1, 2), (day(9), 1, Decimal(4), 0, 0)]


def test_late_sales_rewrite_only_their_days(spark, scratch_dir):
    schema = "TransactionID long, Date date, VisitorID long, TotalCost decimal(10,2), Type string"
    sale = lambda i, month, day, visitor: (i, dt.date(2026, month, day), visitor, Decimal(3), "normal ")
    log = [sale(1, 1, 1, 5), sale(2, 1, 20, 6), sale(3, 3, 1, 5), sale(4, 1, 2, 7), sale(5, 3, 1, 1)]
    frame = lambda *ids: spark.createDataFrame([r for r in log if r[0] in ids], schema)
    whole = rows(upkeep_jobs.load_sales(spark, f"{scratch_dir}/whole", frame(1, 2, 3, 4, 5)))
    upkeep_jobs.load_sales(spark, f"{scratch_dir}/parts", frame(1, 2, 3, 5))
    assert rows(upkeep_jobs.load_sales(spark, f"{scratch_dir}/parts", frame(4, 1))) == whole
    runs = publish.committed_runs(spark, f"{scratch_dir}/parts")
    stored = spark.read.parquet(publish.version_path(f"{scratch_dir}/parts", "sales", runs[-1]))
    assert [r.TransactionID for r in stored.collect()] == [4]  # the repeated sale was not stored again


def test_time_is_counted_once(spark):
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    punches = spark.createDataFrame([(1, at(1, 8), "In"), (1, at(1, 12), "Out"), (1, at(2, 8), "In"), (1, at(2, 9), "In"), (1, at(2, 10), "Out"), (1, at(4, 9), "Out"),
                                     (2, at(5, 9), "In"), (2, at(6, 9), "Out")], "EmployeeID long, PunchTime timestamp_ntz, Punch string")
    paired = pair_punches(punches)
    assert rows(paired["periods"]) == [(1, at(1, 8), at(1, 12)), (1, at(2, 9), at(2, 10))]
    assert len(rows(paired["unpaired"])) == 4  # 24 hours are too long
    log = spark.createDataFrame([(1, at(1, 10), at(1, 14)), (1, dt.datetime(2026, 1, 31, 22), dt.datetime(2026, 2, 1, 3))], "EmployeeID long, Start timestamp_ntz, End timestamp_ntz")
    assert rows(hours_by_month(log.unionByName(paired["periods"]))) == [(1, dt.date(2026, 1, 1), 9.0), (1, dt.date(2026, 2, 1), 3.0)]


def test_known_periods_are_cut_out(spark):
    at = lambda hour: dt.datetime(2026, 1, 1, hour)
    schema = "EmployeeID long, Start timestamp_ntz, End timestamp_ntz"
    known = spark.createDataFrame([(1, at(9), at(11)), (1, at(10), at(12)), (1, at(14), at(15))], schema)
    periods = spark.createDataFrame([(1, at(8), at(16)), (1, at(10), at(11)), (1, at(13), None), (2, at(8), None)], schema)
    assert rows(subtract_periods(periods, known)) == [(1, at(12), at(14)), (1, at(13), at(14)), (1, at(15), None), (1, at(15), at(16)), (1, at(8), at(9)), (2, at(8), None)]


def test_goods_load_once(spark):
    shops = spark.createDataFrame([(1, "Kiosk", 1), (2, "kiosk ", 1)], "RetailID long, RetailName string, AreaID long")
    items = spark.createDataFrame([(1, "Mug", Decimal(1), Decimal(2), None, 3, 1, True, 1)], "ItemID long, ItemName string, BuyPrice decimal(10,2), SellPrice decimal(10,2), "
                                  "DiscountPrice decimal(10,2), Quantity int, LowStockThreshold int, IsActive boolean, RetailID long")
    area = spark.createDataFrame([(1, "Lake")], "AreaID long, AreaName string")
    entries = spark.createDataFrame([(5, "KIOSK", 1, "mug ", 1, 2), (6, "Kiosk", 1, "Cup", 1, 2), (7, "Stand", 1, "Cup", 1, 2), (8, "stand", 1, "CUP", 3, 4), (9, " ", 1, "Cup", 1, 2),
                                     (10, "Stand", 9, "Cap", 1, 2), (11, "Stand", 1, "Cap", 0, 2), (12, "Stand", 1, "Cap", 3, 2)],
                                    "EntryID long, ShopName string, AreaID long, ItemName string, BuyPrice int, SellPrice int")
    out = load_goods(shops, items, area, entries)
    assert [r[:6] for r in rows(out["added"])] == [(6, 1, 2, "Kiosk", 1, "Cup"), (7, 3, 3, "Stand", 1, "Cup")]
    assert {r.EntryID: r.Reason for r in out["rejected"].collect()} == {9: "shop_name", 10: "unknown_area", 11: "buy_price", 12: "sell_price"}
    again = load_goods(out["retailplace"], out["retailitem"], area, entries)
    assert again["added"].count() == 0 and again["retailplace"].count() == 3
