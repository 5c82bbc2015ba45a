import datetime as dt

from parkops.operators import changes
from parkops.sources.views import register_views


def test_append_update_delete(spark):
    table = spark.createDataFrame([(1, "a", 5, None), (2, "b", 6, 9)], "K long, Name string, V int, Owner long")
    rows = spark.createDataFrame([(1, None, "c"), (2, 10, "d"), (3, 2, "taken"), (4, 10, "taken")], "seq long, K long, Name string")
    out = changes.append_rows(table, rows, "K", {"V": 0})
    assert sorted(tuple(r) for r in out["table"].collect()) == [
        (1, "a", 5, None), (2, "b", 6, 9), (10, "d", 0, None), (11, "c", 0, None)]
    assert sorted(tuple(r) for r in out["rejected"].collect()) == [(3, 2, "key_exists"), (4, 10, "key_exists")]
    patches = spark.createDataFrame([(1, 2, "V", "7", 9), (2, 2, "V", None, 9), (3, 1, "V", "1", 4), (4, 2, "Name", "z", 9)],
                                    "seq long, K long, Column string, Value string, Owner long")
    upd = changes.update_rows(table, patches, "K", ["V"], owner_col="Owner")
    assert sorted(tuple(r) for r in upd.collect()) == [(1, "a", 5, None), (2, "b", None, 9)]
    child = spark.createDataFrame([(100, 1), (101, 2)], "C long, K long")
    blocker = spark.createDataFrame([(200, 2)], "S long, K long")
    res = changes.delete_rows(table, spark.createDataFrame([(1,), (2,)], "K long"), "K",
                              [("child", child, "K", "cascade"), ("sales", blocker, "K", "restrict")])
    assert [r.K for r in res["table"].collect()] == [2]
    assert [r.C for r in res["child"].collect()] == [101]
    assert {r.K: r.Deleted for r in res["outcome"].collect()} == {1: True, 2: False}


def test_views_answer_sql(spark, data_root):
    names = register_views(spark, f"{data_root}/odd", "2026-06-30")
    assert "retailprofit" in names
    n = spark.sql("SELECT COUNT(*) AS n FROM ticketstatus WHERE IsExpired").first().n
    direct = spark.read.parquet(f"{data_root}/odd/ticket.parquet").filter("ExpiryDate < DATE'2026-06-30'").count()
    assert n == direct
    assert spark.sql("SELECT COUNT(*) FROM activemaintenancealerts").first()[0] >= 0


def test_access_revocation(spark):
    staff = spark.createDataFrame([(1, False, None), (2, True, dt.datetime(2026, 1, 1))],
                                  "EmployeeID long, AccessRevoked boolean, AccessRevokedAt timestamp_ntz")
    chg = spark.createDataFrame([(1, 1, True), (2, 2, False), (3, 1, True)], "seq long, EmployeeID long, Revoked boolean")
    got = {r.EmployeeID: (r.AccessRevoked, r.AccessRevokedAt)
           for r in changes.set_access(staff, chg, "2026-06-30 12:00:00").collect()}
    assert got == {1: (True, dt.datetime(2026, 6, 30, 12)), 2: (False, None)}
