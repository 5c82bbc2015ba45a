import pandas as pd
import pytest

from parkops.operators import stock
from parkops.plans import stock_jobs
from parkops.sources.tables import Tables
from tests.conftest import duck_for
from tests.oracle import assert_same

SALES = ("normal", "discount", "damaged", "stolen")


def replay(tables_dir):
    """Row-at-a-time model of the stock guard, the specification the plan must meet."""
    feed = (pd.read_parquet(f"{tables_dir}/stock_movement.parquet")
            .drop_duplicates("seq").sort_values("seq"))
    items = pd.read_parquet(f"{tables_dir}/retailitem.parquet")
    balance = dict(zip(items.ItemID, items.Quantity.astype("int64")))
    out = {}
    for r in feed.itertuples():
        kind = r.Kind.rstrip(" ").lower() if isinstance(r.Kind, str) else None
        if r.ItemID not in balance:
            out[r.seq] = (False, "unknown_item", None)
            continue
        if kind not in SALES + ("restock", "adjust"):
            out[r.seq] = (False, "unknown_kind", balance[r.ItemID])
            continue
        q = r.Quantity
        if pd.isna(q) or q < 0 or (q == 0 and kind != "adjust"):
            out[r.seq] = (False, "bad_quantity", balance[r.ItemID])
            continue
        q = int(q)
        if kind == "restock":
            balance[r.ItemID] += q
        elif kind == "adjust":
            balance[r.ItemID] = q
        elif q > balance[r.ItemID]:
            out[r.seq] = (False, "insufficient_stock", balance[r.ItemID])
            continue
        else:
            balance[r.ItemID] -= q
        out[r.seq] = (True, None, balance[r.ItemID])
    return out, balance


@pytest.mark.parametrize("folder,block", [("sf0.001", 1 << 20), ("odd", 1 << 20), ("odd", 50)])
def test_ledger_equals_sequential_replay(spark, data_root, folder, block):
    tables_dir = f"{data_root}/{folder}"
    t = Tables(spark, tables_dir)
    got = stock.stock_ledger(t.stock_movement, t.retailitem, block=block).toPandas()
    expected, _ = replay(tables_dir)
    assert len(got) == len(expected) == got.seq.nunique()
    for r in got.itertuples():
        reason = r.Reason if isinstance(r.Reason, str) else None
        bal = None if pd.isna(r.BalanceAfter) else int(r.BalanceAfter)
        assert (bool(r.Accepted), reason, bal) == expected[r.seq], r.seq
    assert (got.BalanceAfter.dropna() >= 0).all()


def test_balances_close_at_last_ledger_row(spark, data_root):
    tables_dir = f"{data_root}/odd"
    t = Tables(spark, tables_dir)
    got = stock.stock_balances(t.stock_movement, t.retailitem).toPandas()
    _, closing = replay(tables_dir)
    assert len(got) == t.retailitem.count()
    for r in got.itertuples():
        assert r.ClosingQuantity == closing[r.ItemID]
        assert r.LowStock == (r.ClosingQuantity <= t.retailitem.filter(f"ItemID = {r.ItemID}").first().LowStockThreshold)


def test_guard_on_hand_built_feed(spark):
    items = spark.createDataFrame(
        [(1, "Mug", 5, 2, 10)], "ItemID long, ItemName string, Quantity int, LowStockThreshold int, RetailID long")
    feed = spark.createDataFrame(
        [(1, "2025-01-01 10:00:00", 1, "Normal", 4, None),
         (2, "2025-01-01 10:01:00", 1, "normal ", 3, None),      # exceeds the 1 left: rejected
         (2, "2025-01-01 10:01:00", 1, "normal ", 3, None),      # re-delivered copy
         (3, "2025-01-01 10:02:00", 1, "Restock", 6, None),
         (4, "2025-01-01 10:03:00", 1, "Refund", 1, None),
         (5, "2025-01-01 10:04:00", 1, "Adjust", 0, None),
         (6, "2025-01-01 10:05:00", 1, "Stolen", 0, None),
         (7, "2025-01-01 10:06:00", 9, "Normal", 1, None)],
        "seq long, ts string, ItemID long, Kind string, Quantity int, VisitorID long",
    ).withColumn("ts", __import__("pyspark.sql.functions", fromlist=["x"]).to_timestamp_ntz("ts"))
    got = {r.seq: (r.Accepted, r.Reason, r.BalanceAfter)
           for r in stock.stock_ledger(feed, items).collect()}
    assert got == {1: (True, None, 1), 2: (False, "insufficient_stock", 1), 3: (True, None, 7),
                   4: (False, "unknown_kind", 7), 5: (True, None, 0), 6: (False, "bad_quantity", 0),
                   7: (False, "unknown_item", None)}


CASES = [
    (stock_jobs.run_movement_quarantine, stock.MOVEMENT_QUARANTINE_SQL),
    (stock_jobs.run_price_movements, stock.PRICE_MOVEMENTS_SQL),
    (stock_jobs.run_restock_history, stock.RESTOCK_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_independent_sql(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root}/{folder}"
    assert_same(job(spark, tables_dir), duck_for(tables_dir), sql)


def test_notices_follow_ledger(spark, data_root):
    tables_dir = f"{data_root}/odd"
    notes = stock_jobs.run_low_stock_notifications(spark, tables_dir).toPandas()
    ledger, _ = replay(tables_dir)
    items = pd.read_parquet(f"{tables_dir}/retailitem.parquet").set_index("ItemID")
    feed = pd.read_parquet(f"{tables_dir}/stock_movement.parquet").drop_duplicates("seq").set_index("seq")
    expected = set()
    for seq, (ok, _, bal) in ledger.items():
        kind = feed.loc[seq, "Kind"].rstrip(" ").lower()
        item = feed.loc[seq, "ItemID"]
        if ok and kind != "restock" and bal <= items.loc[item, "LowStockThreshold"]:
            expected.add((seq, f"{items.loc[item, 'ItemName']} has {bal} units left."))
    assert set(zip(notes.seq, notes.Message)) == expected


def test_settlement_publishes_closing_stock(spark, data_root, scratch_dir):
    import os

    from parkops.sources import publish
    tables_dir = f"{data_root}/odd"
    root = os.path.join(scratch_dir, "settle")
    items = stock_jobs.settle_stock_movements(spark, tables_dir, root)
    _, closing = replay(tables_dir)
    got = {r.ItemID: r.Quantity for r in items.collect()}
    assert got == closing
    appended = publish.read_published(spark, root, "sale_log_appends")
    accepted_sales = sum(1 for ok, _, _ in replay(tables_dir)[0].values() if ok) - \
        publish.read_published(spark, root, "restock_log").count() - \
        publish.read_published(spark, root, "ledger").filter(
            "Accepted AND lower(rtrim(Kind)) = 'adjust'").count()
    assert appended.count() == accepted_sales
    ids = sorted(r.TransactionID for r in appended.select("TransactionID").collect())
    start = pd.read_parquet(f"{tables_dir}/transactionlog.parquet").TransactionID.max()
    assert ids == list(range(start + 1, start + 1 + len(ids)))
    # a second run commits a new, identical version
    again = stock_jobs.settle_stock_movements(spark, tables_dir, root)
    assert sorted(again.collect()) == sorted(items.collect())


SQL_CASES = [
    (stock_jobs.run_stock_ledger, stock.STOCK_LEDGER_SQL),
    (stock_jobs.run_stock_balances, stock.STOCK_BALANCES_SQL),
    (stock_jobs.run_low_stock_notifications, stock.LOW_STOCK_NOTIFICATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_recursive_sql(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root}/{folder}"
    assert_same(job(spark, tables_dir), duck_for(tables_dir), sql)


def _model(feed, opening):
    balance = dict(opening)
    out = {}
    for seq, item, kind, qty in sorted(feed):
        k = kind.rstrip(" ").lower()
        if item not in balance:
            out[seq] = (False, "unknown_item", None)
        elif k not in SALES + ("restock", "adjust"):
            out[seq] = (False, "unknown_kind", balance[item])
        elif qty is None or qty < 0 or (qty == 0 and k != "adjust"):
            out[seq] = (False, "bad_quantity", balance[item])
        elif k == "restock":
            balance[item] += qty
            out[seq] = (True, None, balance[item])
        elif k == "adjust":
            balance[item] = qty
            out[seq] = (True, None, qty)
        elif qty > balance[item]:
            out[seq] = (False, "insufficient_stock", balance[item])
        else:
            balance[item] -= qty
            out[seq] = (True, None, balance[item])
    return out


@pytest.mark.parametrize("seed,block", [(1, 5), (2, 17), (3, 1), (4, 64)])
def test_random_feeds_with_small_blocks(spark, seed, block):
    import datetime as dt
    import random
    rng = random.Random(seed)
    opening = {1: 3, 2: 0, 3: 10}
    kinds = ["Normal", "Discount", "Damaged", "Stolen", "Restock", "Adjust", "Refund", "normal "]
    feed = []
    for seq in range(1, 400):
        kind = rng.choices(kinds, weights=[6, 2, 1, 1, 3, 1, 1, 1])[0]
        qty = rng.choice([None, -1, 0] + list(range(1, 8)) * 3)
        feed.append((seq, rng.choice([1, 2, 3, 9]), kind, qty))
    items = spark.createDataFrame([(k, v) for k, v in opening.items()], "ItemID long, Quantity int")
    df = spark.createDataFrame([(s, dt.datetime(2026, 1, 1), i, k, q) for s, i, k, q in feed],
                               "seq long, ts timestamp_ntz, ItemID long, Kind string, Quantity int")
    got = {r.seq: (r.Accepted, r.Reason, r.BalanceAfter) for r in stock.stock_ledger(df, items, block=block).collect()}
    assert got == _model(feed, opening)


@pytest.mark.parametrize("seed", range(5))
def test_steps_give_the_closing_stock_of_any_opening(seed):
    import random

    import numpy as np
    rng = random.Random(seed)
    moves = [(rng.choice([0, 1, 2, 2, 2]), rng.randint(1, 9)) for _ in range(60)]
    starts, changes = stock.closing_steps(moves)
    for opening in range(250):
        balance = opening
        for code, quantity in moves:
            balance += quantity if code == 1 else -quantity if code == 2 and quantity <= balance else 0
        assert opening + changes[np.searchsorted(starts, opening, "right") - 1] == balance


def test_item_that_stays_short_is_replayed_in_parts(spark):
    import datetime as dt
    feed = [(seq, 1, "Restock" if seq % 5 == 0 else "Normal", seq * 7 % 6 + 1) for seq in range(1, 500)]
    items = spark.createDataFrame([(1, 2)], "ItemID long, Quantity int")
    rows = spark.createDataFrame([(s, dt.datetime(2026, 1, 1), i, k, q) for s, i, k, q in feed], "seq long, ts timestamp_ntz, ItemID long, Kind string, Quantity int")
    for part_rows, block in ((10, 1 << 20), (3, 40)):
        got = {r.seq: (r.Accepted, r.Reason, r.BalanceAfter) for r in stock.stock_ledger(rows, items, block=block, part_rows=part_rows).collect()}
        assert got == _model(feed, {1: 2})
