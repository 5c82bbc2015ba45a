from decimal import Decimal

import pytest

from parkops.operators import bookings


def test_cart_fold_clamps_and_restarts(spark):
    rows = [("c", 1, 1, "add", 2), ("c", 1, 2, "decrement", None), ("c", 1, 3, "decrement", None),
            ("c", 1, 4, "decrement", None), ("c", 1, 5, "add", 1), ("c", 2, 1, "add", 3), ("c", 2, 2, "remove", None),
            ("c", 3, 1, "add", 2), ("c", 3, 2, "remove", None), ("c", 3, 3, "add", 4), ("c", 3, 4, "decrement", None)]
    df = spark.createDataFrame([(a, b, c, d, e, Decimal("2.50")) for a, b, c, d, e in rows],
                               "CartID string, ItemID long, seq long, Action string, Quantity int, UnitPrice decimal(10,2)")
    got = {r.ItemID: (r.Quantity, r.LineTotal, r.CartTotal) for r in bookings.cart_totals(df).collect()}
    assert got == {1: (1, Decimal("2.50"), Decimal("10.00")), 3: (3, Decimal("7.50"), Decimal("10.00"))}


def brute_force(events):
    q = {}
    for cart, item, _, action, qty in sorted(events, key=lambda e: (e[0], e[1], e[2])):
        cur = q.get((cart, item), 0)
        if action == "add":
            cur += qty or 1
        elif action == "decrement":
            cur = max(cur - 1, 0)
        else:
            cur = 0
        q[(cart, item)] = cur
    return {k: v for k, v in q.items() if v > 0}


@pytest.mark.parametrize("block", [1 << 16, 3, 1])
def test_cart_fold_matches_brute_force(spark, block):
    import random
    rng = random.Random(7)
    events = [("c%d" % rng.randint(0, 3), rng.randint(1, 4), i, rng.choice(["add", "add", "decrement", "remove"]),
               rng.randint(1, 3)) for i in range(400)]
    df = spark.createDataFrame([e + (Decimal("1.00"),) for e in events],
                               "CartID string, ItemID long, seq long, Action string, Quantity int, UnitPrice decimal(10,2)")
    got = {(r.CartID, r.ItemID): r.Quantity for r in bookings.cart_totals(df, block=block).collect()}
    assert got == brute_force(events)
