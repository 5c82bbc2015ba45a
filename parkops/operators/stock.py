"""The stock movement feed: validation, pricing and the guarded stock replay.

Every sale, loss, restock and stock count arrives as one row of the movement
feed, ordered by ``seq``.  Replaying it per item against the opening stock
gives the stock ledger: restocks add, the four sale kinds subtract, a count
(``Adjust``) sets the balance, and a sale larger than the current balance is
rejected and consumes nothing.

The guard makes the replay a fold, not a running sum.  The plan avoids the
fold wherever it can:

* accepted counts reset the balance, so each item's feed splits into
  independent segments at its counts;
* in a segment whose all-accepted running balance never drops below zero,
  every row is accepted and the running sum *is* the ledger, computed with
  windows over blocks of the feed;
* only the rows of a segment from its first shortfall onwards need the fold.
  They are cut into short parts.  Each part is summarised as a step function
  from opening to closing stock, a short walk over these functions gives every
  part its opening stock, and then all parts are replayed side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parkops.functions.text import ci

SALE_KINDS = ("Normal", "Discount", "Damaged", "Stolen")
KINDS = SALE_KINDS + ("Restock", "Adjust")
_SALE_KEYS = [k.lower() for k in SALE_KINDS]
_KIND_KEYS = [k.lower() for k in KINDS]

LEDGER_COLUMNS = ["seq", "ItemID", "Kind", "Quantity", "Accepted", "Reason", "BalanceAfter"]


def distinct_movements(stock_movement: DataFrame) -> DataFrame:
    """One row per ``seq``: re-delivered copies are identical, so any copy stands."""
    return stock_movement.dropDuplicates(["seq"])


def _reason(known: F.Column) -> F.Column:
    kind = ci("Kind")
    q = F.col("Quantity")
    return (F.when(~known, F.lit("unknown_item"))
            .when(~kind.isin(_KIND_KEYS) | kind.isNull(), F.lit("unknown_kind"))
            .when(q.isNull() | (q < 0) | ((q == 0) & (kind != "adjust")), F.lit("bad_quantity")))


def movement_quarantine(stock_movement: DataFrame, retailitem: DataFrame) -> DataFrame:
    """Feed rows that are bad data, one per ``seq``, with the first reason that applies.

    One grouped pass over ``seq`` both counts the copies and keeps one of
    them; the item check is then a join against the item keys.
    """
    per_seq = stock_movement.groupBy("seq").agg(
        F.first(F.struct("ItemID", "Kind", "Quantity")).alias("_row"), F.count(F.lit(1)).alias("Copies"))
    items = retailitem.select("ItemID", F.lit(True).alias("_known"))
    checked = per_seq.select("seq", "Copies", "_row.*").join(items, "ItemID", "left")
    reason = F.coalesce(_reason(F.col("_known").isNotNull()),
                        F.when(F.col("Copies") > 1, F.lit("redelivered")))
    return checked.select("seq", reason.alias("Reason"), "Copies").filter(F.col("Reason").isNotNull())


MOVEMENT_QUARANTINE_SQL = """
WITH d AS (
  SELECT seq, any_value(ItemID) AS ItemID, any_value(lower(rtrim(Kind))) AS k, any_value(Quantity) AS q,
         COUNT(*) AS Copies
  FROM stock_movement GROUP BY seq),
r AS (
  SELECT seq, CAST(Copies AS BIGINT) AS Copies,
    CASE WHEN NOT EXISTS (SELECT 1 FROM retailitem i WHERE i.ItemID = d.ItemID) THEN 'unknown_item'
         WHEN k IS NULL OR k NOT IN ('normal','discount','damaged','stolen','restock','adjust') THEN 'unknown_kind'
         WHEN q IS NULL OR q < 0 OR (q = 0 AND k <> 'adjust') THEN 'bad_quantity'
         WHEN Copies > 1 THEN 'redelivered' END AS Reason
  FROM d)
SELECT seq, Reason, Copies FROM r WHERE Reason IS NOT NULL
"""



_PART = ["ItemID", "_seg", "_blk", "_no"]


def closing_steps(moves: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """How ``moves`` (code 1 adds, 2 takes if there is enough, else nothing; quantity) change any opening stock.

    Returns two arrays: from each opening stock in the first on, the change
    in the second holds.
    """
    start, change = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for code, quantity in moves:
        if code == 1:
            change += quantity
        elif code == 2:
            enough = quantity - change  # the opening stock from which on this can be taken
            split = np.flatnonzero((start < enough) & (enough < np.append(start[1:], np.iinfo(np.int64).max)))
            start, change = np.insert(start, split + 1, enough[split]), np.insert(change, split + 1, change[split])
            change[start + change >= quantity] -= quantity
    return start, change


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch.column("moves").to_pylist()
        steps = [closing_steps([(m["_op"], m["_q"]) for m in moves]) for moves in parts]
        starts, changes = (pa.array([step[i] for step in steps], pa.list_(pa.int64())) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _PART), pa.array([moves[0]["_before"] for moves in parts], pa.int64()), starts, changes], [*_PART, "_start", "starts", "changes"])


def _open_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The opening stock of each part; parts of a segment arrive in order, and only one balance is held."""
    current, balance = None, 0
    for batch in batches:
        opening = []
        for i, (item, seg, start) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("ItemID", "_seg", "_start")))):
            if (item, seg) != current:
                current, balance = (item, seg), start
            opening.append(balance)
            starts, changes = (batch.column(c)[i].values.to_numpy() for c in ("starts", "changes"))
            balance += int(changes[np.searchsorted(starts, balance, "right") - 1])
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _PART), pa.array(opening, pa.int64())], [*_PART, "_opening"])


def _replay(openings: pa.Array, parts: pa.Array) -> pa.Array:
    """Whether each movement of a part is accepted, else why not, and the balance after it."""
    results = []
    for balance, moves in zip(openings.to_pylist(), parts.to_pylist()):
        results.append([])
        for m in moves:
            reason = m["Reason"]
            if m["_op"] == 1:
                balance += m["_q"]
            elif m["_op"] == 2 and m["_q"] > balance:
                reason = "insufficient_stock"
            elif m["_op"] == 2:
                balance -= m["_q"]
            results[-1].append({"Accepted": reason is None, "Reason": reason, "BalanceAfter": balance})
    return pa.array(results, pa.list_(pa.struct([("Accepted", pa.bool_()), ("Reason", pa.string()), ("BalanceAfter", pa.int64())])))


def stock_ledger(stock_movement: DataFrame, retailitem: DataFrame, with_ts: bool = False,
                 block: int = 1 << 20, part_rows: int = 1000) -> DataFrame:
    """Replay the movement feed per item in ``seq`` order against opening stock.

    Returns one row per distinct ``seq`` with ``Accepted``, the first
    ``Reason`` that rejected it, and ``BalanceAfter`` (null for unknown
    items).  ``with_ts`` keeps the movement time for downstream notices.

    Plan: rows are hash-partitioned by ``(ItemID, seq block)`` so one item
    never lands in a single task.  Inside a block a window gives the
    cumulative change ``C`` and the latest count; a count of ``q`` at
    cumulative change ``C_a`` fixes every later balance (until the next
    count) at ``q - C_a + C``.  A small per-block table carries the
    cumulative change and the latest count offset across blocks.  The
    optimistic balance so found is exact up to the first row of a segment
    where it would go negative; rows from there on are replayed in parts of
    up to ``part_rows`` rows, so an item that stays short is spread over tasks.
    """
    items = retailitem.select("ItemID", F.col("Quantity").cast("bigint").alias("_opening"),
                              F.lit(True).alias("_known"))
    blk = F.floor(F.col("seq") / F.lit(block))
    # Copies of a seq share every column, hence the same (item, block): they
    # are dropped inside the partitioning the running windows use anyway.
    feed = (stock_movement.join(items, "ItemID", "left").withColumn("_blk", blk)
            .repartition("ItemID", "_blk"))
    first_copy = Window.partitionBy("ItemID", "_blk", "seq").orderBy("ts")
    feed = feed.withColumn("_copy", F.row_number().over(first_copy)).filter(F.col("_copy") == 1).drop("_copy")
    known = F.col("_known").isNotNull()
    v = (feed.withColumn("KindKey", ci("Kind")).withColumn("Reason", _reason(known))
         .withColumn("_known", known))
    valid = F.col("Reason").isNull()
    kind = F.col("KindKey")
    q = F.col("Quantity").cast("bigint")
    # Operation code: 0 no effect (rejected by validation), 1 add, 2 guarded take, 3 set.
    op = (F.when(~valid, F.lit(0)).when(kind == "restock", F.lit(1))
          .when(kind.isin(_SALE_KEYS), F.lit(2)).otherwise(F.lit(3)))
    delta = (F.when(~valid, F.lit(0)).when(kind == "restock", q)
             .when(kind.isin(_SALE_KEYS), -q).otherwise(F.lit(0)))
    rows = v.withColumn("_op", op).withColumn("_delta", delta.cast("bigint")).withColumn("_q", q)
    in_block = Window.partitionBy("ItemID", "_blk").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local_c = F.sum("_delta").over(in_block)
    rows = rows.withColumn("_c", local_c)
    count_mark = F.when(F.col("_op") == 3, F.struct(F.col("seq").alias("at"),
                                                    (F.col("_q") - F.col("_c")).alias("off")))
    rows = rows.withColumn("_cnt", F.max(count_mark).over(in_block))
    # Rows after a count in this block form local segments whose balance is
    # known without any carry: count quantity minus change up to the count,
    # plus change since.  Rows before the block's first count continue the
    # segment carried in from earlier blocks.
    local = F.col("_cnt").isNotNull()
    local_balance = F.col("_cnt.off") + F.col("_c")
    short_here = F.when(local & (local_balance < 0), F.col("seq"))
    # Running, in the block's seq order: the latest local shortfall and the
    # lowest change among the carried prefix rows.
    rows = (rows.withColumn("_negseq", F.max(short_here).over(in_block))
            .withColumn("_pmin_run", F.min(F.when(~local, F.col("_c"))).over(in_block)))
    # One row per (item, block): total change, last count, lowest change in
    # the carried prefix, and whether the segment open at block end ran short.
    blocks = rows.groupBy("ItemID", "_blk").agg(
        F.sum("_delta").alias("_net"), F.max(count_mark).alias("_last"),
        F.min(F.when(~local, F.col("_c"))).alias("_pmin"),
        F.max(short_here).alias("_negmax"), F.first("_opening", ignorenulls=True).alias("_open"))
    items_w = Window.partitionBy("ItemID").orderBy("_blk")
    earlier = items_w.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_carry_c", F.coalesce(F.sum("_net").over(earlier), F.lit(0)))
    # A count's offset is global once the change before its block is known.
    global_last = F.when(F.col("_last").isNotNull(), F.struct(
        F.col("_last.at").alias("at"), (F.col("_last.off") - F.col("_carry_c")).alias("off")))
    blocks = blocks.withColumn("_carry_cnt", F.max(global_last).over(earlier))
    base = F.coalesce(F.col("_carry_cnt.off"), F.col("_open"))
    has_count = F.col("_last").isNotNull()
    # Shortfall seen in the segment that is open at the end of each block.
    short = F.coalesce(F.when(has_count, F.col("_negmax") > F.col("_last.at"))
                       .otherwise(base + F.col("_carry_c") + F.col("_pmin") < 0), F.lit(False))
    blocks = (blocks.withColumn("_short", short.cast("int"))
              .withColumn("_grp", F.sum(has_count.cast("int")).over(
                  items_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    in_grp = Window.partitionBy("ItemID", "_grp").orderBy("_blk")
    blocks = (blocks.withColumn("_grp_short", F.max("_short").over(
                  in_grp.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
              .withColumn("_before_in_grp", F.max("_short").over(in_grp.rowsBetween(Window.unboundedPreceding, -1))))
    carried_short = F.when(has_count, F.lag("_grp_short").over(items_w)).otherwise(F.col("_before_in_grp"))
    blocks = blocks.withColumn("_carried_short", F.coalesce(carried_short, F.lit(0)) > 0)
    rows = rows.join(blocks.select("ItemID", "_blk", "_carry_c", "_carry_cnt", "_carried_short"), ["ItemID", "_blk"])
    cum = F.col("_carry_c") + F.col("_c")
    local_cnt = F.when(local, F.struct(
        F.col("_cnt.at").alias("at"), (F.col("_cnt.off") - F.col("_carry_c")).alias("off")))
    latest = F.coalesce(local_cnt, F.col("_carry_cnt"))
    bal = (rows.withColumn("_latest", latest)
           .withColumn("_seg", F.coalesce(F.col("_latest.at"), F.lit(-1)))
           .withColumn("_balance", F.coalesce(F.col("_latest.off"), F.col("_opening")) + cum))
    carried_base = F.coalesce(F.col("_carry_cnt.off"), F.col("_opening")) + F.col("_carry_c")
    safe = F.coalesce(F.when(local, F.col("_negseq").isNull() | (F.col("_negseq") < F.col("_cnt.at")))
                      .otherwise(~F.col("_carried_short") & (carried_base + F.col("_pmin_run") >= 0)), F.lit(True))

    bal = bal.withColumn("_safe", safe)
    shown = ["seq", "ItemID", "Kind", "Quantity", *["ts"] * with_ts]
    easy = bal.filter("_safe").select(*shown, F.col("Reason").isNull().alias("Accepted"), "Reason", F.col("_balance").alias("BalanceAfter"))

    nth = F.row_number().over(Window.partitionBy("ItemID", "_blk").orderBy("seq"))
    short = bal.withColumn("_no", F.floor(nth / part_rows)).filter(~F.col("_safe"))
    before = (F.col("_balance") - F.col("_delta")).alias("_before")  # right for the first move of a segment's first part
    move = F.struct("seq", "_op", "_q", before, "Reason", *[c for c in shown if c not in ("seq", "ItemID")])
    parts = short.groupBy(*_PART).agg(F.array_sort(F.collect_list(move)).alias("moves"))
    keys = ", ".join(f"{c} long" for c in _PART)
    steps = parts.mapInArrow(_summarise, f"{keys}, _start long, starts array<long>, changes array<long>")
    opened = (steps.repartition("ItemID", "_seg").sortWithinPartitions(*_PART).mapInArrow(_open_parts, f"{keys}, _opening long"))
    hard = parts.join(opened, _PART).select("ItemID", "_opening", "moves")
    replay = F.arrow_udf(_replay, "array<struct<Accepted: boolean, Reason: string, BalanceAfter: long>>")
    replayed = (hard.withColumn("results", replay(F.col("_opening"), F.col("moves")))
                .select("ItemID", F.explode(F.arrays_zip("moves", "results")).alias("row")))
    hard = replayed.select("ItemID", *[F.col(f"row.moves.{c}").alias(c) for c in shown if c != "ItemID"], "row.results.Accepted", "row.results.Reason",
                           "row.results.BalanceAfter")
    return easy.unionByName(hard).select(LEDGER_COLUMNS + ["ts"] * with_ts)


def stock_balances(stock_movement: DataFrame, retailitem: DataFrame) -> DataFrame:
    """Opening and closing stock per item with accepted and rejected movement counts."""
    ledger = stock_ledger(stock_movement, retailitem).filter(F.col("BalanceAfter").isNotNull())
    per_item = ledger.groupBy("ItemID").agg(
        F.max_by("BalanceAfter", "seq").alias("_closing"),
        F.count_if(F.col("Accepted")).alias("AcceptedMovements"),
        F.count_if(~F.col("Accepted")).alias("RejectedMovements"))
    out = retailitem.select("ItemID", F.col("Quantity").cast("bigint").alias("OpeningQuantity"),
                            "LowStockThreshold").join(per_item, "ItemID", "left")
    closing = F.coalesce(F.col("_closing"), F.col("OpeningQuantity"))
    return out.select("ItemID", "OpeningQuantity", closing.alias("ClosingQuantity"),
                      F.coalesce("AcceptedMovements", F.lit(0)).cast("bigint").alias("AcceptedMovements"),
                      F.coalesce("RejectedMovements", F.lit(0)).cast("bigint").alias("RejectedMovements"),
                      (closing <= F.col("LowStockThreshold")).alias("LowStock"))


def low_stock_notifications(stock_movement: DataFrame, retailitem: DataFrame,
                            retailplace: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """A notice after every accepted sale or count that leaves an item at or under its threshold."""
    if ledger is None:
        ledger = stock_ledger(stock_movement, retailitem, with_ts=True)
    items = retailitem.select("ItemID", "ItemName", "LowStockThreshold", "RetailID")
    stores = retailplace.select("RetailID", "AreaID")
    hits = (ledger.filter(F.col("Accepted") & ci("Kind").isin(_SALE_KEYS + ["adjust"]))
            .join(items, "ItemID")
            .filter(F.col("BalanceAfter") <= F.col("LowStockThreshold")))
    return (hits.join(stores, "RetailID", "left")
            .select("seq", "ItemID", "AreaID", "Kind",
                    F.concat(F.col("ItemName"), F.lit(" has "), F.col("BalanceAfter").cast("string"),
                             F.lit(" units left.")).alias("Message"),
                    F.col("ts").alias("CreatedAt")))


def price_movements(stock_movement: DataFrame, retailitem: DataFrame) -> DataFrame:
    """Sale movements as priced sale-log rows at the item's current prices.

    Normal sells at the sell price, Discount at the discount price (else the
    sell price), Damaged and Stolen at 0.  Rows without a visitor are staff
    entries and log against visitor 1.  Stock is not checked here.
    """
    kind = ci("Kind")
    items = retailitem.select("ItemID", "SellPrice", "DiscountPrice")
    sales = (distinct_movements(stock_movement)
             .filter(kind.isin(_SALE_KEYS) & (F.col("Quantity") > 0))
             .join(items, "ItemID"))
    return priced_sales(sales)


def priced_sales(sales: DataFrame) -> DataFrame:
    """Price movement rows that already carry the item's ``SellPrice`` and ``DiscountPrice``."""
    kind = ci("Kind")
    canonical = F.when(kind == "normal", "Normal").when(kind == "discount", "Discount") \
        .when(kind == "damaged", "Damaged").when(kind == "stolen", "Stolen")
    price = (F.when(kind == "normal", F.col("SellPrice"))
             .when(kind == "discount", F.coalesce("DiscountPrice", "SellPrice"))
             .otherwise(F.lit(0))).cast("decimal(10,2)")
    return sales.select(
        "seq", "ItemID", F.coalesce("VisitorID", F.lit(1)).cast("bigint").alias("VisitorID"),
        F.to_date("ts").alias("Date"), F.date_format("ts", "HH:mm:ss").alias("Time"),
        canonical.alias("Type"), price.alias("Price"), "Quantity",
        (price * F.col("Quantity")).cast("decimal(12,2)").alias("TotalCost"))


PRICE_MOVEMENTS_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM stock_movement ORDER BY seq),
s AS (SELECT d.*, lower(rtrim(d.Kind)) AS k, i.SellPrice, i.DiscountPrice FROM d JOIN retailitem i USING (ItemID)
      WHERE lower(rtrim(d.Kind)) IN ('normal','discount','damaged','stolen') AND d.Quantity > 0),
p AS (SELECT *, CAST(CASE k WHEN 'normal' THEN SellPrice WHEN 'discount' THEN COALESCE(DiscountPrice, SellPrice) ELSE 0 END AS DECIMAL(10,2)) AS Price FROM s)
SELECT seq, ItemID, CAST(COALESCE(VisitorID, 1) AS BIGINT) AS VisitorID, CAST(ts AS DATE) AS Date,
       strftime(ts, '%H:%M:%S') AS Time,
       CASE k WHEN 'normal' THEN 'Normal' WHEN 'discount' THEN 'Discount' WHEN 'damaged' THEN 'Damaged' ELSE 'Stolen' END AS Type,
       Price, Quantity, CAST(Price * Quantity AS DECIMAL(12,2)) AS TotalCost
FROM p
"""


def restock_history(stock_movement: DataFrame, retailitem: DataFrame, retailplace: DataFrame) -> DataFrame:
    """Restock movements costed at the item's buy price, with item and store."""
    items = retailitem.select("ItemID", "ItemName", "BuyPrice", "RetailID")
    stores = retailplace.select("RetailID", "RetailName", "AreaID")
    rows = (distinct_movements(stock_movement)
            .filter((ci("Kind") == "restock") & (F.col("Quantity") > 0))
            .join(items, "ItemID").join(stores, "RetailID"))
    return rows.select("seq", "ts", "ItemID", "ItemName", "RetailID", "RetailName", "AreaID",
                       "Quantity", (F.col("BuyPrice") * F.col("Quantity")).cast("decimal(20,2)").alias("Cost"))


RESTOCK_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM stock_movement ORDER BY seq)
SELECT d.seq, d.ts, d.ItemID, i.ItemName, p.RetailID, p.RetailName, p.AreaID, d.Quantity,
       CAST(i.BuyPrice * d.Quantity AS DECIMAL(20,2)) AS Cost
FROM d JOIN retailitem i USING (ItemID) JOIN retailplace p ON p.RetailID = i.RetailID
WHERE lower(rtrim(d.Kind)) = 'restock' AND d.Quantity > 0
"""


# Independent statement of the replay: a recursive walk over each item's
# movements in seq order, one row per step.
_REPLAY_CTE = """
WITH RECURSIVE d AS (SELECT DISTINCT ON (seq) * FROM stock_movement ORDER BY seq),
v AS (
  SELECT d.seq, d.ItemID, d.Kind, d.Quantity, d.ts, lower(rtrim(d.Kind)) AS k, CAST(i.Quantity AS BIGINT) AS opening,
         i.ItemID IS NOT NULL AS known,
         CASE WHEN i.ItemID IS NULL THEN 'unknown_item'
              WHEN lower(rtrim(d.Kind)) IS NULL
                   OR lower(rtrim(d.Kind)) NOT IN ('normal','discount','damaged','stolen','restock','adjust') THEN 'unknown_kind'
              WHEN d.Quantity IS NULL OR d.Quantity < 0 OR (d.Quantity = 0 AND lower(rtrim(d.Kind)) <> 'adjust')
                   THEN 'bad_quantity' END AS reason
  FROM d LEFT JOIN retailitem i ON i.ItemID = d.ItemID),
n AS (SELECT *, row_number() OVER (PARTITION BY ItemID ORDER BY seq) AS rn FROM v WHERE known),
r AS (
  SELECT ItemID, rn, seq,
         CASE WHEN reason IS NOT NULL THEN false WHEN k IN ('normal','discount','damaged','stolen') AND Quantity > opening
              THEN false ELSE true END AS ok,
         CASE WHEN reason IS NOT NULL THEN reason WHEN k IN ('normal','discount','damaged','stolen') AND Quantity > opening
              THEN 'insufficient_stock' END AS why,
         CASE WHEN reason IS NOT NULL THEN opening WHEN k = 'restock' THEN opening + Quantity WHEN k = 'adjust' THEN Quantity
              WHEN Quantity > opening THEN opening ELSE opening - Quantity END AS bal
  FROM n WHERE rn = 1
  UNION ALL
  SELECT n.ItemID, n.rn, n.seq,
         CASE WHEN n.reason IS NOT NULL THEN false WHEN n.k IN ('normal','discount','damaged','stolen') AND n.Quantity > r.bal
              THEN false ELSE true END,
         CASE WHEN n.reason IS NOT NULL THEN n.reason WHEN n.k IN ('normal','discount','damaged','stolen') AND n.Quantity > r.bal
              THEN 'insufficient_stock' END,
         CASE WHEN n.reason IS NOT NULL THEN r.bal WHEN n.k = 'restock' THEN r.bal + n.Quantity WHEN n.k = 'adjust' THEN n.Quantity
              WHEN n.Quantity > r.bal THEN r.bal ELSE r.bal - n.Quantity END
  FROM r JOIN n ON n.ItemID = r.ItemID AND n.rn = r.rn + 1),
ledger AS (
  SELECT v.seq, v.ItemID, v.Kind, v.Quantity, r.ok AS Accepted, r.why AS Reason, r.bal AS BalanceAfter, v.ts
  FROM r JOIN v ON v.seq = r.seq
  UNION ALL
  SELECT seq, ItemID, Kind, Quantity, false, reason, CAST(NULL AS BIGINT), ts FROM v WHERE NOT known)
"""

STOCK_LEDGER_SQL = _REPLAY_CTE + """
SELECT seq, ItemID, Kind, Quantity, Accepted, Reason, BalanceAfter FROM ledger
"""

STOCK_BALANCES_SQL = _REPLAY_CTE + """
, per AS (SELECT ItemID, arg_max(BalanceAfter, seq) AS closing, COUNT(*) FILTER (WHERE Accepted) AS a,
                 COUNT(*) FILTER (WHERE NOT Accepted) AS rj FROM ledger WHERE BalanceAfter IS NOT NULL GROUP BY ItemID)
SELECT i.ItemID, CAST(i.Quantity AS BIGINT) AS OpeningQuantity, COALESCE(per.closing, i.Quantity) AS ClosingQuantity,
       CAST(COALESCE(per.a, 0) AS BIGINT) AS AcceptedMovements, CAST(COALESCE(per.rj, 0) AS BIGINT) AS RejectedMovements,
       COALESCE(per.closing, i.Quantity) <= i.LowStockThreshold AS LowStock
FROM retailitem i LEFT JOIN per ON per.ItemID = i.ItemID
"""

LOW_STOCK_NOTIFICATIONS_SQL = _REPLAY_CTE + """
SELECT l.seq, l.ItemID, p.AreaID, l.Kind, i.ItemName || ' has ' || CAST(l.BalanceAfter AS VARCHAR) || ' units left.' AS Message,
       l.ts AS CreatedAt
FROM ledger l JOIN retailitem i ON i.ItemID = l.ItemID LEFT JOIN retailplace p ON p.RetailID = i.RetailID
WHERE l.Accepted AND lower(rtrim(l.Kind)) IN ('normal','discount','damaged','stolen','adjust')
  AND l.BalanceAfter <= i.LowStockThreshold
"""

SETTLED_ITEMS_SQL = _REPLAY_CTE + """
, closing AS (SELECT ItemID, arg_max(BalanceAfter, seq) AS q FROM ledger WHERE BalanceAfter IS NOT NULL GROUP BY ItemID)
SELECT i.ItemID, i.ItemName, i.BuyPrice, i.SellPrice, i.DiscountPrice, COALESCE(c.q, CAST(i.Quantity AS BIGINT)) AS Quantity,
       i.LowStockThreshold, i.IsActive, i.RetailID
FROM retailitem i LEFT JOIN closing c ON c.ItemID = i.ItemID
"""

STOCK_NOTICE_LISTING_SQL = _REPLAY_CTE + """
, notice AS (
  SELECT l.seq, l.ItemID, p.AreaID, l.Kind, i.ItemName || ' has ' || CAST(l.BalanceAfter AS VARCHAR) || ' units left.' AS Message,
         l.ts AS CreatedAt
  FROM ledger l JOIN retailitem i ON i.ItemID = l.ItemID LEFT JOIN retailplace p ON p.RetailID = i.RetailID
  WHERE l.Accepted AND lower(rtrim(l.Kind)) IN ('normal','discount','damaged','stolen','adjust')
    AND l.BalanceAfter <= i.LowStockThreshold)
SELECT x.seq, x.ItemID, i.ItemName, i.RetailID, p.RetailName, x.AreaID,
       (SELECT arg_min(Name, EmployeeID) FROM employee e WHERE e.AreaID = x.AreaID AND EmployeeID IN (SELECT ManagerID FROM employee)) AS ManagerName, x.Kind,
       x.Message, x.CreatedAt
FROM notice x LEFT JOIN retailitem i ON i.ItemID = x.ItemID LEFT JOIN retailplace p ON p.RetailID = i.RetailID
ORDER BY x.CreatedAt DESC, x.seq DESC LIMIT 100
"""
