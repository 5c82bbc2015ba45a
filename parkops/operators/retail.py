"""Retail reports: profit, sales, losses and inventory.

Facts (the sale log) are aggregated per item before they meet the item and
store dimensions.  Item prices and stores are per-item constants, so the
per-item partial aggregate carries every measure the reports need and the
joins only see one row per item instead of every sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkops.functions.text import ci, ci_in, like_contains, strip_ws
from parkops.operators.common import SUM_MONEY, as_date, count_if, margin_pct, sum_or_zero
from parkops.operators.keys import dense_rank_desc

SALE_TYPES = ("Normal", "Discount")
LOSS_TYPES = ("Damaged", "Stolen")


def _stores(stores: DataFrame, area=None, store=None) -> DataFrame:
    s = stores.select("RetailID", "RetailName", "AreaID")
    if area is not None:
        s = s.filter(F.col("AreaID") == area)
    if store is not None:
        s = s.filter(F.col("RetailID") == store)
    return s


def _items_with_store(items: DataFrame, stores: DataFrame, area=None, store=None) -> DataFrame:
    return (items.select("ItemID", "ItemName", "BuyPrice", "RetailID")
            .join(_stores(stores, area, store), "RetailID"))


def _in_range(tx: DataFrame, start, end) -> DataFrame:
    out = tx
    if start is not None:
        out = out.filter(F.col("Date") >= as_date(start))
    if end is not None:
        out = out.filter(F.col("Date") <= as_date(end))
    return out


def profit_report(transactionlog: DataFrame, retailitem: DataFrame, retailplace: DataFrame,
                  start, end, area=None, store=None) -> DataFrame:
    """Per store and item: units, revenue, cost of goods, losses, profit and margin.

    Normal and Discount rows are sales; Damaged and Stolen rows count as lost
    units.  Cost of goods uses the item's current buy price.  The margin is 0
    when there is no revenue.
    """
    t = ci("Type")
    per_item = (_in_range(transactionlog, start, end)
                .groupBy("ItemID")
                .agg(F.coalesce(F.sum(F.when(t.isin("normal", "discount"), F.col("Quantity"))), F.lit(0)).cast("bigint").alias("UnitsSold"),
                     sum_or_zero(F.when(t.isin("normal", "discount"), F.col("TotalCost"))).alias("Revenue"),
                     count_if(t == "discount").alias("DiscountTransactions"),
                     F.coalesce(F.sum(F.when(t == "damaged", F.col("Quantity"))), F.lit(0)).cast("bigint").alias("DamagedCount"),
                     F.coalesce(F.sum(F.when(t == "stolen", F.col("Quantity"))), F.lit(0)).cast("bigint").alias("StolenCount")))
    joined = per_item.join(_items_with_store(retailitem, retailplace, area, store), "ItemID")
    cogs = (F.col("BuyPrice") * F.col("UnitsSold")).cast(SUM_MONEY)
    return (joined
            .withColumn("COGS", cogs)
            .withColumn("GrossProfit", (F.col("Revenue") - F.col("COGS")).cast(SUM_MONEY))
            .withColumn("GrossMarginPct", margin_pct(F.col("GrossProfit"), F.col("Revenue"), zero_value=0))
            .select("RetailID", "RetailName", "ItemID", "ItemName", "UnitsSold", "Revenue", "COGS",
                    "DiscountTransactions", "DamagedCount", "StolenCount", "GrossProfit",
                    "GrossMarginPct"))


def _half_up_sql(num: str, den: str, unit: str) -> str:
    """DuckDB text for ``num / den`` rounded half away from zero, in steps of ``unit``.

    Integer arithmetic keeps ties exact (DuckDB divides decimals in floating point).
    """
    return (f"CAST(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))) "
            f"AS DECIMAL(38,0)) * {unit}")


_MARGIN_SQL = _half_up_sql("CAST((Revenue - COGS) * 100 AS HUGEINT) * 10000", "CAST(Revenue * 100 AS HUGEINT)", "0.01")

PROFIT_REPORT_SQL = """
WITH t AS (
  SELECT ItemID, lower(rtrim(Type)) AS k, Quantity, TotalCost
  FROM transactionlog WHERE Date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'),
a AS (
  SELECT p.RetailID, p.RetailName, i.ItemID, i.ItemName,
         CAST(COALESCE(SUM(CASE WHEN k IN ('normal','discount') THEN t.Quantity END), 0) AS BIGINT) AS UnitsSold,
         CAST(COALESCE(SUM(CASE WHEN k IN ('normal','discount') THEN t.TotalCost END), 0) AS DECIMAL(38,2)) AS Revenue,
         CAST(COALESCE(SUM(CASE WHEN k IN ('normal','discount') THEN i.BuyPrice * t.Quantity END), 0) AS DECIMAL(38,2)) AS COGS,
         CAST(COUNT(*) FILTER (WHERE k = 'discount') AS BIGINT) AS DiscountTransactions,
         CAST(COALESCE(SUM(CASE WHEN k = 'damaged' THEN t.Quantity END), 0) AS BIGINT) AS DamagedCount,
         CAST(COALESCE(SUM(CASE WHEN k = 'stolen' THEN t.Quantity END), 0) AS BIGINT) AS StolenCount
  FROM t JOIN retailitem i ON i.ItemID = t.ItemID JOIN retailplace p ON p.RetailID = i.RetailID
  GROUP BY ALL)
SELECT *, CAST(Revenue - COGS AS DECIMAL(38,2)) AS GrossProfit,
       CAST(CASE WHEN Revenue = 0 THEN 0 ELSE """ + _MARGIN_SQL + """ END AS DECIMAL(38,2)) AS GrossMarginPct
FROM a
"""


def _sales_only(transactionlog: DataFrame) -> DataFrame:
    return transactionlog.filter(ci_in("Type", SALE_TYPES))


def _sales_measures() -> list:
    return [F.sum("Quantity").cast("bigint").alias("UnitsSold"),
            F.sum("TotalCost").cast(SUM_MONEY).alias("Revenue"),
            count_if(ci("Type") == "discount").alias("DiscountTransactions")]


def _with_profit(df: DataFrame) -> DataFrame:
    return (df.withColumn("COGS", (F.col("BuyPrice") * F.col("UnitsSold")).cast(SUM_MONEY))
            .withColumn("GrossProfit", (F.col("Revenue") - F.col("COGS")).cast(SUM_MONEY))
            .withColumn("GrossMarginPct", margin_pct(F.col("GrossProfit"), F.col("Revenue"))))


def daily_profit(transactionlog: DataFrame, retailitem: DataFrame, retailplace: DataFrame) -> DataFrame:
    """Sales-only profit per store, item, area and day (the stored profit view).

    Loss rows are excluded before grouping; the margin is null at zero revenue.
    """
    per_day = (_sales_only(transactionlog)
               .groupBy("ItemID", "Date").agg(*_sales_measures()))
    joined = per_day.join(_items_with_store(retailitem, retailplace), "ItemID")
    return (_with_profit(joined)
            .select("RetailID", "RetailName", "ItemID", "ItemName", "AreaID", "Date", "UnitsSold",
                    "Revenue", "COGS", "GrossProfit", "GrossMarginPct", "DiscountTransactions"))


DAILY_PROFIT_SQL = """
WITH a AS (
SELECT p.RetailID, p.RetailName, i.ItemID, i.ItemName, p.AreaID, t.Date,
       CAST(SUM(t.Quantity) AS BIGINT) AS UnitsSold,
       CAST(SUM(t.TotalCost) AS DECIMAL(38,2)) AS Revenue,
       CAST(SUM(t.Quantity * i.BuyPrice) AS DECIMAL(38,2)) AS COGS,
       CAST(COUNT(*) FILTER (WHERE lower(rtrim(t.Type)) = 'discount') AS BIGINT) AS DiscountTransactions
FROM transactionlog t JOIN retailitem i ON i.ItemID = t.ItemID JOIN retailplace p ON p.RetailID = i.RetailID
WHERE lower(rtrim(t.Type)) IN ('normal', 'discount')
GROUP BY p.RetailID, p.RetailName, i.ItemID, i.ItemName, p.AreaID, t.Date)
SELECT RetailID, RetailName, ItemID, ItemName, AreaID, Date, UnitsSold, Revenue, COGS,
       CAST(Revenue - COGS AS DECIMAL(38,2)) AS GrossProfit,
       CAST(CASE WHEN Revenue = 0 THEN NULL ELSE """ + _MARGIN_SQL + """ END AS DECIMAL(38,2)) AS GrossMarginPct,
       DiscountTransactions
FROM a
"""


def profit_ranking(transactionlog: DataFrame, retailitem: DataFrame, retailplace: DataFrame,
                   start, end, area=None) -> DataFrame:
    """Sales-only profit per store and item over a period, with a dense rank by profit.

    The rank is computed over the per-item aggregate, never over sale rows.
    """
    per_item = (_sales_only(_in_range(transactionlog, start, end))
                .groupBy("ItemID").agg(*_sales_measures()))
    joined = _with_profit(per_item.join(_items_with_store(retailitem, retailplace, area), "ItemID"))
    ranked = dense_rank_desc(joined, "GrossProfit", "Rank")
    return ranked.select("RetailID", "RetailName", "ItemID", "ItemName", "UnitsSold", "Revenue",
                         "COGS", "GrossProfit", "GrossMarginPct", "DiscountTransactions", "Rank")


PROFIT_RANKING_SQL = """
WITH a AS (
SELECT p.RetailID, p.RetailName, i.ItemID, i.ItemName,
       CAST(SUM(t.Quantity) AS BIGINT) AS UnitsSold,
       CAST(SUM(t.TotalCost) AS DECIMAL(38,2)) AS Revenue,
       CAST(SUM(t.Quantity * i.BuyPrice) AS DECIMAL(38,2)) AS COGS,
       CAST(COUNT(*) FILTER (WHERE lower(rtrim(t.Type)) = 'discount') AS BIGINT) AS DiscountTransactions
FROM transactionlog t JOIN retailitem i ON i.ItemID = t.ItemID JOIN retailplace p ON p.RetailID = i.RetailID
WHERE lower(rtrim(t.Type)) IN ('normal', 'discount') AND t.Date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY ALL)
SELECT RetailID, RetailName, ItemID, ItemName, UnitsSold, Revenue, COGS,
       CAST(Revenue - COGS AS DECIMAL(38,2)) AS GrossProfit,
       CAST(CASE WHEN Revenue = 0 THEN NULL ELSE """ + _MARGIN_SQL + """ END AS DECIMAL(38,2)) AS GrossMarginPct,
       DiscountTransactions,
       CAST(dense_rank() OVER (ORDER BY Revenue - COGS DESC) AS INTEGER) AS "Rank"
FROM a
"""


def items_bought(transactionlog: DataFrame, retailitem: DataFrame, retailplace: DataFrame,
                 start, end, area=None, store=None) -> DataFrame:
    """Units bought, purchase rows and sales value per store and item."""
    per_item = (_sales_only(_in_range(transactionlog, start, end))
                .groupBy("ItemID")
                .agg(F.sum("Quantity").cast("bigint").alias("TotalQuantityBought"),
                     F.count(F.lit(1)).alias("PurchaseTransactions"),
                     sum_or_zero(F.col("TotalCost")).alias("TotalSales")))
    return (per_item.join(_items_with_store(retailitem, retailplace, area, store), "ItemID")
            .select("RetailID", "RetailName", "ItemID", "ItemName", "TotalQuantityBought",
                    "PurchaseTransactions", "TotalSales"))


ITEMS_BOUGHT_SQL = """
SELECT p.RetailID, p.RetailName, i.ItemID, i.ItemName,
       CAST(SUM(t.Quantity) AS BIGINT) AS TotalQuantityBought,
       CAST(COUNT(DISTINCT t.TransactionID) AS BIGINT) AS PurchaseTransactions,
       CAST(COALESCE(SUM(t.TotalCost), 0) AS DECIMAL(38,2)) AS TotalSales
FROM transactionlog t JOIN retailitem i ON i.ItemID = t.ItemID JOIN retailplace p ON p.RetailID = i.RetailID
WHERE lower(rtrim(t.Type)) IN ('normal', 'discount') AND t.Date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
GROUP BY ALL
"""


def stock_status(quantity, threshold):
    return (F.when(quantity.isNull(), F.lit(None).cast("string"))
            .when(quantity <= 0, F.lit("Out of Stock"))
            .when(quantity <= threshold, F.lit("Low"))
            .otherwise(F.lit("OK")))


def inventory_status(retailitem: DataFrame, retailplace: DataFrame, area=None, store=None) -> DataFrame:
    """Active items with their store and a stock status label."""
    return (retailitem.filter(F.col("IsActive"))
            .join(_stores(retailplace, area, store), "RetailID")
            .select("ItemID", "ItemName", "Quantity", "LowStockThreshold", "BuyPrice", "SellPrice",
                    "DiscountPrice", "RetailID", "RetailName", "AreaID",
                    stock_status(F.col("Quantity"), F.col("LowStockThreshold")).alias("StockStatus")))


INVENTORY_STATUS_SQL = """
SELECT i.ItemID, i.ItemName, i.Quantity, i.LowStockThreshold, i.BuyPrice, i.SellPrice, i.DiscountPrice,
       p.RetailID, p.RetailName, p.AreaID,
       CASE WHEN i.Quantity IS NULL THEN NULL WHEN i.Quantity <= 0 THEN 'Out of Stock'
            WHEN i.Quantity <= i.LowStockThreshold THEN 'Low' ELSE 'OK' END AS StockStatus
FROM retailitem i JOIN retailplace p ON p.RetailID = i.RetailID
WHERE i.IsActive
"""


def inventory_losses(transactionlog: DataFrame, retailitem: DataFrame, retailplace: DataFrame,
                     start, end, area=None, store=None) -> DataFrame:
    """Damaged and stolen sale-log rows in a date range with item and store."""
    losses = _in_range(transactionlog, start, end).filter(ci_in("Type", LOSS_TYPES))
    items = retailitem.select("ItemID", "ItemName", "RetailID")
    return (losses.join(items, "ItemID").join(_stores(retailplace, area, store), "RetailID")
            .select("TransactionID", "Date", "Time", "Type", "Quantity", "ItemID", "ItemName",
                    "RetailID", "RetailName", "AreaID"))


INVENTORY_LOSSES_SQL = """
SELECT t.TransactionID, t.Date, t.Time, t.Type, t.Quantity, t.ItemID, i.ItemName, p.RetailID, p.RetailName, p.AreaID
FROM transactionlog t JOIN retailitem i ON i.ItemID = t.ItemID JOIN retailplace p ON p.RetailID = i.RetailID
WHERE lower(rtrim(t.Type)) IN ('damaged', 'stolen') AND t.Date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
"""


def transaction_history(transactionlog: DataFrame, retailitem: DataFrame, retailplace: DataFrame,
                        area=None, store=None, ordered: bool = False) -> DataFrame:
    """Sale-log rows with item and store names.

    ``ordered=True`` sorts newest first (date, time, then ID); listings that
    feed further processing leave it off to avoid a global sort.
    """
    items = retailitem.select("ItemID", "ItemName", "RetailID")
    out = (transactionlog.join(items, "ItemID").join(_stores(retailplace, area, store), "RetailID")
           .select("TransactionID", "ItemID", "ItemName", "RetailID", "RetailName", "AreaID",
                   "VisitorID", "Date", "Time", "Type", "Price", "Quantity", "TotalCost"))
    if ordered:
        out = out.orderBy(F.col("Date").desc(), F.col("Time").desc(), F.col("TransactionID").desc())
    return out


TRANSACTION_HISTORY_SQL = """
SELECT t.TransactionID, t.ItemID, i.ItemName, p.RetailID, p.RetailName, p.AreaID, t.VisitorID,
       t.Date, t.Time, t.Type, t.Price, t.Quantity, t.TotalCost
FROM transactionlog t JOIN retailitem i ON i.ItemID = t.ItemID JOIN retailplace p ON p.RetailID = i.RetailID
"""


def item_catalog(retailitem: DataFrame, retailplace: DataFrame, area: DataFrame,
                 active_only: bool = True) -> DataFrame:
    """Retail items with store (inner join) and the store's area name (left join)."""
    items = retailitem.filter(F.col("IsActive")) if active_only else retailitem
    return (items.join(retailplace.select("RetailID", "RetailName", "AreaID"), "RetailID")
            .join(area.select("AreaID", "AreaName"), "AreaID", "left")
            .select("ItemID", "ItemName", "BuyPrice", "SellPrice", "DiscountPrice", "Quantity",
                    "LowStockThreshold", "IsActive", "RetailID", "RetailName", "AreaID", "AreaName"))


ITEM_CATALOG_SQL = """
SELECT i.ItemID, i.ItemName, i.BuyPrice, i.SellPrice, i.DiscountPrice, i.Quantity, i.LowStockThreshold,
       i.IsActive, p.RetailID, p.RetailName, p.AreaID, a.AreaName
FROM retailitem i JOIN retailplace p ON p.RetailID = i.RetailID LEFT JOIN area a ON a.AreaID = p.AreaID
WHERE i.IsActive
"""


def transactions_by_type(transactionlog: DataFrame, start, end) -> DataFrame:
    """Rows and revenue per stored Type value in a date range, losses included."""
    return (_in_range(transactionlog, start, end).groupBy("Type")
            .agg(F.count(F.lit(1)).alias("Transactions"),
                 sum_or_zero(F.col("TotalCost")).alias("Revenue")))


TRANSACTIONS_BY_TYPE_SQL = """
SELECT Type, CAST(COUNT(*) AS BIGINT) AS Transactions, CAST(COALESCE(SUM(TotalCost), 0) AS DECIMAL(38,2)) AS Revenue
FROM transactionlog WHERE Date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY Type
"""


def _zone(area_name):
    trimmed = strip_ws(area_name)
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit("Other")).otherwise(trimmed)


def merchandise(retailitem: DataFrame, retailplace: DataFrame, area: DataFrame) -> DataFrame:
    """Active items whose store exists, with zone and shelf price."""
    return (retailitem.filter(F.col("IsActive"))
            .join(retailplace.select("RetailID", "RetailName", "AreaID"), "RetailID")
            .join(area.select("AreaID", "AreaName"), "AreaID", "left")
            .select("ItemID", "ItemName", "RetailID", "RetailName",
                    _zone(F.col("AreaName")).alias("Zone"),
                    F.coalesce("DiscountPrice", "SellPrice").alias("Price")))


def merchandise_search(retailitem: DataFrame, retailplace: DataFrame, area: DataFrame,
                       q: str | None = None, zone: str | None = None, max_price=None,
                       sort: str = "price", limit: int | None = None) -> DataFrame:
    """Active merchandise matching a text query, priced at discount else sell price.

    ``q`` matches item, store or zone name as a case-insensitive substring; a
    price cap applies only when above zero.  ``limit`` keeps the first rows in
    ``sort`` order ("price" or "name").
    """
    m = merchandise(retailitem, retailplace, area)
    if q:
        needle = q.strip().lower()
        m = m.filter(F.contains(F.lower("ItemName"), F.lit(needle))
                     | F.contains(F.lower("RetailName"), F.lit(needle))
                     | F.contains(F.lower("Zone"), F.lit(needle)))
    if zone:
        m = m.filter(F.col("Zone") == zone)
    if max_price is not None and float(max_price) > 0:
        m = m.filter(F.col("Price") <= F.lit(max_price))
    m = m.select("ItemID", "ItemName", "RetailName", "Zone", "Price")
    if limit is not None:
        order = ([F.col("Price"), F.col("ItemName"), F.col("ItemID")] if sort == "price"
                 else [F.col("ItemName"), F.col("ItemID")])
        m = m.orderBy(*order).limit(limit)
    return m


MERCHANDISE_SEARCH_SQL = """
WITH m AS (
SELECT i.ItemID, i.ItemName, p.RetailName,
       CASE WHEN a.AreaName IS NULL OR regexp_replace(a.AreaName, '^\\s+|\\s+$', '', 'g') = '' THEN 'Other'
            ELSE regexp_replace(a.AreaName, '^\\s+|\\s+$', '', 'g') END AS Zone,
       COALESCE(i.DiscountPrice, i.SellPrice) AS Price
FROM retailitem i JOIN retailplace p ON p.RetailID = i.RetailID LEFT JOIN area a ON a.AreaID = p.AreaID
WHERE i.IsActive)
SELECT * FROM m WHERE contains(lower(ItemName), 'mug') OR contains(lower(RetailName), 'mug') OR contains(lower(Zone), 'mug')
"""


def merchandise_price_stats(retailitem: DataFrame, retailplace: DataFrame, area: DataFrame) -> DataFrame:
    """Per zone over all active merchandise: items, distinct shops, price range."""
    return (merchandise(retailitem, retailplace, area).groupBy("Zone")
            .agg(F.count(F.lit(1)).alias("Items"),
                 F.countDistinct("RetailID").alias("Shops"),
                 F.min("Price").alias("MinPrice"), F.max("Price").alias("MaxPrice")))


MERCHANDISE_PRICE_STATS_SQL = """
WITH m AS (
SELECT p.RetailID,
       CASE WHEN a.AreaName IS NULL OR regexp_replace(a.AreaName, '^\\s+|\\s+$', '', 'g') = '' THEN 'Other'
            ELSE regexp_replace(a.AreaName, '^\\s+|\\s+$', '', 'g') END AS Zone,
       COALESCE(i.DiscountPrice, i.SellPrice) AS Price
FROM retailitem i JOIN retailplace p ON p.RetailID = i.RetailID LEFT JOIN area a ON a.AreaID = p.AreaID
WHERE i.IsActive)
SELECT Zone, CAST(COUNT(*) AS BIGINT) AS Items, CAST(COUNT(DISTINCT RetailID) AS BIGINT) AS Shops,
       MIN(Price) AS MinPrice, MAX(Price) AS MaxPrice
FROM m GROUP BY Zone
"""


def check_retail_constraints(retailitem: DataFrame, transactionlog: DataFrame,
                             retailplace: DataFrame, visitor: DataFrame) -> DataFrame:
    """Rows of the item and sale-log tables that break keys, checks and references.

    One output row per offending row and rule.  A check on a null value
    passes, as in the database.  Each sale is checked on its own where it is
    read; only keys are shuffled, to count them and to look up references.
    """
    def rules_frame(df, table, key, rules):
        reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
        return (df.select(F.lit(table).alias("TableName"), F.col(key).alias("RowKey"),
                          F.explode(reasons).alias("Rule")))

    store_keys = retailplace.select(F.col("RetailID").alias("_store")).distinct()
    item_dupes = (retailitem.groupBy("ItemID").count().filter("count > 1")
                  .select("ItemID", F.lit(True).alias("_dup")))
    items = (retailitem
             .join(store_keys, F.col("RetailID") == F.col("_store"), "left")
             .join(item_dupes, "ItemID", "left"))
    item_rules = [
        ("buy_price", ~((F.col("BuyPrice") > 0) & (F.col("BuyPrice") <= F.col("SellPrice")))),
        ("discount_price", ~((F.col("DiscountPrice") > 0) & (F.col("DiscountPrice") < F.col("SellPrice")))),
        ("quantity", F.col("Quantity") < 0),
        ("threshold", F.col("LowStockThreshold") <= 0),
        ("store", F.col("RetailID").isNotNull() & F.col("_store").isNull()),
        ("name", F.col("ItemName").isNull() | (F.length("ItemName") > 100)),
        ("duplicate_key", F.col("_dup").isNotNull()),
    ]
    tx_rules = [
        ("price", (F.col("Price") < 0) | (F.col("TotalCost") < 0)),
        ("quantity", F.col("Quantity") <= 0),
        ("type", ~ci_in("Type", SALE_TYPES + LOSS_TYPES)),
    ]

    def broken(keys, rule):
        return keys.select(F.lit("transactionlog").alias("TableName"), F.col("TransactionID").alias("RowKey"), F.lit(rule).alias("Rule"))

    def missing(key, known):
        # hashing the known keys spares sorting the sales
        sold = transactionlog.select("TransactionID", key).filter(F.col(key).isNotNull())
        return sold.join(known.select(key).hint("shuffle_hash"), key, "left_anti")

    parts = transactionlog.count() // 1_000_000 + 1  # keys compress so well that tasks would get many millions
    repeated = (transactionlog.select("TransactionID").filter(F.col("TransactionID").isNotNull())
                .repartition(parts, "TransactionID").groupBy("TransactionID").count().filter("count > 1"))
    out = (rules_frame(items, "retailitem", "ItemID", item_rules)
           .unionByName(rules_frame(transactionlog, "transactionlog", "TransactionID", tx_rules))
           .unionByName(broken(missing("ItemID", retailitem), "item"))
           .unionByName(broken(missing("VisitorID", visitor), "visitor"))
           .unionByName(broken(repeated, "duplicate_key")))
    return out.distinct()


CHECK_RETAIL_CONSTRAINTS_SQL = """
WITH item_dup AS (SELECT ItemID FROM retailitem GROUP BY ItemID HAVING COUNT(*) > 1),
tx_dup AS (SELECT TransactionID FROM transactionlog GROUP BY TransactionID HAVING COUNT(*) > 1),
r AS (
  SELECT 'retailitem' AS TableName, ItemID AS RowKey, 'buy_price' AS Rule FROM retailitem WHERE NOT (BuyPrice > 0 AND BuyPrice <= SellPrice)
  UNION ALL SELECT 'retailitem', ItemID, 'discount_price' FROM retailitem WHERE NOT (DiscountPrice > 0 AND DiscountPrice < SellPrice)
  UNION ALL SELECT 'retailitem', ItemID, 'quantity' FROM retailitem WHERE Quantity < 0
  UNION ALL SELECT 'retailitem', ItemID, 'threshold' FROM retailitem WHERE LowStockThreshold <= 0
  UNION ALL SELECT 'retailitem', ItemID, 'store' FROM retailitem i WHERE RetailID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM retailplace p WHERE p.RetailID = i.RetailID)
  UNION ALL SELECT 'retailitem', ItemID, 'name' FROM retailitem WHERE ItemName IS NULL OR length(ItemName) > 100
  UNION ALL SELECT 'retailitem', ItemID, 'duplicate_key' FROM retailitem WHERE ItemID IN (SELECT ItemID FROM item_dup)
  UNION ALL SELECT 'transactionlog', TransactionID, 'price' FROM transactionlog WHERE Price < 0 OR TotalCost < 0
  UNION ALL SELECT 'transactionlog', TransactionID, 'quantity' FROM transactionlog WHERE Quantity <= 0
  UNION ALL SELECT 'transactionlog', TransactionID, 'type' FROM transactionlog WHERE lower(rtrim(Type)) NOT IN ('normal','discount','damaged','stolen')
  UNION ALL SELECT 'transactionlog', TransactionID, 'item' FROM transactionlog t WHERE ItemID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM retailitem i WHERE i.ItemID = t.ItemID)
  UNION ALL SELECT 'transactionlog', TransactionID, 'visitor' FROM transactionlog t WHERE VisitorID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM visitor v WHERE v.VisitorID = t.VisitorID)
  UNION ALL SELECT 'transactionlog', TransactionID, 'duplicate_key' FROM transactionlog WHERE TransactionID IN (SELECT TransactionID FROM tx_dup))
SELECT DISTINCT * FROM r
"""


def scope_to_area(df: DataFrame, users: DataFrame, retailplace: DataFrame, user_id) -> DataFrame:
    """Keep the inventory rows that lie in the area of a signed-in user's record.

    ``users`` maps user IDs to their area (``UserID``, ``AreaID``).  The
    lookup is a key join, and the rows are kept with a semi join on store,
    so the scoping stays a distributed filter whatever the data size.
    """
    user_area = users.filter(F.col("UserID") == user_id).select("AreaID").distinct()
    stores_in_area = retailplace.join(user_area, "AreaID", "left_semi").select("RetailID")
    return df.join(stores_in_area, "RetailID", "left_semi")
