"""Sale-log health checks and retail reports that follow from how the log is written.

Purchases are sometimes logged twice (same content, new TransactionID),
some rows are entered late with a back-dated Date, and a row keeps the price
charged then, which may differ from the item's price today.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parkops.functions.text import ci

CONTENT_COLUMNS = ["ItemID", "VisitorID", "Date", "Time", "Type", "Price", "Quantity", "TotalCost"]


def duplicate_sales(transactionlog: DataFrame) -> DataFrame:
    """Groups of sale-log rows with identical content under different TransactionIDs.

    One row per group: the content, how many times it was logged, the first
    TransactionID (the one to keep) and the extra IDs.  Grouping on the
    content is a partial aggregate, so a busy visitor or item does not
    gather in one task.
    """
    return (transactionlog.groupBy(*CONTENT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("Copies"), F.min("TransactionID").alias("KeepTransactionID"),
                 F.array_sort(F.collect_list("TransactionID")).alias("_ids"))
            .filter(F.col("Copies") > 1)
            .select(*CONTENT_COLUMNS, "Copies", "KeepTransactionID",
                    F.slice("_ids", 2, F.size("_ids")).alias("ExtraTransactionIDs")))


DUPLICATE_SALES_SQL = """
SELECT ItemID, VisitorID, Date, Time, Type, Price, Quantity, TotalCost, CAST(COUNT(*) AS BIGINT) AS Copies,
       MIN(TransactionID) AS KeepTransactionID,
       list_slice(list_sort(list(TransactionID)), 2, COUNT(*)) AS ExtraTransactionIDs
FROM transactionlog GROUP BY ALL HAVING COUNT(*) > 1
"""


def backdated_sales(transactionlog: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Rows whose Date is earlier than a Date already logged under a smaller TransactionID.

    The running maximum of Date in TransactionID order is computed in two
    levels: the maximum per block of IDs (a small table), a window over the
    blocks for what earlier blocks carry, and a window inside each block, so
    the log is never ordered in a single task.
    """
    b = F.floor(F.col("TransactionID") / F.lit(block))
    rows = transactionlog.select("TransactionID", "Date", "ItemID", "VisitorID", b.alias("_blk"))
    per_block = rows.groupBy("_blk").agg(F.max("Date").alias("_bmax"))
    carry = per_block.select("_blk", F.max("_bmax").over(
        Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    inside = Window.partitionBy("_blk").orderBy("TransactionID").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.col("_carry"), F.max("Date").over(inside))
    return (rows.join(carry, "_blk").withColumn("LatestEarlierDate", prior)
            .filter(F.col("Date") < F.col("LatestEarlierDate"))
            .select("TransactionID", "Date", "LatestEarlierDate",
                    F.datediff("LatestEarlierDate", "Date").alias("DaysBack"), "ItemID", "VisitorID"))


BACKDATED_SALES_SQL = """
WITH r AS (SELECT TransactionID, Date, ItemID, VisitorID,
                  MAX(Date) OVER (ORDER BY TransactionID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS LatestEarlierDate
           FROM transactionlog)
SELECT TransactionID, Date, LatestEarlierDate, CAST(datediff('day', Date, LatestEarlierDate) AS INTEGER) AS DaysBack,
       ItemID, VisitorID
FROM r WHERE Date < LatestEarlierDate
"""


def price_drift(transactionlog: DataFrame, retailitem: DataFrame) -> DataFrame:
    """Per item: sale rows charged at other than today's shelf price, and the spread.

    Normal rows compare with the sell price and Discount rows with the
    discount price (else the sell price); loss rows carry no price.
    """
    t = ci("Type")
    items = retailitem.select("ItemID", "ItemName", "SellPrice", "DiscountPrice")
    shelf = F.when(t == "discount", F.coalesce("DiscountPrice", "SellPrice")).otherwise(F.col("SellPrice"))
    rows = (transactionlog.filter(t.isin("normal", "discount")).join(items, "ItemID")
            .withColumn("_shelf", shelf).filter(F.col("Price") != F.col("_shelf")))
    return (rows.groupBy("ItemID", "ItemName")
            .agg(F.count(F.lit(1)).alias("DriftedRows"), F.min("Price").alias("MinChargedPrice"),
                 F.max("Price").alias("MaxChargedPrice"), F.first("SellPrice").alias("SellPrice"),
                 F.first("DiscountPrice").alias("DiscountPrice")))


PRICE_DRIFT_SQL = """
SELECT t.ItemID, i.ItemName, CAST(COUNT(*) AS BIGINT) AS DriftedRows, MIN(t.Price) AS MinChargedPrice,
       MAX(t.Price) AS MaxChargedPrice, any_value(i.SellPrice) AS SellPrice, any_value(i.DiscountPrice) AS DiscountPrice
FROM transactionlog t JOIN retailitem i ON i.ItemID = t.ItemID
WHERE lower(rtrim(t.Type)) IN ('normal','discount')
  AND t.Price <> CASE WHEN lower(rtrim(t.Type)) = 'discount' THEN COALESCE(i.DiscountPrice, i.SellPrice) ELSE i.SellPrice END
GROUP BY t.ItemID, i.ItemName
"""


def inventory_valuation(retailitem: DataFrame, retailplace: DataFrame) -> DataFrame:
    """Stock on hand per store valued at cost and at shelf price (active items)."""
    items = retailitem.filter(F.col("IsActive"))
    q = F.greatest(F.col("Quantity"), F.lit(0))
    return (items.groupBy("RetailID")
            .agg(F.count(F.lit(1)).alias("Items"), F.sum(q).cast("bigint").alias("Units"),
                 F.sum(q * F.col("BuyPrice")).cast("decimal(38,2)").alias("CostValue"),
                 F.sum(q * F.coalesce("DiscountPrice", "SellPrice")).cast("decimal(38,2)").alias("ShelfValue"))
            .join(retailplace.select("RetailID", "RetailName", "AreaID"), "RetailID")
            .select("RetailID", "RetailName", "AreaID", "Items", "Units", "CostValue", "ShelfValue"))


INVENTORY_VALUATION_SQL = """
SELECT p.RetailID, p.RetailName, p.AreaID, CAST(COUNT(*) AS BIGINT) AS Items,
       CAST(SUM(greatest(i.Quantity, 0)) AS BIGINT) AS Units,
       CAST(SUM(greatest(i.Quantity, 0) * i.BuyPrice) AS DECIMAL(38,2)) AS CostValue,
       CAST(SUM(greatest(i.Quantity, 0) * COALESCE(i.DiscountPrice, i.SellPrice)) AS DECIMAL(38,2)) AS ShelfValue
FROM retailitem i JOIN retailplace p ON p.RetailID = i.RetailID WHERE i.IsActive GROUP BY p.RetailID, p.RetailName, p.AreaID
"""


def sales_by_hour(transactionlog: DataFrame, start=None, end=None) -> DataFrame:
    """Sales rows, units and revenue per hour of day (Normal and Discount rows)."""
    from parkops.operators.common import as_date
    t = transactionlog.filter(ci("Type").isin("normal", "discount"))
    if start is not None:
        t = t.filter(F.col("Date") >= as_date(start))
    if end is not None:
        t = t.filter(F.col("Date") <= as_date(end))
    hour = F.substring("Time", 1, 2).cast("int")
    return (t.groupBy(hour.alias("Hour"))
            .agg(F.count(F.lit(1)).alias("Transactions"), F.sum("Quantity").cast("bigint").alias("Units"),
                 F.sum("TotalCost").cast("decimal(38,2)").alias("Revenue")))


SALES_BY_HOUR_SQL = """
SELECT CAST(substr(Time, 1, 2) AS INTEGER) AS Hour, CAST(COUNT(*) AS BIGINT) AS Transactions,
       CAST(SUM(Quantity) AS BIGINT) AS Units, CAST(SUM(TotalCost) AS DECIMAL(38,2)) AS Revenue
FROM transactionlog WHERE lower(rtrim(Type)) IN ('normal','discount') GROUP BY 1
"""
