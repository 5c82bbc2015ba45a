"""Jobs over the stock movement feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkops.operators import stock
from parkops.sources.tables import Tables


def run_stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stock.stock_ledger(t.stock_movement, t.retailitem)


def run_stock_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stock.stock_balances(t.stock_movement, t.retailitem)


def run_low_stock_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stock.low_stock_notifications(t.stock_movement, t.retailitem, t.retailplace)


def run_movement_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stock.movement_quarantine(t.stock_movement, t.retailitem)


def run_price_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stock.price_movements(t.stock_movement, t.retailitem)


def run_restock_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stock.restock_history(t.stock_movement, t.retailitem, t.retailplace)


SETTLE_OUTPUTS = ("ledger", "sale_log_appends", "restock_log", "low_stock_notices", "rejected_movements",
                  "quarantined_movements", "retailitem")


def settle_stock_movements(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Settle a batch of the movement feed and publish the new item table.

    Steps: validate and replay the feed (the ledger is written once and read
    back, so every side output derives from the same stored result and the
    lineage stays short); price accepted sales into sale-log rows with
    TransactionIDs continuing the log; cost accepted restocks; raise
    low-stock notices; keep rejected and quarantined movements with their
    reasons; and write the item table with closing stock.  The item table is
    published together with every side output by one commit record, so a
    failed run leaves nothing visible and a rerun gives the same outputs.
    """
    from pyspark.sql import functions as F

    from parkops.operators.keys import assign_ids, max_key
    from parkops.sources import publish

    t = Tables(spark, tables_dir)
    run_id = publish.new_run_id()
    items = t.retailitem
    ledger_path = publish.write_version(stock.stock_ledger(t.stock_movement, items, with_ts=True),
                                        out_root, "ledger", run_id)
    ledger = spark.read.parquet(ledger_path)
    accepted = ledger.filter("Accepted")
    kind = F.lower(F.rtrim("Kind"))

    sales = (accepted.filter(kind.isin("normal", "discount", "damaged", "stolen"))
             .join(t.stock_movement.dropDuplicates(["seq"]).select("seq", "VisitorID"), "seq", "left")
             .join(items.select("ItemID", "SellPrice", "DiscountPrice"), "ItemID"))
    priced = stock.priced_sales(sales)
    log_rows = assign_ids(priced, ["seq"], "TransactionID", max_key(t.transactionlog, "TransactionID"),
                          block_col="seq")
    publish.write_version(log_rows.select("TransactionID", "ItemID", "VisitorID", "Date", "Time", "Type",
                                          "Price", "Quantity", "TotalCost", "seq"),
                          out_root, "sale_log_appends", run_id)

    restocks = (accepted.filter(kind == "restock")
                .join(items.select("ItemID", "ItemName", "BuyPrice", "RetailID"), "ItemID")
                .join(t.retailplace.select("RetailID", "RetailName", "AreaID"), "RetailID")
                .select("seq", "ts", "ItemID", "ItemName", "RetailID", "RetailName", "AreaID", "Quantity",
                        (F.col("BuyPrice") * F.col("Quantity")).cast("decimal(20,2)").alias("Cost")))
    publish.write_version(restocks, out_root, "restock_log", run_id)

    notices = stock.low_stock_notifications(None, items, t.retailplace, ledger=ledger)
    publish.write_version(notices, out_root, "low_stock_notices", run_id)
    publish.write_version(ledger.filter(~F.col("Accepted")).select("seq", "ItemID", "Kind", "Quantity", "Reason"),
                          out_root, "rejected_movements", run_id)
    publish.write_version(stock.movement_quarantine(t.stock_movement, items), out_root,
                          "quarantined_movements", run_id)

    closing = (ledger.filter(F.col("BalanceAfter").isNotNull()).groupBy("ItemID")
               .agg(F.max_by("BalanceAfter", "seq").alias("_closing")))
    new_items = (items.join(closing, "ItemID", "left")
                 .withColumn("Quantity", F.coalesce("_closing", F.col("Quantity").cast("bigint")))
                 .select("ItemID", "ItemName", "BuyPrice", "SellPrice", "DiscountPrice", "Quantity",
                         "LowStockThreshold", "IsActive", "RetailID"))
    publish.write_version(new_items, out_root, "retailitem", run_id)
    publish.commit(spark, out_root, run_id, list(SETTLE_OUTPUTS))
    return publish.read_published(spark, out_root, "retailitem", run_id)


def run_settle_stock_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parkops.session import fresh_subdir
    return settle_stock_movements(spark, tables_dir, fresh_subdir(spark, "stock-settlement"))
