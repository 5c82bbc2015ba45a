"""Load suppliers' goods: shops first, then the items that they lack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkops.functions.text import ci
from parkops.operators.keys import assign_ids, max_key

NEW_ITEM = {"Quantity": 80, "LowStockThreshold": 10, "IsActive": True}


def load_goods(retailplace: DataFrame, retailitem: DataFrame, area: DataFrame, entries: DataFrame) -> dict[str, DataFrame]:
    """Add the shops and items of ``entries`` (EntryID, ShopName, AreaID, ItemName, BuyPrice, SellPrice) that don't exist.

    Names compare ignoring case and trailing spaces; of several shops with one
    name the lowest RetailID counts.  A new shop and a new item take their
    values from their lowest accepted EntryID, and new keys go on from the
    highest.  Returns ``retailplace`` and ``retailitem`` with the new rows,
    ``added`` (the items with their entry and shop) and ``rejected`` entries
    with a Reason.  Loading the same entries again adds nothing.
    """
    blank = lambda c: F.coalesce(F.trim(c) == "", F.lit(True))
    known_area = area.select("AreaID", F.lit(True).alias("_area")).distinct()
    reason = (F.when(blank("ShopName"), "shop_name").when(blank("ItemName"), "item_name").when(F.isnull("_area"), "unknown_area")
              .when(~F.coalesce(F.col("BuyPrice") > 0, F.lit(False)), "buy_price").when(~F.coalesce(F.col("SellPrice") >= F.col("BuyPrice"), F.lit(False)), "sell_price"))
    checked = entries.join(known_area, "AreaID", "left").withColumn("Reason", reason).withColumn("_shop", ci("ShopName")).withColumn("_item", ci("ItemName"))
    accepted = checked.where("Reason IS NULL")

    shops = retailplace.groupBy(ci("RetailName").alias("_shop")).agg(F.min_by(F.struct("RetailID", "RetailName", "AreaID"), "RetailID").alias("_at"))
    wanted = accepted.groupBy("_shop").agg(F.min_by(F.struct("EntryID", F.col("ShopName").alias("RetailName"), "AreaID"), "EntryID").alias("_new"))
    new_shops = assign_ids(wanted.join(shops, "_shop", "left_anti").select("_shop", "_new.*"), ["EntryID"], "RetailID", max_key(retailplace, "RetailID"), block_col="EntryID")
    every_shop = shops.select("_shop", "_at.*").unionByName(new_shops.select("_shop", "RetailID", "RetailName", "AreaID"))

    goods = accepted.drop("AreaID").join(every_shop, "_shop")
    first = goods.groupBy("RetailID", "_item").agg(F.min_by(F.struct("EntryID", "RetailName", "AreaID", "ItemName", "BuyPrice", "SellPrice"), "EntryID").alias("_new"))
    missing = first.join(retailitem.select("RetailID", ci("ItemName").alias("_item")).distinct(), ["RetailID", "_item"], "left_anti").select("RetailID", "_new.*")
    added = assign_ids(missing, ["EntryID"], "ItemID", max_key(retailitem, "ItemID"), block_col="EntryID")
    added = added.select("EntryID", "RetailID", "ItemID", "RetailName", "AreaID", "ItemName", "BuyPrice", "SellPrice")
    items = added.select(*[F.col(c) if c in added.columns else F.lit(NEW_ITEM.get(c)).cast(t).alias(c) for c, t in retailitem.dtypes])
    return {"retailplace": retailplace.unionByName(new_shops.select(retailplace.columns)), "retailitem": retailitem.unionByName(items),
            "added": added, "rejected": checked.where("Reason IS NOT NULL").select("EntryID", "Reason")}
