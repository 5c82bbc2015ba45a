"""Visitor plans: reservations, itinerary and wishlist entries, and shopping carts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkops.functions.text import ci


def reservations(bookings: DataFrame, attraction: DataFrame, dining: DataFrame | None = None,
                 visitor_id=None) -> DataFrame:
    """Bookings with the booked attraction or dining venue name (two left joins).

    ``bookings``: ReservationID, VisitorID, ReservationType ('Attraction' or
    'Dining'), AttractionID, DiningID, ReservationDate, TimeSlot.  Listings
    sort by date and slot.
    """
    b = bookings if visitor_id is None else bookings.filter(F.col("VisitorID") == visitor_id)
    out = b.join(attraction.select("AttractionID", "AttractionName"), "AttractionID", "left")
    if dining is not None:
        out = out.join(dining.select("DiningID", "DiningName"), "DiningID", "left")
    else:
        out = out.withColumn("DiningName", F.lit(None).cast("string"))
    return out.withColumn("BookedName", F.coalesce("AttractionName", "DiningName"))


def itinerary(items: DataFrame, attraction: DataFrame, parks: DataFrame | None = None, visitor_id=None,
              item_type: str | None = None) -> DataFrame:
    """Itinerary and wishlist entries with attraction and park names (two left joins)."""
    i = items if visitor_id is None else items.filter(F.col("VisitorID") == visitor_id)
    if item_type is not None:
        i = i.filter(ci("ItemType") == item_type.lower())
    out = i.join(attraction.select("AttractionID", "AttractionName"), "AttractionID", "left")
    if parks is not None:
        out = out.join(parks.select("ParkID", "ParkName"), "ParkID", "left")
    else:
        out = out.withColumn("ParkName", F.lit(None).cast("string"))
    return out


def cart_totals(events: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Fold cart events into line quantities and totals.

    ``events``: CartID, ItemID, seq, Action ('add', 'decrement', 'remove'),
    Quantity (for add), UnitPrice.  Add raises the line by its quantity,
    decrement lowers it by one and remove empties it; a line that reaches 0
    or less vanishes, and a later add starts again from 0.  After the last
    remove, the quantity is ``S - min(0, m)`` with ``S`` the summed change
    and ``m`` the lowest running sum, so only (sum, lowest running sum)
    summaries are needed.  They combine in order, so each line is folded per
    block of ``seq`` (a bounded, sorted array) and then over its few blocks;
    no line, however busy, is gathered whole.  Lines with quantity 0 are
    dropped; ``CartTotal`` sums the cart's line totals.
    """
    act = F.lower(F.trim("Action"))
    line = ["CartID", "ItemID"]
    delta = (F.when(act == "add", F.coalesce(F.col("Quantity"), F.lit(1)))
             .when(act == "decrement", F.lit(-1)).otherwise(F.lit(0))).cast("bigint")
    e = events.withColumn("_d", delta).withColumn("_remove", act == "remove")
    last_remove = e.filter("_remove").groupBy(*line).agg(F.max("seq").alias("_lr"))
    tail = (e.join(last_remove, line, "left")
            .filter(F.col("_lr").isNull() | (F.col("seq") > F.col("_lr")))
            .withColumn("_blk", F.floor(F.col("seq") / F.lit(block))))
    start = F.struct(F.lit(0).cast("bigint").alias("s"), F.lit(None).cast("bigint").alias("m"))

    def step(acc, s_add, m_add):
        return F.struct((acc["s"] + s_add).alias("s"),
                        F.least(F.coalesce(acc["m"], acc["s"] + m_add), acc["s"] + m_add).alias("m"))

    per_block = (tail.groupBy(*line, "_blk")
                 .agg(F.array_sort(F.collect_list(F.struct("seq", "_d"))).alias("_ev"))
                 .select(*line, "_blk", F.aggregate("_ev", start, lambda acc, x: step(acc, x["_d"], x["_d"]))
                         .alias("_sum")))
    per_line = (per_block.groupBy(*line)
                .agg(F.array_sort(F.collect_list(F.struct("_blk", "_sum"))).alias("_bl"))
                .select(*line, F.aggregate("_bl", start,
                                           lambda acc, b: step(acc, b["_sum"]["s"], b["_sum"]["m"])).alias("_t")))
    price = e.groupBy(*line).agg(F.max_by("UnitPrice", "seq").alias("UnitPrice"))
    qty = F.col("_t.s") - F.least(F.lit(0), F.col("_t.m"))
    lines = (per_line.join(price, line).select(*line, qty.cast("int").alias("Quantity"), "UnitPrice")
             .filter(F.col("Quantity") > 0))
    lines = lines.withColumn("LineTotal", (F.col("UnitPrice") * F.col("Quantity")).cast("decimal(18,2)"))
    totals = lines.groupBy("CartID").agg(F.sum("LineTotal").cast("decimal(20,2)").alias("CartTotal"))
    return lines.join(totals, "CartID")
