"""Buyers per day, and over the thirty days up to each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Stands for all walk-up guests, so it is no buyer.
WALK_UP = 1


def daily_buyers(sales: DataFrame, days: int = 30) -> DataFrame:
    """Per Date of ``sales`` (Date, VisitorID, TotalCost): SaleRows, Revenue, Buyers, and Buyers30 over the last ``days`` days.

    A buyer counts from each day of purchase until ``days`` days have passed or
    the next purchase starts a new count, so these stretches never overlap and
    a running sum over their starts and ends counts everyone once.
    """
    per_day = sales.groupBy("Date").agg(F.count(F.lit(1)).alias("SaleRows"), F.sum("TotalCost").cast("decimal(20,2)").alias("Revenue"))
    visits = sales.where(F.col("VisitorID") != WALK_UP).select("Date", "VisitorID").distinct()
    following = F.lead("Date").over(Window.partitionBy("VisitorID").orderBy("Date"))
    end = F.least(F.date_add("Date", days), F.coalesce(following, F.date_add("Date", days)))
    edges = visits.withColumn("_end", end).select(F.explode(F.array(F.struct("Date", F.lit(1).alias("one"), F.lit(1).alias("step")),
                                            F.struct(F.col("_end").alias("Date"), F.lit(0).alias("one"), F.lit(-1).alias("step")))).alias("edge"))
    steps = edges.groupBy("edge.Date").agg(F.sum("edge.one").alias("Buyers"), F.sum("edge.step").alias("step"))
    nobody = F.lit(0).cast("long")
    return (per_day.join(steps, "Date", "full_outer")  # a row per day
            .withColumn("Buyers30", F.coalesce(F.sum("step").over(Window.orderBy("Date")), nobody))
            .where("SaleRows IS NOT NULL").select("Date", "SaleRows", "Revenue", F.coalesce("Buyers", nobody).alias("Buyers"), "Buyers30"))
