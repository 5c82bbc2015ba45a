"""What visitors buy together, how valuable they are, and how sales follow the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parkops.functions.text import ci, ci_in
from parkops.operators.common import as_date
from parkops.session import shared_dir

#: Stands for all walk-up guests and staff entries.
WALK_UP = 1


def items_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of items that one visitor bought on one day, with confidence both ways and lift."""
    baskets = sales.where(ci_in("Type", ("Normal", "Discount")) & (F.col("VisitorID") != WALK_UP)).select("VisitorID", "Date", "ItemID").distinct()
    per_item = baskets.groupBy("ItemID").agg(F.count(F.lit(1)).alias("n"))
    every = baskets.select("VisitorID", "Date").distinct().agg(F.count(F.lit(1)).alias("every"))
    side = lambda name: baskets.withColumnRenamed("ItemID", name)
    pairs = side("ItemA").join(side("ItemB"), ["VisitorID", "Date"]).where("ItemA < ItemB").groupBy("ItemA", "ItemB").agg(F.count(F.lit(1)).alias("Baskets"))
    return (pairs.join(per_item.toDF("ItemA", "a"), "ItemA").join(per_item.toDF("ItemB", "b"), "ItemB").crossJoin(every)
            .select("ItemA", "ItemB", "Baskets", (F.col("Baskets") / F.col("a")).alias("ConfidenceAB"), (F.col("Baskets") / F.col("b")).alias("ConfidenceBA"),
                    (F.col("Baskets") * F.col("every") / F.col("a") / F.col("b")).alias("Lift")))


def _score(buyers: DataFrame, value: str, name: str) -> DataFrame:
    """Per distinct ``value`` 1 to 5 by the share of buyers with a lower one, counted in a hundred ranges of values."""
    number = (F.unix_date(value) if dict(buyers.dtypes)[value] == "date" else F.col(value)).cast("double")
    edges = buyers.select(number.alias("x")).approxQuantile("x", [i / 100 for i in range(1, 100)], 0.002)
    part = F.size(F.filter(F.lit(sorted(set(edges))).cast("array<double>"), lambda edge: edge < number))
    counts = buyers.groupBy(value).agg(F.count(F.lit(1)).alias("n")).withColumn("part", part)
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = counts.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("lower"), F.sum("n").over(Window.partitionBy()).alias("every"))
    lower = F.col("lower") + before(Window.partitionBy("part").orderBy(value))
    return counts.join(parts, "part").select(value, (1 + F.floor(5 * lower / F.col("every"))).cast("int").alias(name))


def visitor_value_scores(sales: DataFrame) -> DataFrame:
    """Score buying visitors from 1 to 5 by how recently, on how many days and for how much they bought."""
    shared_dir(sales.sparkSession)
    buyers = (sales.where(ci_in("Type", ("Normal", "Discount")) & (F.col("VisitorID") != WALK_UP))
              .groupBy("VisitorID", "Date").agg(F.sum("TotalCost").alias("Spend"))
              .groupBy("VisitorID").agg(F.max("Date").alias("LastPurchase"), F.count("Date").alias("PurchaseDays"), F.sum("Spend").cast("decimal(20,2)").alias("Spend"))
              .checkpoint())
    scores = {"RecencyScore": "LastPurchase", "FrequencyScore": "PurchaseDays", "SpendScore": "Spend"}
    out = buyers
    for name, value in scores.items():
        out = out.join(_score(buyers, value, name), value)
    return out.select("VisitorID", "LastPurchase", "PurchaseDays", "Spend", *scores)


def weather_sales(weather: DataFrame, sales: DataFrame, ticket: DataFrame, start: str, end: str) -> DataFrame:
    """Revenue and tickets on days of each severity, beside the mean of days of the same month and weekday."""
    level = F.when(ci("SeverityLevel") == "high", 3).when(ci("SeverityLevel") == "medium", 2).when(ci("SeverityLevel") == "low", 1)
    worst = weather.groupBy(F.col("WeatherDate").alias("Date")).agg(F.max(level).alias("level"))
    revenue = sales.groupBy("Date").agg(F.sum("TotalCost").alias("r"))
    issued = ticket.groupBy(F.col("IssueDate").alias("Date")).agg(F.count(F.lit(1)).alias("t"))
    days = weather.sparkSession.range(1).select(F.explode(F.sequence(as_date(start), as_date(end))).alias("Date"))
    alike = Window.partitionBy(F.trunc("Date", "month"), F.dayofweek("Date"))
    known = (days.join(worst, "Date", "left").join(revenue, "Date", "left").join(issued, "Date", "left").fillna(0, ["r", "t"])
             .withColumns({"er": F.avg(F.col("r").cast("double")).over(alike), "et": F.avg("t").over(alike)}))
    return (known.groupBy("level").agg(F.count(F.lit(1)).alias("Days"), F.sum("r").cast("decimal(20,2)").alias("Revenue"), F.sum("er").alias("ExpectedRevenue"),
                                       F.sum("t").alias("Tickets"), F.sum("et").alias("ExpectedTickets"))
            .select(F.get(F.array(F.lit("Low"), F.lit("Medium"), F.lit("High")), F.col("level") - 1).alias("Severity"),
                    "Days", "Revenue", "ExpectedRevenue", "Tickets", "ExpectedTickets"))


ITEMS_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT VisitorID, Date, ItemID FROM transactionlog WHERE lower(rtrim(Type)) IN ('normal', 'discount') AND VisitorID <> 1),
n AS (SELECT ItemID, COUNT(*) AS n FROM b GROUP BY ItemID), e AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT VisitorID, Date FROM b)),
p AS (SELECT x.ItemID AS ItemA, y.ItemID AS ItemB, COUNT(*) AS Baskets FROM b x JOIN b y ON x.VisitorID = y.VisitorID AND x.Date = y.Date AND x.ItemID < y.ItemID GROUP BY ALL)
SELECT ItemA, ItemB, Baskets, Baskets / i.n AS ConfidenceAB, Baskets / j.n AS ConfidenceBA, Baskets * e.n / i.n / j.n AS Lift
FROM p JOIN n i ON i.ItemID = ItemA JOIN n j ON j.ItemID = ItemB, e
"""

VISITOR_VALUE_SQL = """
WITH v AS (SELECT VisitorID, MAX(Date) AS LastPurchase, COUNT(DISTINCT Date) AS PurchaseDays, SUM(TotalCost) AS Spend FROM transactionlog
           WHERE lower(rtrim(Type)) IN ('normal', 'discount') AND VisitorID <> 1 GROUP BY VisitorID)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY LastPurchase) - 1) // COUNT(*) OVER () AS INTEGER) AS RecencyScore,
       CAST(1 + 5 * (rank() OVER (ORDER BY PurchaseDays) - 1) // COUNT(*) OVER () AS INTEGER) AS FrequencyScore,
       CAST(1 + 5 * (rank() OVER (ORDER BY Spend) - 1) // COUNT(*) OVER () AS INTEGER) AS SpendScore FROM v
"""

WEATHER_SALES_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS d),
k AS (SELECT d, (SELECT MAX(CASE lower(rtrim(SeverityLevel)) WHEN 'high' THEN 3 WHEN 'medium' THEN 2 WHEN 'low' THEN 1 END) FROM weather WHERE WeatherDate = d) AS l,
      COALESCE((SELECT SUM(TotalCost) FROM transactionlog WHERE Date = d), 0) AS r, (SELECT COUNT(*) FROM ticket WHERE IssueDate = d) AS t FROM d),
m AS (SELECT *, AVG(r) OVER w AS er, AVG(t) OVER w AS et FROM k WINDOW w AS (PARTITION BY year(d), month(d), dayofweek(d)))
SELECT CASE l WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' WHEN 1 THEN 'Low' END AS Severity, COUNT(*) AS Days, SUM(r) AS Revenue, SUM(er) AS ExpectedRevenue,
       SUM(t) AS Tickets, SUM(et) AS ExpectedTickets FROM m GROUP BY l
"""
