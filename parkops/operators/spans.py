"""Days that overlapping periods cover: repairs per attraction, valid tickets per visitor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parkops.operators.common import as_date


def covered_days(periods: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per key the runs of consecutive days (First, Last) that ``periods`` of dates cover.

    Only the latest end per key and first day matters, so a key has at most
    one row per day before its rows are ordered, however many periods it has.
    """
    longest = periods.where(F.col(start) <= F.col(end)).groupBy(key, F.col(start).alias("First")).agg(F.max(end).alias("Last"))
    by_day = Window.partitionBy(key).orderBy("First")
    reached = F.max("Last").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("First") > F.date_add(reached, 1), F.lit(True)).cast("int")
    return (longest.withColumn("_apart", apart).withColumn("_run", F.sum("_apart").over(by_day))
            .groupBy(key, "_run").agg(F.min("First").alias("First"), F.max("Last").alias("Last")).drop("_run"))


def attraction_availability(attraction: DataFrame, maintenance: DataFrame, start: str, end: str) -> DataFrame:
    """Days from ``start`` to ``end`` on which repairs kept each attraction down, and the longest outage."""
    first, last = as_date(start), as_date(end)
    repairs = maintenance.where(F.col("DateStart").isNotNull() & (F.col("DateEnd").isNull() | (F.col("DateEnd") >= F.col("DateStart")))).select(
        "AttractionID", F.greatest("DateStart", first).alias("_from"), F.least(F.coalesce("DateEnd", last), last).alias("_to"))
    length = F.datediff("Last", "First") + 1
    down = covered_days(repairs, "AttractionID", "_from", "_to").groupBy("AttractionID").agg(F.sum(length).alias("_down"), F.max(length).alias("_longest"))
    days, lost = F.datediff(last, first) + 1, F.coalesce("_down", F.lit(0))
    up = F.floor(((days - lost) * 20_000 + days) / (days * 2)).cast("decimal(7,0)") / 100  # half-up, in hundredths of a percent
    return attraction.join(down, "AttractionID", "left").select(
        "AttractionID", "AttractionName", lost.cast("int").alias("DownDays"), F.coalesce("_longest", F.lit(0)).cast("int").alias("LongestOutage"),
        up.cast("decimal(5,2)").alias("AvailabilityPct"))


def ticket_holders_by_day(ticket: DataFrame, start: str, end: str) -> DataFrame:
    """Valid tickets and distinct holders on every day from ``start`` to ``end``, from daily arrivals and departures."""
    first, last = as_date(start), as_date(end)
    valid = ticket.select("VisitorID", F.greatest("IssueDate", first).alias("First"), F.least("ExpiryDate", last).alias("Last")).where("First <= Last")

    def changes(periods: DataFrame, name: str) -> DataFrame:
        steps = F.array(F.struct(F.col("First").alias("Date"), F.lit(1).alias("n")), F.struct(F.date_add("Last", 1).alias("Date"), F.lit(-1).alias("n")))
        return periods.select(F.explode(steps).alias("s")).groupBy("s.Date").agg(F.sum("s.n").alias(name))

    days = ticket.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("Date"))
    holders = covered_days(valid.where("VisitorID IS NOT NULL"), "VisitorID", "First", "Last")
    known = days.join(changes(valid, "t"), "Date", "left").join(changes(holders, "h"), "Date", "left")
    so_far = lambda name: F.coalesce(F.sum(name).over(Window.orderBy("Date")), F.lit(0))  # one row per day
    return known.select("Date", so_far("t").alias("ValidTickets"), so_far("h").alias("Holders"))


ATTRACTION_AVAILABILITY_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS d),
down AS (SELECT DISTINCT AttractionID, d FROM maintenance JOIN days ON d BETWEEN DateStart AND COALESCE(DateEnd, DATE '2026-12-31')),
runs AS (SELECT AttractionID, COUNT(*) AS n FROM (SELECT *, d - CAST(row_number() OVER (PARTITION BY AttractionID ORDER BY d) AS INTEGER) AS run FROM down) GROUP BY AttractionID, run),
t AS (SELECT AttractionID, SUM(n) AS n, MAX(n) AS longest FROM runs GROUP BY AttractionID)
SELECT a.AttractionID, a.AttractionName, CAST(COALESCE(n, 0) AS INTEGER) AS DownDays, CAST(COALESCE(longest, 0) AS INTEGER) AS LongestOutage,
       CAST(round(100.0 * (730 - COALESCE(n, 0)) / 730, 2) AS DECIMAL(5,2)) AS AvailabilityPct
FROM attraction a LEFT JOIN t USING (AttractionID)
"""

TICKET_HOLDERS_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
SELECT d AS Date, COUNT(TicketNumber) AS ValidTickets, COUNT(DISTINCT VisitorID) AS Holders
FROM days LEFT JOIN ticket ON d BETWEEN IssueDate AND ExpiryDate GROUP BY d
"""
