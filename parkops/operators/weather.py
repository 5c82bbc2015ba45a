"""Weather readings and the closures they cause.

A High reading closes every attraction, a Medium reading closes rides, and a
Low reading changes nothing; a closure overwrites whatever status the
attraction had, and mild weather never reopens anything.  A batch of
readings therefore reduces to one row (is there a High, is there a Medium)
that is broadcast against the attraction table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkops.functions.text import ci
from parkops.operators.common import clamp_limit, head

WEATHER_CLOSED = "ClosedDueToWeather"


def apply_weather(attraction: DataFrame, readings: DataFrame) -> DataFrame:
    """Attraction statuses after a batch of weather readings."""
    sev = ci("SeverityLevel")
    flags = readings.agg(F.max(F.when(sev == "high", 1).otherwise(0)).alias("_high"),
                         F.max(F.when(sev == "medium", 1).otherwise(0)).alias("_medium"))
    out = attraction.crossJoin(F.broadcast(flags))
    closes = (F.coalesce(F.col("_high"), F.lit(0)) == 1) | (
        (F.coalesce(F.col("_medium"), F.lit(0)) == 1) & (ci("AttractionType") == "ride"))
    return out.withColumn("Status", F.when(closes, F.lit(WEATHER_CLOSED)).otherwise(F.col("Status"))) \
        .select(attraction.columns)


def weather_impact(attraction: DataFrame, weather: DataFrame) -> DataFrame:
    """Weather-closed attractions counted against each weather date and severity.

    The report joins every reading to every attraction closed *now* (there
    is no join key), so each group's count is its number of readings times
    the number of closed attractions, and there are no rows when nothing is
    closed.  That product is computed directly instead of materialising the
    pairs.
    """
    closed = attraction.filter(F.col("Status") == WEATHER_CLOSED).agg(F.count(F.lit(1)).alias("_closed"))
    groups = weather.groupBy("WeatherDate", "SeverityLevel").agg(F.count(F.lit(1)).alias("_readings"))
    return (groups.crossJoin(F.broadcast(closed)).filter(F.col("_closed") > 0)
            .select("WeatherDate", "SeverityLevel",
                    (F.col("_readings") * F.col("_closed")).alias("AffectedAttractions")))


def recent_weather(weather: DataFrame, limit: int | None = 30) -> DataFrame:
    """The latest readings by date, then ID, descending (top-k)."""
    return head(weather, [F.col("WeatherDate").desc(), F.col("WeatherID").desc()], clamp_limit(limit, 30, 100))
