"""Jobs over the weather readings of the park."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkops.operators import weather
from parkops.sources.tables import Tables


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/weather.parquet")


def run_apply_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attraction statuses after all stored readings."""
    return weather.apply_weather(Tables(spark, tables_dir).attraction, _readings(spark, tables_dir))


def run_weather_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_impact(Tables(spark, tables_dir).attraction, _readings(spark, tables_dir))


def run_recent_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.recent_weather(_readings(spark, tables_dir), limit=30)


RECENT_WEATHER_SQL = "SELECT * FROM weather ORDER BY WeatherDate DESC NULLS LAST, WeatherID DESC LIMIT 30"

WEATHER_IMPACT_SQL = """
WITH closed AS (SELECT COUNT(*) AS c FROM attraction WHERE Status = 'ClosedDueToWeather')
SELECT WeatherDate, SeverityLevel, CAST(COUNT(*) * (SELECT c FROM closed) AS BIGINT) AS AffectedAttractions
FROM weather WHERE (SELECT c FROM closed) > 0 GROUP BY WeatherDate, SeverityLevel
"""

APPLY_WEATHER_SQL = """
WITH worst AS (SELECT bool_or(lower(rtrim(SeverityLevel)) = 'high') AS high, bool_or(lower(rtrim(SeverityLevel)) = 'medium') AS medium FROM weather)
SELECT AttractionID, AttractionName, AttractionType, AreaID,
       CASE WHEN (SELECT high FROM worst) OR (SELECT medium FROM worst) AND lower(rtrim(AttractionType)) = 'ride'
            THEN 'ClosedDueToWeather' ELSE Status END AS Status,
       QueueCount, SeverityLevel
FROM attraction
"""
