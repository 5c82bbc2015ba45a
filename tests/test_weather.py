import datetime as dt

from parkops.operators import weather


def _attractions(spark):
    return spark.createDataFrame(
        [(1, "Ride", "Open"), (2, "Show", "NeedsMaintenance"), (3, "ride ", "ClosedDueToWeather")],
        "AttractionID long, AttractionType string, Status string")


def test_severity_rules(spark):
    a = _attractions(spark)
    schema = "WeatherID long, WeatherDate date, SeverityLevel string"
    low = spark.createDataFrame([(1, dt.date(2026, 1, 1), "Low")], schema)
    medium = spark.createDataFrame([(1, dt.date(2026, 1, 1), "Low"), (2, dt.date(2026, 1, 2), "Medium")], schema)
    high = spark.createDataFrame([(1, dt.date(2026, 1, 1), "High")], schema)
    status = lambda df: {r.AttractionID: r.Status for r in weather.apply_weather(a, df).collect()}
    assert status(low) == {1: "Open", 2: "NeedsMaintenance", 3: "ClosedDueToWeather"}
    assert status(medium) == {1: "ClosedDueToWeather", 2: "NeedsMaintenance", 3: "ClosedDueToWeather"}
    assert set(status(high).values()) == {"ClosedDueToWeather"}


def test_impact_is_readings_times_closed(spark):
    a = _attractions(spark).union(spark.createDataFrame([(4, "Game", "ClosedDueToWeather")], _attractions(spark).schema))
    w = spark.createDataFrame([(1, dt.date(2026, 1, 1), "Low"), (2, dt.date(2026, 1, 1), "Low"),
                               (3, dt.date(2026, 1, 2), "High")], "WeatherID long, WeatherDate date, SeverityLevel string")
    got = {(r.WeatherDate.day, r.SeverityLevel): r.AffectedAttractions for r in weather.weather_impact(a, w).collect()}
    assert got == {(1, "Low"): 4, (2, "High"): 2}
    none_closed = _attractions(spark).filter("AttractionID < 3")
    assert weather.weather_impact(none_closed, w).count() == 0
