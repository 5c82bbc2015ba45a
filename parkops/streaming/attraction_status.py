"""Keep attraction status current from one ordered stream of weather and status events.

Events are rows (seq, Kind, AttractionID, Status, SeverityLevel): Kind
'weather' carries a reading's SeverityLevel, Kind 'status' a status change
for one attraction.  Each micro-batch is applied in ``seq`` order to the
status table left by the previous batch: per attraction the latest event
that touches it wins (a High reading touches all, a Medium reading rides),
and every status change to NeedsMaintenance raises an alert.

The table is the stream's state: ``foreachBatch`` writes the new table of
batch ``n`` to ``<out>/attraction/batch=n`` and the next batch starts from
the highest batch written, so a replayed batch rewrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkops.functions.text import ci
from parkops.operators.maintenance import maintenance_alerts
from parkops.operators.weather import WEATHER_CLOSED

EVENT_SCHEMA = "seq long, Kind string, AttractionID long, Status string, SeverityLevel string"


def apply_events(attraction: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """Apply one batch of events to the status table; returns the table and raised alerts."""
    weather = events.filter(ci("Kind") == "weather")
    sev = ci("SeverityLevel")
    last = weather.agg(F.max(F.when(sev == "high", F.col("seq"))).alias("_high_seq"),
                       F.max(F.when(sev.isin("high", "medium"), F.col("seq"))).alias("_ride_seq"))
    changes = (events.filter(ci("Kind") == "status").groupBy("AttractionID")
               .agg(F.max_by("Status", "seq").alias("_status"), F.max("seq").alias("_status_seq")))
    t = attraction.crossJoin(F.broadcast(last)).join(changes, "AttractionID", "left")
    weather_seq = F.when(ci("AttractionType") == "ride", F.col("_ride_seq")).otherwise(F.col("_high_seq"))
    status = (F.when(weather_seq.isNotNull() & (F.col("_status_seq").isNull() | (weather_seq > F.col("_status_seq"))),
                     F.lit(WEATHER_CLOSED))
              .when(F.col("_status_seq").isNotNull(), F.col("_status"))
              .otherwise(F.col("Status")))
    table = t.withColumn("Status", status).select(attraction.columns)
    updates = (events.filter(ci("Kind") == "status")
               .join(attraction.select("AttractionID", "AttractionName", "SeverityLevel"), "AttractionID")
               .select("seq", "AttractionID", "AttractionName", "Status", attraction["SeverityLevel"]))
    return {"table": table, "alerts": maintenance_alerts(updates)}


def run_status_stream(spark: SparkSession, events_source: str, initial: DataFrame, out_dir: str,
                      checkpoint: str, files_per_batch: int | None = 1, available_now: bool = True):
    """Start the stream; tables and alerts land under ``out_dir`` per batch."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    events = reader.parquet(events_source)
    initial_path = f"{out_dir}/attraction/batch=-1"
    initial.write.mode("overwrite").parquet(initial_path)

    def current(batch_id: int) -> DataFrame:
        tables = spark.read.parquet(f"{out_dir}/attraction")
        prev = tables.filter(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
        return tables.filter(F.col("batch") == prev).drop("batch")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = apply_events(current(batch_id), batch)
        out["table"].write.mode("overwrite").parquet(f"{out_dir}/attraction/batch={batch_id}")
        out["alerts"].write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start()


def latest_table(spark: SparkSession, out_dir: str) -> DataFrame:
    tables = spark.read.parquet(f"{out_dir}/attraction")
    last = tables.agg(F.max("batch")).first()[0]
    return tables.filter(F.col("batch") == last).drop("batch")
