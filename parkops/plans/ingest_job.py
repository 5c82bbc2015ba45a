"""Ingest: raw operations tables to typed, cleaned, published tables.

For each table the job reads the raw Parquet with the declared schema (older
files get defaults for optional columns; a missing required column stops
the job), sets aside rows that cannot be loaded, canonicalises status text,
and writes the rest.  Set-aside rows are written with their reason:

* ``null_key``: the first column (the key) is null;
* ``duplicate_row``: the row repeats, in every column, a row already kept;
* ``redelivered``: a stock movement whose ``seq`` was already kept (the feed
  re-delivers copies).

Large fact tables are written partitioned by month.  All outputs of a run
are published together by one commit record (see
:mod:`parkops.sources.publish`), so a failed run leaves nothing visible and a
rerun on the same input writes the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkops.functions.text import canonical_status
from parkops.session import fresh_subdir
from parkops.sources import publish
from parkops.sources.tables import PARK_TABLES, SCHEMAS, check_files, read_table

# Event-time column of each large fact table, used for monthly partitions.
MONTH_PARTITIONED = {
    "transactionlog": "Date",
    "stock_movement": "ts",
    "ticket": "IssueDate",
    "review": "DateSubmitted",
    "maintenancealert": "CreatedAt",
}
STATUS_CANONICAL = ("maintenance", "maintenanceassignment")
SUMMARY_SCHEMA = "TableName string, RowsRead bigint, RowsWritten bigint, RowsQuarantined bigint"


def split_rows(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(kept rows, set-aside rows with ``Reason``) for one raw table.

    Duplicates are found by grouping, never by a window over the key, so a
    key or row repeated many times is still a partial aggregate.  Every
    extra copy becomes one set-aside row.
    """
    cols = df.columns
    key = cols[0]
    null_key = df.filter(F.col(key).isNull()).withColumn("Reason", F.lit("null_key"))
    rest = df.filter(F.col(key).isNotNull())
    if table == "stock_movement":
        grouped = rest.groupBy(key).agg(F.first(F.struct(*cols)).alias("_row"), F.count(F.lit(1)).alias("_n"))
        reason = "redelivered"
    else:
        grouped = rest.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).select(
            F.struct(*cols).alias("_row"), "_n")
        reason = "duplicate_row"
    kept = grouped.select("_row.*")
    extra = (grouped.filter(F.col("_n") > 1)
             .select(F.explode(F.array_repeat(F.col("_row"), (F.col("_n") - 1).cast("int"))).alias("_row"))
             .select("_row.*").withColumn("Reason", F.lit(reason)))
    return kept, null_key.unionByName(extra)


def clean(df: DataFrame, table: str) -> DataFrame:
    if table in STATUS_CANONICAL:
        df = df.withColumn("Status", canonical_status("Status"))
    if table in MONTH_PARTITIONED:
        df = df.withColumn("month", F.date_format(MONTH_PARTITIONED[table], "yyyy-MM"))
    return df


def load_park_tables(spark: SparkSession, raw_dir: str, out_root: str,
                     tables: tuple[str, ...] = PARK_TABLES) -> DataFrame:
    """Run the ingest for ``tables`` and return one summary row per table."""
    run_id = publish.new_run_id()
    summary = []
    for table in tables:
        check_files(spark, raw_dir, table)
        raw = read_table(spark, raw_dir, table)
        kept, aside = split_rows(raw, table)
        kept_path = publish.write_version(clean(kept, table), out_root, table, run_id,
                                          ["month"] if table in MONTH_PARTITIONED else None)
        aside_path = publish.write_version(aside, out_root, f"_quarantine_{table}", run_id)
        read = raw.count()
        written = spark.read.parquet(kept_path).count()
        quarantined = spark.read.parquet(aside_path).count()
        summary.append((table, read, written, quarantined))
    publish.commit(spark, out_root, run_id, list(tables))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def run_load_park_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_park_tables(spark, tables_dir, fresh_subdir(spark, "park-tables"))


LOAD_PARK_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS TableName, CAST((SELECT COUNT(*) FROM {t}) AS BIGINT) AS RowsRead,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT {'seq' if t == 'stock_movement' else '*'} FROM {t}
             WHERE {SCHEMAS[t].fields[0].name} IS NOT NULL)) AS BIGINT) AS RowsWritten,
       CAST((SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT {'seq' if t == 'stock_movement' else '*'} FROM {t}
             WHERE {SCHEMAS[t].fields[0].name} IS NOT NULL)) AS BIGINT) AS RowsQuarantined"""
    for t in PARK_TABLES)
