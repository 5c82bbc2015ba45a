"""Versioned outputs with a commit record written last.

A job writes every output table of a run to ``<root>/<table>/v-<run>`` and,
only after all of them are complete, writes ``<root>/_commits/<run>``.
Readers take the newest committed run, so a failed or half-finished run is
never visible and a rerun simply commits a new version.  Run IDs sort by
start time.  Nothing is renamed or overwritten in place, which keeps the
scheme safe on object stores.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def new_run_id() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, table: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/v-{run_id}"


def write_version(df: DataFrame, root: str, table: str, run_id: str,
                  partition_by: list[str] | None = None) -> str:
    path = version_path(root, table, run_id)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit(spark: SparkSession, root: str, run_id: str, tables: list[str]) -> None:
    """Make the run's tables visible: one small record, written after every table."""
    record = spark.createDataFrame([(run_id, tables)], "run_id string, tables array<string>")
    record.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/_commits/{run_id}")


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """The committed runs under ``root``, oldest first; none if nothing was published there yet."""
    try:
        commits = spark.read.schema("run_id string, tables array<string>").json(f"{root.rstrip('/')}/_commits/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(r.run_id for r in commits.select("run_id").collect())


def latest_run(spark: SparkSession, root: str) -> str | None:
    runs = committed_runs(spark, root)
    return runs[-1] if runs else None


def read_published(spark: SparkSession, root: str, table: str, run_id: str | None = None) -> DataFrame:
    """The table as of the newest committed run (or ``run_id`` when given)."""
    run_id = run_id or latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return spark.read.parquet(version_path(root, table, run_id))
