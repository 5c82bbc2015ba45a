"""Streaming reads of park tables from a folder or a file pattern."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parkops.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, name: str, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` at ``path`` with its declared schema.

    ``path`` is a folder that receives new files, or a file pattern; for a
    pattern the enclosing folder is the base path.  ``files_per_batch``
    bounds each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_pattern(path) or path.endswith(".parquet"):
        pattern = path if _is_pattern(path) else path + "*"
        return reader.option("basePath", _base_of(pattern)).parquet(pattern)
    return reader.parquet(path)


def _is_pattern(path: str) -> bool:
    return any(ch in path for ch in "*?[{")


def _base_of(pattern: str) -> str:
    """The folder above the first path component that holds a wildcard."""
    parts = pattern.rstrip("/").split("/")
    fixed = []
    for part in parts[:-1]:
        if _is_pattern(part):
            break
        fixed.append(part)
    return "/".join(fixed) or os.sep
