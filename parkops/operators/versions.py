"""Find what changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_versions(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` that was added, deleted or changed.

    Returns the key, Change ('added', 'deleted' or 'changed'), ChangedColumns
    in table order (empty unless changed), and the other columns as the
    structs Old and New (null where the row is missing).  Values compare
    exactly; null equals null.  Both versions have the same columns, and a key
    at most once.

    Whole rows only move for keys whose row hashes differ, so two large
    versions with few changes cost a join of keys and hashes.
    """
    columns = [c for c in after.columns if c != key]
    # hashing skips nulls, so where they stand is hashed too
    row_hash = F.xxhash64(*columns, *[F.isnull(c) for c in columns])
    hashes = before.select(key, row_hash.alias("_old")).join(after.select(key, row_hash.alias("_new")), key, "full_outer")
    differing = hashes.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(key)
    old, new = (df.join(differing, key, "left_semi").select(key, F.struct(*columns).alias(name)) for df, name in ((before, "Old"), (after, "New")))
    change = F.when(F.isnull("Old"), "added").when(F.isnull("New"), "deleted").otherwise("changed")
    names = F.array_compact(F.array(*[F.when(~F.col("Old")[c].eqNullSafe(F.col("New")[c]), F.lit(c)) for c in columns]))
    return (old.join(new, key, "full_outer").withColumn("Change", change)
            .select(key, "Change", F.when(F.col("Change") == "changed", names).otherwise(F.array().cast("array<string>")).alias("ChangedColumns"), "Old", "New"))
