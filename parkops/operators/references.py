"""Delete and merge rows together with everything that refers to them.

Tables are given by name; the first column of each is its key.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkops.session import shared_dir


class Reference(NamedTuple):
    """``table.column`` holds keys of ``parent``; ``rule`` says what a delete there does here: cascade, set_null or refuse."""
    table: str
    column: str
    parent: str
    rule: str = "cascade"


def _key(tables: dict[str, DataFrame], name: str) -> str:
    return tables[name].columns[0]


def delete_with_references(tables: dict[str, DataFrame], references: list[Reference], parent: str, keys: DataFrame) -> dict[str, DataFrame]:
    """Delete the rows of ``parent`` whose key is in ``keys``, and follow the references level by level.

    A requested row is refused, with nothing deleted on its account, if it or
    any row that would go with it is still referred to under a 'refuse' rule.
    References may form circles.  Returns the new tables and ``outcome``:
    TableName, RowKey and Action ('deleted', or 'refused' for a requested row).
    Requested keys that don't exist have no outcome.
    """
    shared_dir(keys.sparkSession)
    own = _key(tables, parent)
    rows = lambda name, key, root: [F.lit(name).alias("table"), F.col(key).cast("long").alias("row"), root.cast("long").alias("root")]
    wanted = keys.select(F.col(keys.columns[0]).alias(own)).distinct()
    level = reached = tables[parent].join(wanted, own, "left_semi").select(*rows(parent, own, F.col(own))).distinct().checkpoint()
    cascades = [r for r in references if r.rule == "cascade"]
    while cascades and not level.isEmpty():
        found = [tables[r.table].join(level.where(F.col("table") == r.parent).select(F.col("row").alias(r.column), "root"), r.column)
                 .select(*rows(r.table, _key(tables, r.table), F.col("root"))) for r in cascades]
        level = reduce(DataFrame.unionByName, found).distinct().join(reached, ["table", "row", "root"], "left_anti").checkpoint()
        reached = reached.unionByName(level)

    needed = [reached.where(F.col("table") == r.parent).join(tables[r.table].select(F.col(r.column).cast("long").alias("row")).distinct(), "row", "left_semi")
              .select("root") for r in references if r.rule == "refuse"]
    refused = reduce(DataFrame.unionByName, needed, reached.select("root").limit(0)).distinct()
    gone = reached.join(refused, "root", "left_anti").select("table", "row").distinct().checkpoint()

    out = {}
    for name, table in tables.items():
        key = _key(tables, name)
        left = table.join(gone.where(F.col("table") == name).select(F.col("row").alias(key)), key, "left_anti")
        for r in references:
            if r.table == name and r.rule == "set_null":
                lost = gone.where(F.col("table") == r.parent).select(F.col("row").alias("_lost"))
                left = left.join(lost, left[r.column] == lost["_lost"], "left").withColumn(r.column, F.when(F.isnull("_lost"), F.col(r.column))).drop("_lost")
        out[name] = left.select(table.columns)
    outcome = gone.select(F.col("table").alias("TableName"), F.col("row").alias("RowKey"), F.lit("deleted").alias("Action"))
    return out | {"outcome": outcome.unionByName(refused.select(F.lit(parent).alias("TableName"), F.col("root").alias("RowKey"), F.lit("refused").alias("Action")))}


def merge_same_names(tables: dict[str, DataFrame], references: list[Reference], parent: str, name: Column) -> dict[str, DataFrame]:
    """Merge rows of ``parent`` that have the same ``name``: the lowest key stays, and references move to it.

    Rows with a null or empty name stand alone.  Returns the new tables and
    ``outcome``: TableName, RowKey, OldKey and NewKey of every row that changes.
    """
    own = _key(tables, parent)
    named = tables[parent].select(own, name.alias("_name")).where("_name <> ''")
    stays = named.groupBy("_name").agg(F.min(own).alias("NewKey"))
    dropped = named.join(stays, "_name").where(F.col(own) != F.col("NewKey")).select(F.col(own).alias("OldKey"), "NewKey").distinct()
    changed = [dropped.select(F.lit(parent).alias("TableName"), F.col("OldKey").alias("RowKey"), "OldKey", "NewKey")]
    out = tables | {parent: tables[parent].join(dropped, tables[parent][own] == dropped["OldKey"], "left_anti")}
    for r in references:
        moved = tables[r.table].join(dropped, F.col(r.column) == F.col("OldKey"), "left")
        changed.append(moved.where("OldKey IS NOT NULL").select(F.lit(r.table).alias("TableName"), F.col(_key(tables, r.table)).alias("RowKey"), "OldKey", "NewKey"))
        out[r.table] = moved.withColumn(r.column, F.coalesce("NewKey", r.column)).select(tables[r.table].columns)
    return out | {"outcome": reduce(DataFrame.unionByName, changed)}
