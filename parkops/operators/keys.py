"""Dense key assignment without a single-partition window.

New rows get keys that continue from the current maximum, in a given
order.  ``row_number()`` over a global order would run in one task, so the
rows are cut into blocks of the ordering column: each block is counted
(partial aggregation), a window over the small per-block counts gives each
block's offset, and ``row_number()`` runs per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def assign_ids(rows: DataFrame, order_cols: list[str], id_col: str, start_after,
               block_col: str | None = None, block: int = 1 << 20) -> DataFrame:
    """Add ``id_col`` = ``start_after`` + 1, 2, ... following ``order_cols``.

    ``block_col`` is a numeric column that increases with the order (for
    example a sequence number or a day); rows are split into blocks of
    ``block`` units of it.  Without one, all rows form one block.
    ``start_after`` is a value or a one-row Column expression source such as
    ``F.lit(max_key)``; pass the maximum existing key (0 when empty).
    """
    if block_col is not None:
        b = F.floor(F.col(block_col) / F.lit(block))
    else:
        b = F.lit(0)
    staged = rows.withColumn("_kb", b)
    sizes = staged.groupBy("_kb").agg(F.count(F.lit(1)).alias("_kn"))
    before = Window.orderBy("_kb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_kb", F.coalesce(F.sum("_kn").over(before), F.lit(0)).alias("_koff"))
    within = Window.partitionBy("_kb").orderBy(*order_cols)
    start = start_after if isinstance(start_after, F.Column) else F.lit(start_after)
    return (staged.join(offsets, "_kb")
            .withColumn(id_col, (start + F.col("_koff") + F.row_number().over(within)).cast("bigint"))
            .drop("_kb", "_koff"))


def max_key(df: DataFrame, key: str) -> int:
    """The largest existing key, 0 for an empty table (one aggregate value)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def dense_rank_desc(df: DataFrame, value_col: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = dense rank of ``value_col``, 1 for the largest, without a global window.

    Distinct values are dealt to ranges between fixed quantiles; each range's
    distinct count gives its offset (a window over one row per range), and
    values are ranked inside their range.  Null values rank last.
    """
    values = df.select(value_col).distinct()
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    number = F.col(value_col).cast("double")
    edges = values.select(number.alias("v")).approxQuantile("v", [i / n for i in range(1, n)], 0.01)
    above = sum([(number < edge).cast("int") for edge in sorted(set(edges))], F.lit(0))
    ranged = values.withColumn("_rp", F.coalesce(above, F.lit(n)))
    sizes = ranged.groupBy("_rp").agg(F.count(F.lit(1)).alias("_rn"))
    offsets = sizes.select("_rp", F.coalesce(F.sum("_rn").over(
        Window.orderBy("_rp").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_roff"))
    within = Window.partitionBy("_rp").orderBy(F.col(value_col).desc_nulls_last())
    ranks = (ranged.join(offsets, "_rp")
             .select(value_col, (F.col("_roff") + F.row_number().over(within)).cast("int").alias(out_col)))
    return df.join(ranks, df[value_col].eqNullSafe(ranks[value_col]), "left").drop(ranks[value_col])
