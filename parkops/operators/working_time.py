"""Time worked, from periods that may overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def pair_punches(punches: DataFrame, longest_hours: int = 24) -> dict[str, DataFrame]:
    """Split ``punches`` (EmployeeID, PunchTime, Punch: In or Out) into ``periods`` (EmployeeID, Start, End) and ``unpaired`` ones.

    An In that an Out follows directly, in less than ``longest_hours``, is a
    period.  Of punches at the same time, an In comes first.
    """
    order = Window.partitionBy("EmployeeID").orderBy("PunchTime", "Punch")
    beside = lambda shift, name: shift(F.struct("PunchTime", "Punch")).over(order).alias(name)
    known = punches.select("EmployeeID", "PunchTime", "Punch", beside(F.lead, "next"), beside(F.lag, "previous"))
    pairs = lambda a, b: ((F.col(f"{a}Punch") == "In") & (F.col(f"{b}Punch") == "Out") & (F.col(f"{b}PunchTime") < F.col(f"{a}PunchTime") + F.make_dt_interval(hours=F.lit(longest_hours))))
    opens, closes = F.coalesce(pairs("", "next."), F.lit(False)), F.coalesce(pairs("previous.", ""), F.lit(False))
    return {"periods": known.where(opens).select("EmployeeID", F.col("PunchTime").alias("Start"), F.col("next.PunchTime").alias("End")),
            "unpaired": known.where(~opens & ~closes).select(punches.columns)}


def merge_periods(periods: DataFrame, key: str = "EmployeeID") -> DataFrame:
    """Periods (``key``, Start, End) that touch or overlap become one; empty and reversed ones go."""
    by_start = Window.partitionBy(key).orderBy("Start", "End")
    reached = F.max("End").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("Start") > reached).cast("int"), F.lit(1))
    return (periods.where("Start < End").withColumn("_apart", apart).withColumn("_run", F.sum("_apart").over(by_start))
            .groupBy(key, "_run").agg(F.min("Start").alias("Start"), F.max("End").alias("End")).drop("_run"))


def subtract_periods(periods: DataFrame, known: DataFrame, key: str = "EmployeeID") -> DataFrame:
    """What of ``periods`` no period of ``known`` covers; other columns of ``periods`` are kept.

    A null End is open: it lasts until the next known period starts, or stays open.
    """
    last = F.lit("9999-12-31").cast("timestamp_ntz")
    taken = merge_periods(known.select(key, "Start", F.coalesce("End", last).alias("End")), key)
    held = taken.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("Start", "End"))).alias("_held"))  # the periods of one person
    end = F.coalesce("End", last)
    inside = F.filter(F.coalesce("_held", F.array().cast("array<struct<Start: timestamp_ntz, End: timestamp_ntz>>")), lambda x: (x.Start < end) & (x.End > F.col("Start")))
    starts, ends = F.concat(F.array("Start"), F.transform(inside, lambda x: x.End)), F.concat(F.transform(inside, lambda x: x.Start), F.array(end))
    free = F.filter(F.arrays_zip(starts.alias("Start"), ends.alias("End")), lambda x: x.Start < x.End)
    left = periods.join(held, key, "left").withColumn("_free", F.explode(free))
    return left.withColumn("Start", F.col("_free.Start")).withColumn("End", F.nullif(F.col("_free.End"), last)).select(periods.columns)


def hours_by_month(periods: DataFrame) -> DataFrame:
    """Hours per EmployeeID and Month (its first day) that at least one of ``periods`` (EmployeeID, Start, End) covers."""
    months = F.explode(F.sequence(F.trunc("Start", "month"), F.trunc("End", "month"), F.make_ym_interval(months=F.lit(1)))).alias("Month")
    first, beyond = F.greatest("Start", F.col("Month").cast("timestamp_ntz")), F.least("End", F.add_months("Month", 1).cast("timestamp_ntz"))
    spent = F.timestamp_diff("MICROSECOND", first, beyond)
    return (merge_periods(periods).select("EmployeeID", "Start", "End", months).groupBy("EmployeeID", "Month")
            .agg((F.sum(spent) / 3_600_000_000).alias("Hours")).where("Hours > 0"))
