"""Remove passages of three or more lines that occurred before, in the same or an earlier document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _identified(documents: DataFrame) -> DataFrame:
    """With ``_doc``, by which documents are ordered: id, then a hash that tells texts of the same id apart."""
    return documents.withColumn("_doc", F.struct(F.col("doc_id"), F.xxhash64("text").alias("hash")))


def find_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """The runs of lines to remove from each document: _doc, runs (first, beyond; lines from 0).

    Every ``window`` consecutive lines are one hash; all occurrences but the
    first, by document and place, cover their lines.  Covered lines that touch
    or overlap form a run.  Windows of blank or ruled lines alone are layout and
    never count as repeated.
    """
    # the first line's hash beside that of the window: 128 bits in all
    # an odd number for a line with a letter or digit, an even one for a blank or ruled line
    lines = F.transform(F.split("text", "\n"), lambda line: F.when(line.rlike(r"[\p{L}\p{N}]"), F.xxhash64(F.trim(line)).bitwiseOR(1))
                        .otherwise(F.xxhash64(F.trim(line)).bitwiseAND(-2)))
    starts = F.when(F.size("lines") >= window, F.sequence(F.lit(0), F.size("lines") - window))
    starts = F.filter(starts, lambda at: F.exists(F.slice("lines", at + 1, window), lambda line: line % 2 != 0))
    rows = (_identified(documents.select("doc_id", "text").where("text IS NOT NULL")).select("_doc", lines.alias("lines"))
            .select("_doc", "lines", F.explode(starts).alias("at"))
            .select("_doc", "at", F.xxhash64(*[F.get("lines", F.col("at") + i) for i in range(window)]).alias("hash"), F.get("lines", "at").alias("line")))
    repeated = (rows.groupBy("hash", "line").agg(F.min(F.struct("_doc", "at")).alias("first"), F.max(F.struct("_doc", "at")).alias("last"))
                .where("first <> last"))
    later = rows.join(repeated, ["hash", "line"]).where(F.struct("_doc", "at") > F.col("first")).select("_doc", "at").distinct()

    by_place = Window.partitionBy("_doc").orderBy("at")
    apart = (F.col("at") > F.lag("at").over(by_place) + window).cast("int")
    return (later.withColumn("apart", F.coalesce(apart, F.lit(1))).withColumn("run", F.sum("apart").over(by_place))
            .groupBy("_doc", "run").agg(F.min("at").alias("first"), (F.max("at") + window).alias("beyond"))
            .groupBy("_doc").agg(F.collect_list(F.struct("first", "beyond")).alias("runs")))


def drop_repeated_lines(documents: DataFrame, window: int = 3, counts: bool = False) -> DataFrame:
    """``documents`` (doc_id, text, n_chars and any other columns) without lines of passages that occurred before.

    Lines are compared without outer blanks.  ``counts`` adds n_lines and
    n_removed.  Documents of fewer lines than ``window``, null and empty texts
    stay as they are.  Rows that repeat both id and text are one document that
    was delivered twice, and get the same result.  Documents that lose every
    line stay, with an empty text.
    """
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.exists("_runs", lambda r: (i >= r.first) & (i < r.beyond))), "\n")
    runs = find_repeated_lines(documents, window).withColumnRenamed("runs", "_runs")
    found, own = _identified(documents).join(runs, "_doc", "left"), documents.columns
    changed = {"text": F.when(F.col("_runs").isNull(), F.col("text")).otherwise(kept)}
    if counts:
        removed = F.aggregate("_runs", F.lit(0), lambda n, r: n + r.beyond - r.first)
        found = found.withColumns({"n_lines": F.when(F.length("text") > 0, F.size(F.split("text", "\n"))).otherwise(0).cast("long"),
                                   "n_removed": F.coalesce(removed, F.lit(0)).cast("long")})
    found = found.withColumns(changed)
    if "n_chars" in own:
        found = found.withColumn("n_chars", F.when(F.col("_runs").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return found.select(*own, *["n_lines", "n_removed"] * counts)
