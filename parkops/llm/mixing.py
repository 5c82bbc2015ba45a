"""Mix sources in given shares: blocks of words, drawn into output shards.

The words of a source lie in a row and are cut into blocks of one length.  A
source gets as many draws as its target asks for; every draw falls into a
random shard, so the sources in a shard are counted by a multinomial, while a
source's total stays what its target says.  A keyed permutation of the
source's block numbers tells which block a draw takes.  No random state is
kept: the same rows and key give the same mix, however the input is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parkops.session import fresh_subdir

#: Words are separated by ASCII white space.
_WORD = r"[^\x20\x09-\x0D]+"
#: Parts by hash in which each source's documents are laid in a row.
_PARTS = 65_536


def permuted(number: Column, size: Column, *key: Column, rounds: int = 32) -> Column:
    """A keyed permutation of the numbers below ``size``: in each round a number may swap places with its partner."""
    def turn(at: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(i, *key), size) - at, size)
        return F.when(F.xxhash64(i, F.greatest(at, partner), *key) % 2 == 0, partner).otherwise(at)
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), number, turn)


def share_out(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Add ``target``: ``sources`` (source_size, weight; a row per source) share ``total`` times all sizes by weight.

    A target stops at ``most`` times the source's size, and the others share
    what is left by weight, until no target is above.
    """
    everything, limit = Window.partitionBy(), most * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), "weight").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(by_limit), F.lit(0.0))
    # the level of a unit of weight if all sources before this one have reached their limits
    level = (total * F.sum("source_size").over(everything) - before(limit)) / (F.sum("weight").over(everything) - before("weight"))
    levels = sources.withColumn("level", level)
    right = F.max(F.when(limit / F.col("weight") >= F.col("level"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least(limit, F.coalesce(right, F.lit(most)) * F.col("weight"))).drop("level")


def mix_sources(documents: DataFrame, weights: DataFrame, total: float = 1.5, most: int = 2, block: int = 2048, shard_blocks: int = 4096,
                key: int = 1) -> DataFrame:
    """Draw a mix of ``documents`` (doc_id, text, source) in which sources count by ``weights`` (source, weight).

    The mix has ``total`` times as many words as the documents.  Returns a row
    per document: doc_id, size (words), source_size, target (words that the
    mix should take of its source), and takes, the pieces of the document in
    the mix: shard, place (pieces of a shard are ordered by it, then by source
    offset), offset in the source, first and beyond (words of the document).

    A source's words differ from its target by less than two blocks.  No word
    is taken more than ``most`` times.  Null and empty texts have no words and
    aren't taken; a null source is a source of its own; repeated rows count as
    often as they occur; an empty table gives no rows.  Sources without a
    weight, or with none above 0, are left out of the mix with target 0.
    """
    spark = documents.sparkSession
    path = fresh_subdir(spark, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    (documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("hash"))
     .write.parquet(path))
    docs = spark.read.parquet(path)

    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    own = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight")).where("weight > 0")
    known = sizes.join(own, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    blocks = F.ceil(F.col("source_size") / block)
    draws = F.when(F.col("source_size") > 0, F.least(most * blocks, F.round(F.col("target") * blocks / F.col("source_size")).cast("long"))).otherwise(0)
    plan = (share_out(known, total, most).withColumns({"blocks": blocks, "draws": draws, "nth": F.row_number().over(Window.orderBy("source"))})
            .withColumn("shards", F.ceil(F.sum("draws").over(Window.partitionBy()) / shard_blocks)).checkpoint())  # a row per source

    # where each document starts in the row of its source's words
    placed = docs.join(plan.select(F.col("source").alias("named"), "nth", "source_size", "target"), F.col("source").eqNullSafe(F.col("named")), "left")
    placed = placed.drop("named").withColumn("part", F.pmod("hash", F.lit(_PARTS)))
    earlier = Window.partitionBy("nth").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.where("nth IS NOT NULL AND size > 0").groupBy("nth", "part").agg(F.sum("size").alias("words"))
    parts = parts.select("nth", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("nth", "part").orderBy("hash", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    rows = placed.where("size > 0").join(parts, ["nth", "part"]).withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    at = F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)))
    pieces = (rows.select("nth", "row", "start", "size", at.alias("block"))
              .select("nth", "block", "row", F.greatest("start", F.col("block") * block).alias("offset"), "start",
                      F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block).alias("end")))

    # draws are numbered through in every source; long rows of them are made in several tasks
    chunk, tasks = 65_536, int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = plan.where("draws > 0").select("nth", "blocks", "draws", "shards", F.explode(F.expr(f"sequence(0, draws - 1, {chunk})")).alias("from"))
    drawn = (chunks.repartition(tasks, "nth", "from")
             .select("nth", "blocks", "shards", F.explode(F.expr(f"sequence(from, least(from + {chunk}, draws) - 1)")).alias("draw")))
    turn = F.floor(F.col("draw") / F.col("blocks"))  # every block is taken once before any is taken again
    chance = F.xxhash64(F.lit(key), "nth", "draw")
    drawn = drawn.select("nth", permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.lit(key), F.col("nth"), turn).alias("block"),
                         F.pmod(chance, F.col("shards")).alias("shard"), F.xxhash64(chance).alias("place"))

    piece = F.struct("shard", "place", "offset", (F.col("offset") - F.col("start")).alias("first"), (F.col("end") - F.col("start")).alias("beyond"))
    # both sides grow with the documents, though Spark can't tell from a row that holds a range of draws
    takes = drawn.join(pieces.hint("merge"), ["nth", "block"]).groupBy("row").agg(F.array_sort(F.collect_list(piece)).alias("takes"))
    none = F.array().cast("array<struct<shard: long, place: long, offset: long, first: long, beyond: long>>")
    return (placed.join(takes, "row", "left")
            .select("doc_id", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"),
                    F.coalesce("takes", none).alias("takes")))
