"""Connected components of a graph given by links, without holding it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkops.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a long, b long) can reach: node, component.

    Every step links all neighbours of a node to the smallest among them,
    first the larger ones, then the smaller ones, until only stars around the
    components' smallest nodes are left.  The smallest neighbour comes from an
    aggregate that is joined back, so a node with very many links is no single
    task's work.  Each step is written to the shared checkpoint folder.

    Nodes that occur only in links to themselves are not returned; rows with a
    null are ignored; repeated links count once.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    shared_dir(links.sparkSession)
    # a is always the larger node
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()).checkpoint()
    before, now = None, state(edges)
    while now != before and now[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        edges = (smaller.select("a", F.col("least").alias("b")).unionByName(smaller.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                 .distinct().checkpoint())
        before, now = now, state(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
