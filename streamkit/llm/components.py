"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.llm.common import saved


def are_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` has one edge only and no ``b`` is an ``a`` too."""
    ends = edges.select(F.col("a").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: long) with the smallest node it can reach.

    Alternates two steps until all edges lead to their component's smallest node: each node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself to
    their smallest.  Each step is a minimum per node joined back to the edges,
    so a node with very many neighbours is never gathered in one place.
    Returns ``node``, ``component``; null ends and loops are ignored.
    """
    edges = edges.select("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = saved(edges.distinct(), "edges")
    while not are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")).select("n", F.least("n", "m").alias("m"))
        # every edge is seen from its smaller end: the larger end moves to that end's smallest neighbour
        larger = edges.join(least, F.col("b") == F.col("n")).select("a", F.col("m").alias("b"))
        larger = saved(larger.where("a <> b").distinct(), "edges")
        least = larger.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        smaller = larger.join(least, F.col("a") == F.col("n")).select(F.explode(F.array(
            F.struct(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")),
            F.struct(F.col("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = saved(smaller.where("a <> b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
