"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_dir


def with_least(edges: DataFrame) -> DataFrame:
    """Each edge with m, the smallest b of its a; a join, so that the edges of one node may be split."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("m")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for edges (a, b) of bigints; the component is its smallest node.

    Each round, every node links its larger neighbours to its smallest
    neighbour, and then links itself and its smaller neighbours to that
    smallest one. The graph becomes a set of stars after a number of rounds
    that grows with the logarithm of its size. Each round is written to the
    shared checkpoint folder. Loops and repeated edges do no harm; an edge
    with a null end is ignored.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(
        "a > b").distinct().checkpoint()
    before = None
    while True:
        both = with_least(edges.union(edges.select("b", "a")))
        edges = (both.filter("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        edges = (with_least(edges)
                 .select(F.inline(F.array(F.struct(F.col("a"), F.col("m").alias("b")),
                                          F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
                 .filter("a > b").distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
