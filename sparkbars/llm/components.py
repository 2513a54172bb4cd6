"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.shared_tables import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link all neighbours `b` of each `a` to the smallest of them and `a`; edges never get longer paths."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(smallest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) for every node of `edges`, whose columns `a` and `b` are nodes.

    Edges are turned towards the smallest known node again and again, alternating between larger and smaller
    neighbours, until each component is a star. The number of rounds grows with the logarithm of the graph; each
    round has at most as many edges as the one before, and its result is written to the shared folder.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = _to_smallest(larger.distinct())
        linked = smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = stored(linked.filter("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
