"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component: columns ``node`` and ``root``, for every node that
    is in ``edges`` (columns ``a`` and ``b``, non-null, in any order; loops and repeats are harmless).

    Alternating large-star and small-star steps: each node hands its neighbours to its smallest
    neighbour. The edge set shrinks to one star per component in a number of steps that grows with the
    logarithm of the graph, also for long chains, and no node's neighbours are ever gathered.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _hand_over(both, larger=True)
        down = stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = materialize(_hand_over(down, larger=False).distinct())
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionAll(stars.select(F.col("root").alias("node"), "root").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` has one edge and no ``b`` is an ``a``."""
    ends = edges.select(F.col("a").alias("node"), F.lit(2).alias("n")).unionAll(edges.select(F.col("b"), F.lit(1)).distinct())
    return ends.groupBy("node").agg(F.sum("n").alias("n")).where("n > 2").isEmpty()


def _hand_over(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of every node ``a`` to the smallest node among ``a`` and its neighbours: the
    neighbours above ``a`` when ``larger``, otherwise all of them and ``a`` itself."""
    least = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = edges.join(least, "a")
    if larger:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(least.select("a", F.col("low").alias("b")))
    return out.where("a <> b")
