"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.workers import join_groups, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(a, b)`` to the smallest node it can reach.

    Returns ``(node, component)`` for nodes with at least one edge to another
    node; nodes whose component is themselves are included. Alternating star
    contractions halve the distances to the smallest node, each written to the
    checkpoint folder, until nothing changes. An empty edge list gives an empty
    result.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "component-edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = stored(_small_star(_large_star(edges)), "component-edges")
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    smallest = _smallest_neighbours(both)
    return (join_groups(both.where("v > u"), smallest, ["u"])
            .select(F.col("v").alias("a"), F.least("u", "m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    smallest = _smallest_neighbours(down)
    moved = join_groups(down, smallest, ["u"]).where("v <> m").select(
        F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """The smallest neighbour ``m`` of each node ``u``, and the number ``n`` of its edges.

    A node can be linked with a third of all others. The result is stored, so that
    joins with it can split such nodes.
    """
    return stored(edges.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")), "smallest-neighbours")
