"""Connected groups of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.storage import merged, stored


def _hang_on_least(edges: DataFrame) -> DataFrame:
    """Hang every neighbour of a node that is larger than it on the least of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    return both.filter("v > u").join(merged(least), "u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _join_smaller(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of every node, and the node, to the least of them; each edge has u > v."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    others = edges.join(merged(least), "u").filter("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return others.unionByName(least.select("u", F.col("least").alias("v"))).distinct()


def connected_groups(links: DataFrame, first: str, second: str) -> DataFrame:
    """The least id of each linked node's group, as (id, group); the least node itself has no row.

    Alternates two steps that keep the groups and shorten every path until
    each group is a star around its least id. Both only move minima between
    neighbours, so no task sees a whole group; the number of rounds grows with the
    logarithm of the longest path.
    """
    u, v = F.greatest(first, second), F.least(first, second)
    edges = stored(links.select(u.alias("u"), v.alias("v")).filter("u > v").distinct(), "group-edges")
    before = None
    while True:
        edges = stored(_join_smaller(_hang_on_least(edges)), "group-edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("group"))
        before = state
