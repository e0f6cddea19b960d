"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microsurvey.llm.common import settled


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Rows (node, component): each node of an edge, with the smallest node
    that it can reach.

    Alternates two star steps: link all larger neighbours of a node to its
    smallest neighbour, then all smaller ones. Both keep components and at
    most the number of edges, so no task ever holds a whole component, and
    the graph becomes a forest of stars after few rounds. Nodes may be of any
    type with an order. Edges with a null end, loops and repeated edges change
    nothing; an edge table without rows gives no rows.
    """
    u, v = F.col(left), F.col(right)
    now = edges.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct()
    now, before = settled(now), None
    while (state := _digest(now)) != before:
        now, before = settled(_small_star(_large_star(now))), state
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(now.select("v", "v").distinct())


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal edge sets: their number and an order-free hash."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low).distinct()
