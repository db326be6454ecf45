"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.session import materialize, temporary_tables


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, component) for each node with a link to another node.

    The component is the smallest node that can be reached. Every round points
    each node's neighbours at the smallest of them, first the larger neighbours
    and then the smaller ones, until the links are stars around the smallest
    nodes. A node's neighbours are never gathered: rounds use minima and joins.
    Links from a node to itself or to NULL, repeated links and an empty table
    are allowed; they add nothing.
    """
    with temporary_tables(links.sparkSession) as keep:
        edges = materialize(
            links.where(F.col(a) != F.col(b))
            .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
        state = _state(edges)
        while state[0]:
            edges = materialize(_small_star(_large_star(edges)), "links")
            previous, state = state, _state(edges)
            if state == previous:
                break
        roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
        return keep(edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots), "components")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Larger neighbours of each node move to the node's smallest neighbour."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where("v > u").join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()
