"""Distributed connected components, using only joins and aggregations.

Large-star and small-star steps alternate until each component is a star around its smallest node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count never
increases, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from foliocut.operators.groups import join_key_aggregates, skew_safe_left_join
from foliocut.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `input_edges` must have two columns of the same orderable type. Roots are omitted from the
    result, so a missing node is its own root. Duplicate edges, self-loops and edges with a null
    endpoint are ignored. All joins are salted to handle skew from high-degree nodes.
    """
    endpoints = input_edges.toDF("a", "b")
    edges = _materialize_edges(
        endpoints.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    )
    while not _has_converged(edges):
        edges = _materialize_edges(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("high != low").select("high", "low").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest neighbor, if it is smaller."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "lower")
    joined = skew_safe_left_join(edges, min_neighbors, ["low"], spread_by=["high"])
    return joined.select("high", coalesce("lower", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    edges_with_min = join_key_aggregates(
        edges, ["high"], ["low"], F.min("low").alias("lowest")
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges_with_min.select(new_high.alias("high"), col("lowest").alias("low"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter("is_high = 1 AND edges > 1").count() == 0
