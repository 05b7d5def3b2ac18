"""Connected components of a graph with integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import skew_join
from ordermill.scratch import drop_materialized, materialize_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `(node, component)` for each non-isolated node in the two-column `edge_list`.

    A component's id is its minimum node. Large-star and small-star steps alternate until the graph
    is a star forest, which takes a number of iterations that grows with the logarithm of the
    longest path (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = materialize_table(edges.where(F.col("high") > F.col("low")).distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize_table(_small_star(_large_star(edges)))
        drop_materialized(previous_edges)
    assignments = edges.union(edges.select("low", "low").distinct())
    return assignments.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select("high", "low")
        .union(edges.select("low", "high"))
        .toDF("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = by_node.agg(
        F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
    )
    return node_stats.where(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(edges, _min_neighbours(edges, "low"), "low")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _min_neighbours(edges, "high"), "high", "inner")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()
