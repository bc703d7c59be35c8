"""Distributed connected components of an edge list. No component is collected on one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.joins import skew_join_materialized
from wardline.workspace import materialize


def _orient_edges(pairs: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Return distinct edges directed from the larger id (``node``) to the smaller (``target``)."""
    edges = pairs.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")
    )
    return materialize(edges.filter("node != target").distinct())


def _aggregate_nodes(edges: DataFrame) -> DataFrame:
    """Compute each node's minimum target (``parent``), out-degree and total degree."""
    endpoints = edges.unionByName(edges.select(F.col("target").alias("node")), True)
    return materialize(
        endpoints.groupBy("node").agg(
            F.min("target").alias("parent"),
            F.count("target").alias("targets"),
            F.count("*").alias("key_rows"),
        )
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Compute the connected components of the graph with edges between ``left`` and ``right``.

    Returns each ``node`` with its ``component``, the minimum id reachable from it. The minimum node
    of each component is omitted.

    Each iteration shortcuts a node's parent edge to its grandparent and moves its other edges to
    the parents of their endpoints (Liu and Tarjan, 2019). Iteration stops once every component is
    a star graph.
    """
    edges = _orient_edges(pairs, F.col("left"), F.col("right"))
    while (
        not (nodes := _aggregate_nodes(edges))
        .filter("targets > 0 AND key_rows > 1")
        .isEmpty()
    ):
        node_parents = nodes.drop("targets")
        target_parents = node_parents.withColumnsRenamed(
            {"node": "target", "parent": "next"}
        )
        edges = skew_join_materialized(
            edges, node_parents, "node", scatter_by=["target"]
        )
        edges = skew_join_materialized(
            edges, target_parents, "target", scatter_by=["node"]
        )
        src = F.when(F.col("target") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = _orient_edges(edges, src, F.coalesce("next", "target"))
    return edges.withColumnRenamed("target", "component")
