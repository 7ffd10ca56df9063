"""Connected components by hooking and shortcutting (Liu and Tarjan, 2019), in a polylogarithmic number of passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.runtime import materialize, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Root nodes are omitted. Each iteration is materialized, so losing an executor only reruns that executor's tasks.
    Adjacency lists are never collected: minima are aggregated map-side before the shuffle, and Spark splits join
    partitions skewed by high-degree nodes.
    """
    oriented_edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        updated_edges = materialize(_shortcut_edges(edges, parents))
        release(edges, parents)
        if updated_edges.filter("moved").isEmpty():
            return updated_edges.drop("moved")
        edges = updated_edges


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect each node's parent edge to its grandparent and reattach its other edges to its parent."""
    joined = edges.join(parents, "node").join(
        parents.toDF("root", "root_parent"), "root", "left"
    )
    is_parent_edge = F.col("root") == F.col("parent")
    endpoints = F.when(is_parent_edge, F.col("node")).otherwise(
        F.col("parent")
    ), F.coalesce("root_parent", "root")
    changed = ~is_parent_edge | F.col("root_parent").isNotNull()
    return (
        joined.select(
            F.greatest(*endpoints).alias("node"),
            F.least(*endpoints).alias("root"),
            changed.alias("moved"),
        )
        .filter(F.col("node") != F.col("root"))
        .groupBy("node", "root")
        .agg(F.bool_or("moved").alias("moved"))
    )
