"""Find the connected components of a graph stored as an edge list.

A node's parent is its smallest neighbour, if that is smaller than the node. Each iteration
redirects a node's parent edge to its grandparent, and any other edge to the parents of both
endpoints, following Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
Components" (2019). Parent chains halve in length with each iteration, and the edge count never
grows. A node's neighbours are never collected in one task, so high-degree nodes don't cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.operators.skew import BROADCAST_BYTES, measure_size_bytes
from dialtally.storage.folders import checkpoint


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its component.

    ``edges`` has two columns of the same type. Direction, duplicates and self-loops are ignored.
    """
    current_edges = checkpoint(_canonicalize_edges(edges, *map(F.col, edges.columns)))
    while True:
        # Materialise this side so adaptive query execution can split skewed join partitions.
        parents = checkpoint(_find_non_star_parents(current_edges))
        size_bytes = measure_size_bytes(parents)
        if not size_bytes:
            return current_edges
        lookup = F.broadcast(parents) if size_bytes <= BROADCAST_BYTES else parents
        current_edges = checkpoint(_compress_paths(current_edges, lookup))


def _canonicalize_edges(edges: DataFrame, endpoint: Column, other: Column) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``root``, dropping duplicates and self-loops."""
    endpoints = F.greatest(endpoint, other).alias("node"), F.least(
        endpoint, other
    ).alias("root")
    return edges.filter(endpoint != other).select(*endpoints).distinct()


def _find_non_star_parents(edges: DataFrame) -> DataFrame:
    """Return the ``parent`` of each node that also has another neighbour. Stars yield no rows."""
    reversed_edge = F.struct(F.col("root").alias("node"), F.col("node").alias("root"))
    return (
        edges.select(F.inline(F.array(F.struct("node", "root"), reversed_edge)))
        .groupBy("node")
        .agg(F.min("root").alias("parent"), F.max("root").alias("greatest"))
        .filter(F.col("parent") < F.least("node", "greatest"))
        .select("node", "parent")
    )


def _compress_paths(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Run one path compression pass. Endpoints stay in their trees, preserving the components."""
    for endpoint in ("node", "root"):
        edges = edges.join(
            parents.toDF(endpoint, f"{endpoint}_parent"), endpoint, "left"
        )
    is_non_parent_edge = F.col("node_parent") < F.col("root")
    source = F.when(is_non_parent_edge, F.col("node_parent")).otherwise(F.col("node"))
    return _canonicalize_edges(edges, source, F.coalesce("root_parent", "root"))
