"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, lit

from rowferry.session import stage_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected edges (``node``, ``root``) to its component's minimum node, which gets no row.

    Each step is a minimum-neighbor aggregation and a join, so no task has to collect a whole neighborhood. The steps
    repeat until every component is a star, which takes roughly log(diameter) iterations.
    """
    node, root = col("node"), col("root")
    edges = _orient_edges(edges)
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select(root, node))
        large_star = _with_min_neighbour(symmetric_edges).filter(root > node)
        edges = _orient_edges(
            large_star.select(root.alias("node"), least("least", node).alias("root"))
        )
        small_star = _with_min_neighbour(edges).select(
            explode(array(node, root)).alias("node"), col("least").alias("root")
        )
        edges = _orient_edges(small_star)
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    return stage_as_parquet(oriented.filter(col("node") != col("root")).distinct())


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    # Materialize the aggregate first: Spark splits a skewed join only if both sides are shuffled for that join.
    return edges.join(
        stage_as_parquet(edges.groupBy("node").agg(F.min("root").alias("least"))),
        "node",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = edges.select("node", lit(1).alias("points")).union(
        edges.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter((col("points") == 1) & (col("edges") > 1)).isEmpty()
