"""Connected components of a graph represented as an edge list.

Large-star and small-star steps alternate until every component is a star around its lowest node (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). Neither step adds edges, and each iteration halves the length
of a path. High-degree nodes are aggregated map-side and salted in joins, so no single task gets all of their edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.operators.joins import salted_join
from tillwire.sources.scratch import ScratchDir, checkpoint


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the lowest node reachable from it.

    Edges are undirected and may contain duplicates. Self-loops and edges with a null endpoint are ignored.
    """
    with ScratchDir(raw_edges.sparkSession) as scratch:
        edges = scratch.keep(
            _canonicalize_edges(raw_edges, F.col(src_col), F.col(dst_col))
        )
        while True:
            nodes = scratch.keep(_compute_neighbour_ranges(edges))
            labels = nodes.select("node", F.least("node", "lowest").alias("component"))
            # Check for convergence: in a star, a node with a lower neighbour has no other neighbours.
            if nodes.filter("lowest < node AND lowest != highest").isEmpty():
                return checkpoint(labels)
            large_star = salted_join(
                edges, labels.withColumnRenamed("node", "low"), ["low"], "high"
            )
            edges = scratch.keep(
                _small_star(
                    scratch.keep(
                        large_star.select("high", F.col("component").alias("low"))
                    )
                )
            )


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _compute_neighbour_ranges(edges: DataFrame) -> DataFrame:
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    return adjacency.groupBy("node").agg(
        F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    joined = salted_join(
        edges, edges.groupBy("high").agg(F.min("low").alias("lowest")), ["high"], "low"
    )
    return _canonicalize_edges(
        joined, F.expr("if(low = lowest, high, low)"), F.col("lowest")
    )
