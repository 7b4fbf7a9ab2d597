"""Connected components: a distributed algorithm and an in-memory union-find."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from epitally.scaling.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges with ``high > low`` to one edge from each node to its component's minimum node.

    Alternates large-star and small-star steps until the graph is a star forest (Kiveris et al.,
    2014), so the number of iterations is logarithmic in the length of a chain. Adjacency lists are
    never materialised: minima are aggregated before the shuffle, and adaptive query execution
    splits skewed joins on high-degree nodes.
    """
    edges = checkpoint(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        large_star = edges.join(_min_neighbours(edges, "low"), "low", "left")
        large_star = checkpoint(
            large_star.select("high", coalesce("least", "low").alias("low"))
        )
        new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
        joined = large_star.join(_min_neighbours(large_star, "high"), "high")
        edges = checkpoint(
            joined.select(new_high, "least").toDF("high", "low").distinct()
        )
    return edges


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return nodes.filter("is_high = 1 AND links > 1").count() == 0


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. ``roots`` maps every node to the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
