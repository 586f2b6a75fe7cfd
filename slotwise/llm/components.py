"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.storage.scratch import stash

NUM_SALT_BUCKETS = 1024


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given in-memory edges between ``left`` and ``right``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge to another node to its ``root``, the smallest node in its component.

    ``edges`` has two integer columns. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every component is a star. This takes a logarithmic number of iterations and adds no edges.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    stars = stash(oriented_edges.where(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(stars):
        stars = stash(_small_star(_large_star(stars)))
    return stars.unionByName(
        stars.select(F.col("root").alias("node"), "root").distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("root").alias("node"), F.col("node").alias("root"))
    return edges.select(F.inline(F.array(F.struct("node", "root"), reversed_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("root").alias("least"))
    )
    return (
        nodes.where((F.col("least") < F.col("node")) & (F.col("degree") > 1)).count()
        == 0
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of a node and its neighbours. Salting reduces skew from high-degree nodes."""
    salted_edges = edges.withColumn(
        "salt", F.pmod(F.xxhash64("root"), F.lit(NUM_SALT_BUCKETS))
    )
    min_neighbours = (
        salted_edges.groupBy("node", "salt")
        .agg(F.min("root").alias("least"))
        .withColumn(
            "least", F.least("node", F.min("least").over(Window.partitionBy("node")))
        )
    )
    return salted_edges.join(min_neighbours, ["node", "salt"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        F.col("root") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("root").alias("node"), F.col("least").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    endpoints = F.explode(F.array("node", "root")).alias("node")
    new_edges = _with_min_neighbour(edges).select(
        endpoints, F.col("least").alias("root")
    )
    return new_edges.where(F.col("node") != F.col("root")).distinct()
