"""Connected components, using union-find within a task and star contraction across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.runtime.scratch import materialize


class Forest:
    """Vectorized union-find over ``0..size-1`` that processes arrays of edges.

    A task that finds many edges can emit just one per row, pointing to its root, and preserve connectivity.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        while (disjoint := self.roots[src] != self.roots[dst]).any():
            src = self.roots[src[disjoint]]
            dst = self.roots[dst[disjoint]]
            np.minimum.at(self.roots, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.max("other").alias("most"))
    )
    return nodes.filter("least < node AND least < most").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour.

    Materialized so that downstream joins are plain two-table joins, where AQE can split the skewed partitions
    caused by high-degree nodes.
    """
    return materialize(edges.groupBy("node").agg(F.min("other").alias("least")))


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run a large-star and a small-star step on edges directed from the larger ``node`` to the smaller ``other``."""
    parents = _min_neighbours(edges).withColumnRenamed("node", "other")
    large_star = edges.join(parents, "other", "left").select(
        "node", F.coalesce("least", "other").alias("other")
    )
    src = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    small_star = large_star.join(_min_neighbours(large_star), "node").select(
        src.alias("node"), F.col("least").alias("other")
    )
    return materialize(small_star.distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id``, the smallest ``node`` and smallest ``first_id`` in each component.

    ``nodes`` has one row per ``node`` with its ``first_id``; ``edges`` has ``node`` and ``other``. Star
    contraction (Kiveris et al., 2014) never increases the edge count and converges in a logarithmic number of
    iterations in practice. Each iteration is materialized, so losing an executor reruns only that executor's tasks.
    """
    oriented = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges = materialize(oriented.filter("node <> other").distinct())
    while not _is_star_forest(edges):
        edges = _contract_stars(edges)
    with_roots = (
        nodes.join(edges, "node", "left")
        .withColumn("root", F.coalesce("other", "node"))
        .drop("other")
    )
    labels = materialize(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return with_roots.join(labels, "root")
