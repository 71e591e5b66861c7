"""Connected components: in memory for bounded graphs within a task, and distributed for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from millbook.operators.joins import join_skewed
from millbook.plans.scratch import materialize


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return updated `roots` after adding edges (left, right). A node's root is the smallest node in its component."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node except the root, which is the smallest node in its component.

    Expects edges (node, parent) with parent < node. Alternates the large-star and small-star steps of
    Kiveris et al. (2014), which converge in a logarithmic number of iterations even for long chains. Each step
    is an aggregation and a join, so a node with millions of edges is never collected into a single task.
    Each iteration is materialized to shared storage.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "root")


def _with_min_parent(edges: DataFrame, join_key: str, how: str) -> DataFrame:
    return join_skewed(
        edges,
        edges.groupBy("node").agg(F.min("parent")).toDF(join_key, "least"),
        join_key,
        how,
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return _with_min_parent(edges, "parent", "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = _with_min_parent(edges, "node", "inner")
    return joined.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS node, 1 AS up), struct(parent AS node, 0 AS up)))"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("parents"), count("*").alias("links")
    )
    return degrees.filter("parents > 0 AND links > 1").count() == 0
