"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each edge points from a ``node`` to a smaller ``parent``. Both steps preserve connectivity and never increase the edge
count. After a roughly logarithmic number of steps, every component converges to a star rooted at its minimum node.
Adjacency lists are never collected: the minimum neighbour is computed by partial aggregation, and the edges of
high-degree nodes are salted when it is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.operators.skew import lookup_join
from roamlake.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node.

    ``edge_list`` must have two bigint columns. The minimum node of each component is omitted from the result.
    """
    valid_edges = edge_list.dropna().toDF("one", "other").filter("one != other")
    edges = valid_edges.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("parent"),
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup_join(
        edges, _min_parents(edges).toDF("parent", "least"), ["parent"], "left"
    )
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(edges, _min_parents(edges), ["node"])
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(has_parent) AND count(*) > 1").alias("is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
