"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows logarithmically with path length, and adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.operators.joins import join_lookups
from cardmart.workspace import materialize


def find_connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Given undirected edges (`a`, `b`), map each `node` to `root`, the smallest node in its component.

    Root nodes have no row of their own in the output.
    """
    edges = (
        undirected_edges.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS target")
        .distinct()
    )
    edges = materialize(edges, "edges")
    while not _is_forest_of_stars(edges):
        edges = materialize(_run_small_star(_run_large_star(edges)), "edges")
    return edges.withColumnRenamed("target", "root")


def _min_target_per_node(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(node_alias)).agg(
        F.min("target").alias("smallest")
    )


def _run_large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbour, if that is smaller than the target."""
    edges_with_min = join_lookups(
        edges, {"target": _min_target_per_node(edges, "target")}
    )
    return edges_with_min.selectExpr(
        "node", "coalesce(smallest, target) AS target"
    ).distinct()


def _run_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    edges_with_min = join_lookups(edges, {"node": _min_target_per_node(edges, "node")})
    return edges_with_min.selectExpr(
        "if(target = smallest, node, target) AS node", "smallest AS target"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node has either only incoming edges, or one outgoing edge and no others."""
    endpoints = edges.selectExpr("stack(2, node, true, target, false) AS (node, sends)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(sends) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()
