"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations is logarithmic in path length, and the edge count never increases. High-degree nodes
can cause skew, so both steps use salted joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import HotKeys, aggregate_for_skew_join
from tallyhouse.runtime import materialize_to_parquet


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with ``component``, the minimum node id reachable from it.

    Nodes that only have self-loops are excluded.
    """
    edges = materialize_to_parquet(_canonicalize_edges(edge_list))
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(
            _small_star(materialize_to_parquet(_large_star(edges)))
        )
    return edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate_for_skew_join(edges, ["high"], F.min("low")).toDF(
        "low", "least"
    )
    joined = HotKeys.of(edges, "low").join(
        edges, min_neighbours, "left", spread_by="high"
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = aggregate_for_skew_join(
        edges, ["high"], F.min("low").alias("least")
    )
    joined = HotKeys.of(edges, "high").join(edges, min_neighbours, spread_by="low")
    return _canonicalize_edges(joined.selectExpr("if(low = least, high, low)", "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(points_down) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
