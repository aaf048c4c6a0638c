"""Distributed connected components.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations is roughly logarithmic in the longest path.
The edge count never grows, and only joins and min aggregations are used, so no component has to
fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from farehouse.operators.lookup import aggregate_for_skew_join
from farehouse.sources.scratch import ScratchSpace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its connected component.

    `edges` is a two-column undirected edge list. Roots and isolated nodes get no output row.
    """
    endpoint_cols = edges.columns
    with ScratchSpace(edges.sparkSession) as scratch:
        current_edges = scratch.keep(
            edges.select(
                greatest(*endpoint_cols).alias("node"),
                least(*endpoint_cols).alias("root"),
            )
            .filter(col("node") != col("root"))
            .distinct()
        )
        while not _is_star_forest(current_edges):
            contracted_edges = _apply_small_star(_apply_large_star(current_edges))
            current_edges = scratch.keep(contracted_edges, replacing=current_edges)
        return materialize(current_edges)


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "node", F.min("root").alias("least"))


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(_get_min_neighbours(edges), "node")
        .select(source_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("links"), F.max("points").alias("points")
    )
    return degrees.filter("points AND links > 1").isEmpty()
