"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The iteration count is logarithmic in a component's size, whereas label propagation needs as many iterations
as its diameter. A node's neighbours are only ever aggregated to their minimum, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from cartlake.operators.joins import lookup
from cartlake.scratch import materialize, temporary_folder


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node.

    The minimum node of each component is omitted from the result.
    """
    oriented_edges = input_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    with temporary_folder(input_edges.sparkSession) as folder:
        edges = materialize(oriented_edges.where("high != low"), folder)
        while not _is_star_forest(edges):
            edges = materialize(
                _small_star(materialize(_large_star(edges), folder)), folder
            )
        return materialize(edges.toDF("node", "component"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a root (only higher neighbours) or a leaf (one neighbour, which is lower)."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), count("*").alias("degree"))
    )
    return nodes.where("lowest < node AND degree > 1").isEmpty()


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum node in its neighbourhood."""
    joined = lookup(
        edges, _lowest_neighbours(edges).toDF("low", "lowest"), "low", spread_by="high"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    joined = lookup(
        edges, _lowest_neighbours(edges), "high", spread_by="low", how="inner"
    )
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
