"""Connected components by alternating large-star and small-star rounds (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.operators.staging import materialise


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`node`, `other`) to the smallest node in its component, as `other`.

    The smallest node of each component gets no row of its own.

    Each round computes minima with map-side aggregation and joins them back, and adaptive query execution splits the
    join for skewed nodes, so no task has to collect all of a node's neighbours. The edge count never grows, a chain of
    n nodes takes about log n rounds, and each round is materialised.
    """
    oriented_edges = input_edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).where("node > other")
    edges = materialise(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one neighbour."""
    is_unconverged = F.expr("count(*) > 1 AND min(other) < node AS unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_unconverged)
        .where("unsettled")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    min_neighbours = edges.groupBy(F.col("node").alias("other")).agg(
        F.min("other").alias("lowest")
    )
    return edges.join(min_neighbours, "other", "left").selectExpr(
        "node", "coalesce(lowest, other) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    rewired_edges = edges.join(min_neighbours, "node").selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    )
    return rewired_edges.distinct()
