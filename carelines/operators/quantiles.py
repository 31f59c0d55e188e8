"""Exact quantiles of continuous values, for groups of any size.

Sorting a group, or using Spark's exact percentile, would put all its values into one task. Instead, a first pass
brackets each quantile with a mergeable sketch. A second pass counts the values outside the brackets and keeps
only those inside, a few in ten thousand, from which the exact quantile is selected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelines.operators.joins import materialise_lookup

_ACCURACY = 10_000
_ERROR_MARGIN = 2 / _ACCURACY


def rank_near_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Summarise each group's sorted values as rank ranges that are exact around `probabilities`.

    Group the result by `keys` and aggregate with `value_at_rank` or `interpolated_quantile`. `total` is the
    group's row count.
    """
    edge_probabilities = [
        min(max(probability + offset, 0.0), 1.0)
        for probability in probabilities
        for offset in (-_ERROR_MARGIN, _ERROR_MARGIN)
    ]
    brackets = df.groupBy(*keys).agg(
        F.percentile_approx(value_column, edge_probabilities, _ACCURACY).alias("edges")
    )
    lower_edge_indices = range(0, len(edge_probabilities), 2)
    zone_sql = " + ".join(
        f"int({value_column} >= edges[{i}])" for i in lower_edge_indices
    )
    in_bracket_sql = " OR ".join(
        f"{value_column} BETWEEN edges[{i}] AND edges[{i + 1}]"
        for i in lower_edge_indices
    )
    group_window = Window.partitionBy(*keys)
    return (
        df.join(materialise_lookup(brackets), list(keys))
        .groupBy(
            *keys,
            F.expr(f"{zone_sql} AS zone"),
            F.expr(f"IF({in_bracket_sql}, {value_column}, NULL) AS bracketed"),
        )
        .agg(
            F.expr("count(*) AS size"),
            F.expr(f"min({value_column}) AS lowest"),
            F.expr(f"max({value_column}) AS highest"),
        )
        .withColumns(
            {
                "last_rank": F.sum("size").over(group_window.orderBy("lowest")),
                "total": F.sum("size").over(group_window),
            }
        )
        .selectExpr(
            *keys,
            "total",
            "last_rank - size + 1 AS first_rank",
            "last_rank",
            "lowest",
            "highest",
        )
    )


def value_at_rank(rank_sql: str) -> Column:
    """Return an aggregate that selects the value at a 1-based rank, given as a SQL expression over `total`."""
    return F.expr(
        f"""max(CASE WHEN {rank_sql} NOT BETWEEN first_rank AND last_rank THEN NULL
                     WHEN {rank_sql} = last_rank OR lowest = highest THEN highest
                     WHEN {rank_sql} = first_rank THEN lowest
                     ELSE raise_error('this rank is not near any of the probabilities') END)"""
    )


def interpolated_quantile(probability: float) -> Column:
    """Return an aggregate for the quantile linearly interpolated at zero-based position (n - 1) * p."""
    position_sql = f"(total - 1) * {probability}D"
    lower = value_at_rank(f"floor({position_sql}) + 1")
    upper = value_at_rank(f"ceil({position_sql}) + 1")
    return lower + (upper - lower) * F.expr(
        f"max({position_sql} - floor({position_sql}))"
    )
