"""Small-cell suppression, which prevents individuals from being identified in published results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_CELL_COUNT = 5


def is_small_cell(count_col: str, min_count: int = MIN_CELL_COUNT) -> Column:
    """Check whether a count needs suppression or is already suppressed. Zero identifies no one and is exempt."""
    return F.expr(f"{count_col} < {min_count} AND {count_col} != 0")


def suppress_small_cells(
    df: DataFrame, count_cols: Sequence[str], min_count: int = MIN_CELL_COUNT
) -> DataFrame:
    """Replace small values in `count_cols` with `-min_count`, a sentinel meaning 'fewer than `min_count`'."""
    return df.withColumns(
        {
            name: F.when(is_small_cell(name, min_count), -min_count).otherwise(
                F.col(name)
            )
            for name in count_cols
        }
    )
