"""Merge date spans into eras (gaps and islands).

Spans are pre-aggregated to at most one per key and day before any window function runs. The size of a window
partition is then bounded by the number of calendar days, regardless of how many records a person has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def era_bucket_expr(start: str, gap: str) -> str:
    """Return SQL for date buckets narrow enough that all spans starting in one bucket belong to the same era."""
    return f"floor(unix_date({start}) / ({gap} + 1L))"


def with_era_start(
    days: DataFrame, keys: Sequence[str], start: str, end: str, gap: str = "0"
) -> DataFrame:
    """Add `era_start` to each span. The input should have only a few spans per key and day.

    A span continues the era if it starts at most `gap` days (a column or a number) after the latest preceding end
    date. With a gap of 0, spans must overlap by at least one day.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    latest_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    latest_era_start = F.expr(
        f"max(IF(datediff({start}, latest_end) <= {gap}, NULL, {start}))"
    )
    return (
        days.withColumn("latest_end", latest_end)
        .withColumn(
            "era_start",
            latest_era_start.over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .drop("latest_end")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, gap: str = "0"
) -> DataFrame:
    """Merge spans into one row per key and era, bounded by `start` and `end`. A `gap` column must be in `keys`."""
    bucketed_spans = spans.groupBy(*keys, F.expr(era_bucket_expr(start, gap))).agg(
        F.expr(f"min({start}) AS {start}"), F.expr(f"max({end}) AS {end}")
    )
    return merge_daily_spans(bucketed_spans, keys, start, end, gap)


def merge_daily_spans(
    days: DataFrame, keys: Sequence[str], start: str, end: str, gap: str = "0"
) -> DataFrame:
    """Merge spans like `merge_spans` but with less memory, for input that already has few spans per key and day."""
    return (
        with_era_start(days, keys, start, end, gap)
        .groupBy(*keys, F.expr(f"era_start AS {start}"))
        .agg(F.expr(f"max({end}) AS {end}"))
    )
