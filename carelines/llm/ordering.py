"""A distributed `lead` over a globally ordered table that avoids a single-partition sort."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelines.operators.staging import get_shuffle_partitions

RANGES_PER_PARTITION = 8
SAMPLES_PER_RANGE = 4
MAX_RANGES = 100_000


def with_next_row(
    df: DataFrame, key: str, *columns: str, wrap: bool = False
) -> DataFrame:
    """Select `key` and `columns`, plus a `next` struct with the same fields from the following row in key order.

    For the last row, `next` is null, or the first row if `wrap` is set. Keys must be integers or short strings; nulls
    sort first, and the order of ties is undefined. The table is range-partitioned on a sample of the keys. The first
    row of each range is replicated to the previous range, so one shuffle gives every row its correct successor.
    """
    bound_values = _sample_range_bounds(df, key)
    bounds = F.from_json(
        F.lit(json.dumps(bound_values)),
        f"array<{df.schema[key].dataType.simpleString()}>",
    )
    range_idx = F.col("own_range")
    needs_replica = F.col(key).eqNullSafe(F.get(bounds, range_idx)) & (
        F.lit(wrap) | (range_idx > 0)
    )
    range_window = Window.partitionBy("range").orderBy("visitor", key)
    return (
        df.select(
            key,
            *columns,
            _find_range_index(F.col(key), bounds, len(bound_values)).alias("own_range"),
        )
        .withColumn(
            "visitor", F.explode(F.sequence(F.lit(0), needs_replica.cast("int")))
        )
        .withColumn(
            "range",
            F.pmod(range_idx - F.col("visitor"), F.lit(max(len(bound_values), 1))),
        )
        .withColumn("next", F.lead(F.struct(key, *columns)).over(range_window))
        .where("visitor = 0")
        .select(key, *columns, "next")
    )


def _sample_range_bounds(df: DataFrame, key: str) -> list:
    """Return the sorted lower bounds of the ranges: the minimum key and evenly spaced keys from a sample."""
    sample_size = (
        min(get_shuffle_partitions(df.sparkSession) * RANGES_PER_PARTITION, MAX_RANGES)
        * SAMPLES_PER_RANGE
    )
    sample = sorted(
        row[0]
        for row in df.select(key).dropna().orderBy(F.xxhash64(key)).take(sample_size)
    )
    if not sample:
        return []
    return sorted({df.agg(F.min(key)).first()[0], *sample[::SAMPLES_PER_RANGE]})


def _find_range_index(key: Column, bounds: Column, num_ranges: int) -> Column:
    """Binary search for the index of the last bound that is less than or equal to `key`."""
    steps = F.lit([1 << power for power in range(num_ranges.bit_length(), -1, -1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds, idx + step) <= key, idx + step
        ).otherwise(idx),
    )
