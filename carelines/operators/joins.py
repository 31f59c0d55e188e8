"""Helpers for joining very large tables to small ones and for joining on skewed keys.

Size thresholds affect only the join strategy, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.operators.staging import (
    checkpoint_frame,
    repartition_by_record_count,
    materialise,
)

# Row limits for narrow lookup tables: to inline them in the query plan, and to broadcast them from storage.
INLINE_ROWS = 50_000
BROADCAST_ROWS = 2_000_000

# Maximum number of rows per key that a salted join sends to one task.
ROWS_PER_SALT = 100_000

# For partition sizing, this many rows that are sorted only once cost as much as one record that fans out.
SORTED_ROWS_PER_RECORD = 3


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `BROADCAST_ROWS` rows. `df` should be cheap to count.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def materialise_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` so that it is computed once, and add a broadcast hint if the result is small.

    Spark cannot predict the size of a join or an aggregate, and would shuffle the large side before finding out.
    """
    checkpointed = checkpoint_frame(df)
    first_rows = checkpointed.limit(INLINE_ROWS + 1).toArrow()
    if first_rows.num_rows <= min(INLINE_ROWS, BROADCAST_ROWS):
        return F.broadcast(
            df.sparkSession.createDataFrame(first_rows, checkpointed.schema)
        )
    return broadcast_if_small(checkpointed)


def sort_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sort-merge join with the partition count based on `left`, which should be the larger table and cheap to count."""
    record_count = left.count() // SORTED_ROWS_PER_RECORD
    return repartition_by_record_count(left, record_count, *keys).join(
        repartition_by_record_count(right, record_count, *keys).hint("merge"),
        list(keys),
    )


def skew_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast `right` if it is small, else use a salted join. `right` should be cheap to count, like the vocabulary."""
    if right.count() <= BROADCAST_ROWS:
        return left.join(F.broadcast(right), key, how)
    return salted_join(materialise(left), right, key, how)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join with key salting, for skewed rows that cannot be aggregated before the join.

    A first pass finds the hot keys. Their `left` rows are spread over a number of salts proportional to their count,
    and only their `right` rows are replicated. `left` is scanned twice and should be read directly from files,
    so that a retried task assigns the same salts.
    """
    hot_keys = materialise_lookup(
        left.groupBy(key)
        .agg(F.expr(f"ceil(count(*) / {ROWS_PER_SALT}) AS salts"))
        .where("salts > 1")
    )
    salted_left = (
        left.withColumn("place", F.monotonically_increasing_id())
        .join(hot_keys, key, "left")
        .selectExpr(*left.columns, "place % coalesce(salts, 1) AS salt")
    )
    replicated_right = right.join(hot_keys, key, "left").selectExpr(
        *right.columns, "explode(sequence(0, coalesce(salts, 1) - 1)) AS salt"
    )
    return salted_left.join(replicated_right, [key, "salt"], how).drop("salt")
