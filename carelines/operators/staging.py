"""Helpers for materialising intermediate results, repartitioning, and running independent actions concurrently."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelines.sources.folders import (
    get_checkpoint_root,
    intermediate_scope,
    new_intermediate_path,
)

MAX_CONCURRENT_JOBS = 8

# Target number of source records per task in `repartition_by_record_count`.
RECORDS_PER_TASK = 500_000


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared scratch directory and read them back, so they survive executor loss."""
    return _write_and_reload(rows, new_intermediate_path(rows.sparkSession))


def materialise_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `build_fn`, then clean up the intermediate tables it created."""
    path = new_intermediate_path(spark)
    with intermediate_scope(spark):
        return _write_and_reload(build_fn(), path)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_frame(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Use instead of `materialise` when partitioning and row order must be preserved exactly."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow gives Spark size statistics and avoids Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions ahead of a fan-out, regardless of the current data size."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repartition_by_record_count(rows: DataFrame, records: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the number of source `records` to keep task size bounded.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition count. That is too
    few for narrow rows that fan out and then go through several sorts. Both sides of a join need the same
    partitioning, or Spark may reshuffle one side to match the other.
    """
    return rows.repartition(
        *_get_partition_count_args(rows.sparkSession, records), *keys
    )


def range_partition_by_record_count(
    rows: DataFrame, records: int, *keys: str
) -> DataFrame:
    """Like `repartition_by_record_count`, but with range partitioning. `rows` is read twice."""
    return rows.repartitionByRange(
        *_get_partition_count_args(rows.sparkSession, records), *keys
    )


def _get_partition_count_args(spark: SparkSession, records: int) -> list[int]:
    """Return the partition count, rounded up to a multiple of the core count, or [] to let Spark decide for small inputs."""
    if records <= RECORDS_PER_TASK:
        return []
    num_cores = spark.sparkContext.defaultParallelism
    return [num_cores * math.ceil(records / RECORDS_PER_TASK / num_cores)]


def union_all(dfs: Iterable[DataFrame], padded: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name. Columns must match unless `padded`, which fills missing ones with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=padded), dfs)


def run_concurrently[Result](
    spark: SparkSession, *tasks: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]
