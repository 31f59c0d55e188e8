"""Table fingerprints for detecting whether the inputs of a stored result have changed."""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelines.operators.staging import get_shuffle_partitions, union_all


def fingerprint(tables: Mapping[str, DataFrame]) -> str:
    """Return an order-independent digest of the named tables' rows, computed in a single aggregation."""
    hashed_dfs = [
        df.select(F.lit(name).alias("name"), _row_hash().alias("hash"))
        for name, df in tables.items()
    ]
    checksums = (
        union_all(hashed_dfs).groupBy("name").agg(F.count("*"), F.sum("hash")).collect()
        if hashed_dfs
        else []
    )
    return hashlib.sha256(
        repr([sorted(tables), sorted(map(tuple, checksums))]).encode()
    ).hexdigest()


def compute_group_fingerprints(df: DataFrame, keys: Sequence[str]) -> dict[tuple, str]:
    """Return an order-independent checksum of the rows in each group of `keys`."""
    checksums_df = df.groupBy(*keys).agg(
        F.concat_ws(":", F.count("*"), F.sum(_row_hash()))
    )
    return {tuple(key): checksum for *key, checksum in checksums_df.collect()}


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the path, size and modification time of each data file under `path`, to detect changes without a scan."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "path", "length", "unix_micros(modificationTime)"
    ).coalesce(get_shuffle_partitions(spark))


def _row_hash() -> Column:
    """Hash each row to a decimal that sums without overflow. JSON records which column is null; xxhash64 does not."""
    return F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20)")
