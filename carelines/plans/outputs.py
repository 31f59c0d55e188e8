"""Output stores and write helpers for a study."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelines.operators.staging import run_concurrently
from carelines.sources.folders import HadoopDirectory, new_scratch_path
from carelines.sources.store import CsvStore, ParquetStore


@dataclass(frozen=True)
class OutputStores:
    """The stores in an output directory, separated by access level.

    `work` holds person-level Parquet tables. `results` holds CSV summaries with unsuppressed counts, for the site's
    own analysts. `export` holds the shareable CSV tables, with small cell counts suppressed.
    """

    work: ParquetStore
    results: CsvStore
    export: CsvStore
    logs: HadoopDirectory

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None = None) -> OutputStores:
        """Create the stores under `output_dir`, or under a new scratch directory scoped to the Spark application."""
        root = output_dir or new_scratch_path(spark, "output")
        return cls(
            ParquetStore(spark, f"{root}/work"),
            CsvStore(spark, f"{root}/results"),
            CsvStore(spark, f"{root}/export"),
            HadoopDirectory(spark, f"{root}/logs"),
        )


def write_all(
    store: ParquetStore, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write independent tables concurrently and return the stored DataFrames by name."""
    written = run_concurrently(
        store.spark, *(partial(store.write, name, df) for name, df in tables.items())
    )
    return dict(zip(tables, written))


def with_database_id(df: DataFrame, database_id: str) -> DataFrame:
    """Prepend a `database_id` column so that results from multiple databases can be unioned."""
    return df.select(F.lit(database_id).alias("database_id"), "*")
