"""Named output tables stored as plain Parquet or CSV directories that any reader can open.

Tables and partitions are replaced using Spark's overwrite modes, so a directory contains only the current rows.
New rows are materialized in the scratch directory first, so a failed computation leaves the old rows intact and a
table can be rebuilt from its own rows. Each table has a sidecar schema file, because the schema cannot be inferred
from CSV or empty tables. A directory without a schema file was not written by this store and is never overwritten.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import batched
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelines.operators.staging import checkpoint_frame
from carelines.sources.fingerprints import fingerprint
from carelines.sources.folders import HadoopDirectory, intermediate_scope

Partition = tuple[int | str, ...]

# RFC 4180 CSV. An empty field is null and "" is an empty string; the reader distinguishes the two only
# when `nullValue` is set to something other than the empty string.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
}
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": "\0",
    "enforceSchema": False,
    "mode": "FAILFAST",
}

_SUCCESS_MARKER = "_SUCCESS"
_INCOMPLETE_OVERWRITE_MARKER = "_HALF_REPLACED"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when a table is read before a job has finished writing it."""


def filter_partitions(
    df: DataFrame, keys: Sequence[str], partitions: Sequence[Partition]
) -> DataFrame:
    """Filter `df` to the given `partitions` of `keys`. The predicate on the first key is pushed down to the scan."""
    first_key_filter = F.col(keys[0]).isin([partition[0] for partition in partitions])
    return df.where(
        first_key_filter
        & F.concat_ws("/", *keys).isin(
            ["/".join(map(str, partition)) for partition in partitions]
        )
    )


class ParquetStore:
    """A directory of Parquet tables. Each table supports one writer at a time and must be re-read after a write."""

    file_format = "parquet"
    write_options: Mapping[str, object] = {}
    read_options: Mapping[str, object] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopDirectory(spark, root)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the whole table and return the stored result."""
        df = checkpoint_frame(df) if self.root.holds(name) else df
        table_dir = self._declare(name, df.schema)
        self._writer(df, partition_by).save(
            table_dir.path, mode="overwrite", partitionOverwriteMode="static"
        )
        return self._finish(table_dir, df.schema)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append `df` and return the whole table."""
        table_dir = self._declare(name, df.schema)
        self._writer(df, partition_by).save(table_dir.path, mode="append")
        return self._finish(table_dir, df.schema)

    def replace(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Iterable[Partition],
        split_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the given `partitions` of `keys` with `df` and return the whole table.

        Other partitions are neither read nor rewritten, and a listed partition with no rows in `df` is emptied.
        `split_by` adds subpartition columns. New rows are written first, then directories that received none are
        emptied. While a partition contains both new and stale rows, reading the table raises `MissingTableError`.
        """
        table_dir = self.root / name
        partition_cols = [*keys, *split_by]
        existing_partitions = [
            partition
            for partition in partitions
            if table_dir.holds(_partition_path(keys, partition))
        ]
        replaced_paths = stale_paths = {
            _partition_path(keys, partition) for partition in existing_partitions
        }
        if existing_partitions:
            df = checkpoint_frame(df)
            if split_by:
                stale_paths = _collect_partition_paths(
                    filter_partitions(
                        self._load(table_dir, df.schema), keys, existing_partitions
                    ),
                    partition_cols,
                )
            stale_paths = stale_paths - _collect_partition_paths(df, partition_cols)
        # Dynamic overwrite moves directories one by one on the driver, and a new table has no partitions to preserve.
        overwrite_mode = "dynamic" if self.root.holds(name) else "static"
        self._declare(name, df.schema)
        if stale_paths and split_by:
            table_dir.write_text(
                _INCOMPLETE_OVERWRITE_MARKER,
                "\n".join(_read_incomplete_partitions(table_dir) | replaced_paths),
                overwrite=True,
            )
        self._writer(df, partition_cols).save(
            table_dir.path, mode="overwrite", partitionOverwriteMode=overwrite_mode
        )
        for stale_path in stale_paths:
            empty_writer = self._writer(df.drop(*partition_cols).limit(0), ())
            empty_writer.save(
                (table_dir / stale_path).path,
                mode="overwrite",
                partitionOverwriteMode="static",
            )
        if incomplete_paths := _read_incomplete_partitions(table_dir):
            table_dir.write_text(
                _INCOMPLETE_OVERWRITE_MARKER,
                "\n".join(incomplete_paths - replaced_paths),
                overwrite=True,
            )
        return self._finish(table_dir, df.schema)

    def complete(
        self,
        name: str,
        build: Callable[[list[Partition]], DataFrame],
        keys: Sequence[str],
        partitions: Iterable[Partition],
        per_job: int = 16,
        version: Callable[[Partition], str] = lambda partition: "",
    ) -> DataFrame:
        """Build and write only the `partitions` that are missing or outdated, and return the whole table.

        Partitions are written in batches of `per_job`, so an interruption loses at most one batch. Intermediate tables
        created by `build` are deleted once their batch is written. `version` identifies a partition's input; a
        partition that was written with a different version is rebuilt.
        """
        table_dir = self.root / name
        marker_paths = {
            partition: f"{_partition_path(keys, partition)}/{_SUCCESS_MARKER}"
            for partition in partitions
        }
        stored_versions = {
            partition: table_dir.read_text(marker_path)
            for partition, marker_path in marker_paths.items()
            if table_dir.holds(marker_path)
        }
        pending_partitions = [
            partition
            for partition in marker_paths
            if stored_versions.get(partition) != version(partition)
        ]
        if not pending_partitions:
            return (
                self.read(name)
                if self.exists(name)
                else self.replace(name, build([]), keys, [])
            )
        for batch in batched(pending_partitions, per_job):
            with intermediate_scope(self.spark):
                table_df = self.replace(name, build(list(batch)), keys, batch)
            for partition in batch:
                table_dir.write_text(
                    marker_paths[partition], version(partition), overwrite=True
                )
        return table_df

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise MissingTableError(
                f"{self.root.path} holds no finished table {name!r}; run the job that writes it"
            )
        if incomplete_paths := _read_incomplete_partitions(self.root / name):
            raise MissingTableError(
                f"a job stopped while replacing {', '.join(sorted(incomplete_paths))} of {name!r}; run it again"
            )
        return self._load(self.root / name, self.schema(name))

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(
            json.loads(self.root.read_text(_schema_filename(name)))
        )

    def exists(self, name: str) -> bool:
        return self.root.holds(_schema_filename(name)) and self.root.holds(
            f"{name}/{_SUCCESS_MARKER}"
        )

    def tables(self) -> list[str]:
        return [name for name in self.root.names() if self.exists(name)]

    def fingerprint(self, name: str) -> str:
        """Return a digest of the table's rows. Rewriting the same rows does not change it."""
        return fingerprint({name: self.read(name)} if self.exists(name) else {})

    def _declare(self, name: str, schema: StructType) -> HadoopDirectory:
        table_dir = self.root / name
        if self.root.holds(name) and not self.root.holds(_schema_filename(name)):
            raise FileExistsError(
                f"{table_dir.path} is not a table of this store; choose another output folder"
            )
        self.root.write_text(_schema_filename(name), schema.json(), overwrite=True)
        return table_dir

    def _writer(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrameWriter:
        return (
            df.write.format(self.file_format)
            .options(**self.write_options)
            .partitionBy(*partition_cols)
        )

    def _finish(self, table_dir: HadoopDirectory, schema: StructType) -> DataFrame:
        """Write the success marker, which Spark omits after a dynamic partition overwrite, and load the table."""
        if not table_dir.holds(_SUCCESS_MARKER):
            table_dir.write_text(_SUCCESS_MARKER, "")
        return self._load(table_dir, schema)

    def _load(self, table_dir: HadoopDirectory, schema: StructType) -> DataFrame:
        df = self.spark.read.load(
            table_dir.path, self.file_format, schema, **self.read_options
        )
        return df.selectExpr(*(f"`{column}`" for column in schema.names))


class CsvStore(ParquetStore):
    """A directory of CSV tables with headers, for human-readable, shareable results."""

    file_format = "csv"
    write_options = CSV_WRITE_OPTIONS
    read_options = CSV_READ_OPTIONS


def _schema_filename(name: str) -> str:
    return f"_{name}.schema.json"


def _partition_path(keys: Sequence[str], partition: Partition) -> str:
    values = (
        _NULL_PARTITION if value is None else quote(str(value), safe="")
        for value in partition
    )
    return "/".join(f"{key}={value}" for key, value in zip(keys, values))


def _collect_partition_paths(df: DataFrame, keys: Sequence[str]) -> set[str]:
    return {
        _partition_path(keys, partition)
        for partition in df.select(*keys).distinct().collect()
    }


def _read_incomplete_partitions(table_dir: HadoopDirectory) -> set[str]:
    return (
        set(table_dir.read_text(_INCOMPLETE_OVERWRITE_MARKER).split())
        if table_dir.holds(_INCOMPLETE_OVERWRITE_MARKER)
        else set()
    )
