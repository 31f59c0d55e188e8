"""A table partitioned by a hash bucket of its key, so that lookups and upserts touch only the relevant buckets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.operators.staging import checkpoint_frame, get_shuffle_partitions
from carelines.sources.folders import new_scratch_path
from carelines.sources.store import ParquetStore

# Updating a key rewrites its bucket, so this is roughly the number of rows rewritten per key at any table size.
ROWS_PER_BUCKET = 100_000

_BUCKET_COLUMN_PREFIX = "bucket_of_"


@dataclass(frozen=True)
class KeyedTable:
    """A hash-bucketed table. The first write sets the bucket count, which is encoded in the partition column name."""

    store: ParquetStore
    name: str
    key: Sequence[str]

    @classmethod
    def copy_of(cls, df: DataFrame, key: Sequence[str]) -> KeyedTable:
        """Write a bucketed copy of `df` to the scratch directory for selective key lookups."""
        table = cls(
            ParquetStore(df.sparkSession, new_scratch_path(df.sparkSession, "keyed")),
            "rows",
            key,
        )
        bucket_col = table._column(df)
        table.store.write(
            table.name,
            table._bucketed(df, bucket_col).hint("rebalance", bucket_col),
            [bucket_col],
        )
        return table

    def exists(self) -> bool:
        return self.store.exists(self.name)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read all rows, or just those with a key in `only`, pruning other buckets. `only` is evaluated twice."""
        df = self.store.read(self.name)
        bucket_col = self._column(df)
        if only is not None:
            df = self._against(
                df.where(F.col(bucket_col).isin(self._buckets_of(only, bucket_col))),
                only,
                "left_semi",
            )
        return df.drop(bucket_col)

    def merge(self, df: DataFrame, cleared: DataFrame | None = None) -> None:
        """Upsert `df`, replacing all existing rows for its keys, and delete keys that appear only in `cleared`.

        Only the affected buckets are rewritten, and the merge is idempotent.
        """
        df = checkpoint_frame(df)
        affected_keys_df = (
            df.select(*self.key)
            if cleared is None
            else df.select(*self.key).union(cleared.select(*self.key))
        )
        bucket_col = self._column(df)
        buckets = self._buckets_of(affected_keys_df, bucket_col)
        merged_df = self._bucketed(df, bucket_col)
        if self.exists():
            existing_df = self.store.read(self.name).where(
                F.col(bucket_col).isin(buckets)
            )
            merged_df = self._against(
                existing_df, affected_keys_df, "left_anti"
            ).unionByName(merged_df)
        self.store.replace(
            self.name,
            merged_df.hint("rebalance", bucket_col),
            [bucket_col],
            zip(buckets),
        )

    def _column(self, initial_df: DataFrame) -> str:
        """Return the partition column name. A new table gets at least one bucket per shuffle partition."""
        if self.exists():
            return next(
                column
                for column in self.store.schema(self.name).names
                if column.startswith(_BUCKET_COLUMN_PREFIX)
            )
        return f"{_BUCKET_COLUMN_PREFIX}{max(get_shuffle_partitions(self.store.spark), initial_df.count() // ROWS_PER_BUCKET)}"

    def _bucketed(self, df: DataFrame, bucket_col: str) -> DataFrame:
        return df.withColumn(
            bucket_col,
            F.pmod(
                F.xxhash64(*self.key),
                int(bucket_col.removeprefix(_BUCKET_COLUMN_PREFIX)),
            ),
        )

    def _buckets_of(self, df: DataFrame, bucket_col: str) -> list[int]:
        return [
            row[0]
            for row in self._bucketed(df, bucket_col)
            .select(bucket_col)
            .distinct()
            .collect()
        ]

    def _against(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        """Join `df` to the distinct keys of `keys_df`, using null-safe equality on all key columns."""
        distinct_keys_df = keys_df.select(
            F.struct(*self.key).alias("wanted")
        ).distinct()
        return df.join(distinct_keys_df, F.struct(*self.key) == F.col("wanted"), how)
