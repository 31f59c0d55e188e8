"""Deduplicate a stream by looking up incoming keys in the previously stored data."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelines.operators.joins import BROADCAST_ROWS, broadcast_if_small
from carelines.operators.staging import (
    RECORDS_PER_TASK,
    checkpoint_frame,
    create_local_frame,
    get_shuffle_partitions,
)
from carelines.sources.store import ParquetStore

# Every this many batches, the partitions that the current batch touches are compacted into fewer files.
BATCHES_PER_COMPACTION = 50


@dataclass(frozen=True)
class DeduplicatedTable:
    """An append-only table to which each batch adds only the rows with new keys.

    There is one key per record ever received, which is too many for a state store. Instead, the table is partitioned
    by `part`, such as the month of a record, and a batch reads only the keys in the partitions it touches. Rows with
    the same key must be exact duplicates.
    """

    store: ParquetStore
    name: str
    key: Sequence[str]
    part: Column
    split_by: Sequence[str] = ()

    def add(
        self,
        df: DataFrame,
        batch_id: int,
        label: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> DataFrame:
        """Append a batch's new rows and return all rows in the partitions it touches. Replaying a batch adds nothing.

        `df` is read once, into a deduplicated checkpoint. `label` may add columns to that checkpoint.
        """
        partition_cols = ["part", *self.split_by]
        batch_df = checkpoint_frame(df.distinct().withColumn("part", self.part))
        partition_sizes = dict(batch_df.groupBy("part").count().collect())
        partition_filter = F.col("part").isin(list(partition_sizes))
        new_df = label(batch_df)
        if self.store.exists(self.name):
            existing_keys = self._stored_keys(
                batch_df.select(*self.key),
                sum(partition_sizes.values()),
                partition_filter,
            )
            new_df = new_df.join(
                broadcast_if_small(existing_keys), list(self.key), "left_anti"
            ).select(*new_df.columns)
        write_fn = (
            self.store.append if self.store.exists(self.name) else self.store.write
        )
        stored_df = write_fn(
            self.name, self._in_even_tasks(new_df, partition_sizes), partition_cols
        ).where(partition_filter)
        if batch_id > 0 and batch_id % BATCHES_PER_COMPACTION == 0:
            partitions = map(
                tuple, stored_df.select(*partition_cols).distinct().collect()
            )
            stored_df = self.store.replace(
                self.name,
                stored_df.hint("rebalance", *partition_cols),
                partition_cols,
                partitions,
            ).where(partition_filter)
        return stored_df.drop("part")

    def read(self) -> DataFrame:
        return self.store.read(self.name).drop("part")

    def _stored_keys(
        self, keys: DataFrame, size: int, partition_filter: Column
    ) -> DataFrame:
        """Return the subset of `keys` (`size` rows) already stored in the partitions matching `partition_filter`.

        The matches come from many files, so they are rebalanced and checkpointed before being counted.
        """
        candidate_keys = (
            self.store.read(self.name).where(partition_filter).select(*self.key)
        )
        existing_keys = candidate_keys.join(
            F.broadcast(keys) if size <= BROADCAST_ROWS else keys,
            list(self.key),
            "left_semi",
        )
        return checkpoint_frame(existing_keys.hint("rebalance", *self.key))

    def _in_even_tasks(
        self, df: DataFrame, partition_sizes: Mapping[object, int]
    ) -> DataFrame:
        """Range-partition rows into equal write tasks, so a small table partition gets one file and a large one many.

        `repartitionByRange` would recompute all rows just to estimate `partition_sizes`, which is already known.
        """
        total_rows = sum(partition_sizes.values())
        num_tasks = max(
            get_shuffle_partitions(df.sparkSession), total_rows // RECORDS_PER_TASK
        )
        widths = {
            part: num_tasks * size / total_rows
            for part, size in partition_sizes.items()
        }
        starts = dict(zip(widths, accumulate(widths.values(), initial=0.0)))
        schema = f"part {df.schema['part'].dataType.simpleString()}, part_start double, part_width double"
        ranges_df = create_local_frame(
            self.store.spark,
            [(part, starts[part], widths[part]) for part in partition_sizes],
            schema,
        )
        hash_fraction = (F.hash(*self.key) + 2**31) / 2**32
        task_id = (F.col("part_start") + hash_fraction * F.col("part_width")).cast(
            "int"
        )
        return (
            df.join(F.broadcast(ranges_df), "part", "left")
            .fillna(
                {
                    "part_start": starts.get(None, 0.0),
                    "part_width": widths.get(None, 0.0),
                }
            )
            .select(*df.columns, task_id.alias("writing_task"))
            .repartitionById(num_tasks, "writing_task")
            .drop("writing_task")
        )
