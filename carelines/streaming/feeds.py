"""Streaming source reader and the base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carelines.sources.schemas import SCHEMAS
from carelines.sources.store import ParquetStore

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in `path` as a stream, using the declared schema of `table_name`."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


class StreamingTableJob(ABC):
    """A stored table and the streaming query that maintains it. The checkpoint is stored next to the table."""

    name: str

    def __init__(self, store: ParquetStore):
        self.store = store

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream of new or updated rows."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `changes`. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last written micro-batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '10 minutes', or an available-now trigger if omitted."""
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", (self.store.root / f"{self.name}.checkpoint").path
            )
            .foreachBatch(self.apply)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        with _state_store_defaults(stream_df.sparkSession):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data received since the last run and return the table, which is empty if none ever arrived."""
        self.start(stream_df).awaitTermination()
        if not self.store.exists(self.name):
            self.apply(
                self.changes(self.store.spark.createDataFrame([], stream_df.schema)), -1
            )
        return self.read()


@contextmanager
def cached_batch(batch_df: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch that is read more than once, so that its state is updated only once."""
    batch_df.persist()
    try:
        yield batch_df
    finally:
        batch_df.unpersist()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options; a query copies the session config when it starts."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
