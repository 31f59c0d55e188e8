"""Directory access through the Hadoop FileSystem API, and shared scratch storage for a run."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_RUN_SCRATCH_DIRS: dict[tuple[str, str], str] = {}
_INTERMEDIATE_DIR: ContextVar[HadoopDirectory | None] = ContextVar(
    "step_folder", default=None
)


@dataclass(frozen=True)
class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API, which supports local disks, HDFS and object stores."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopDirectory:
        return HadoopDirectory(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, using the session's default scheme and host if the path omits them."""
        return self._file_system.makeQualified(self._located()).toUri().toASCIIString()

    def names(self) -> list[str]:
        """List file and subdirectory names, or return an empty list if the directory does not exist."""
        if not self._file_system.exists(self._located()):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._located())
        )

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._located(name))

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._located(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str, overwrite: bool = False) -> None:
        """Write a text file. Fails if the file already exists, unless `overwrite` is set."""
        stream = self._file_system.create(self._located(name), overwrite)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def temporary_child(self) -> HadoopDirectory:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"carelines-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._located(name))
        self._file_system.deleteOnExit(self._located(name))
        return self / name

    def _located(self, name: str = ""):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )

    @cached_property
    def _file_system(self):
        return self._located().getFileSystem(self.spark._jsc.hadoopConfiguration())


@contextmanager
def limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Limit partition discovery to one task per core within this context, unless the session already configures it.

    By default Spark starts one task per directory, up to 10,000 per table, which costs far more than the listing.
    """
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(LISTING_PARALLELISM_KEY)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory, retained until the application exits."""
    root = get_checkpoint_root(spark)
    run_key = (spark.sparkContext.applicationId, root)
    if run_key not in _RUN_SCRATCH_DIRS:
        _RUN_SCRATCH_DIRS[run_key] = HadoopDirectory(spark, root).temporary_child().path
    return f"{_RUN_SCRATCH_DIRS[run_key]}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a scratch path for an intermediate table, retained until the innermost `intermediate_scope` exits."""
    scope_dir = _INTERMEDIATE_DIR.get()
    return (
        (scope_dir / uuid.uuid4().hex[:12]).path
        if scope_dir
        else new_scratch_path(spark, "step")
    )


@contextmanager
def intermediate_scope(spark: SparkSession) -> Iterator[None]:
    """Store intermediate tables created in this context in a new scratch directory, and delete it on exit.

    Results must be written elsewhere before the context exits.
    """
    scope_dir = HadoopDirectory(spark, new_scratch_path(spark, "steps"))
    token = _INTERMEDIATE_DIR.set(scope_dir)
    try:
        yield
    finally:
        _INTERMEDIATE_DIR.reset(token)
        scope_dir._file_system.delete(scope_dir._located(), True)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, set up for `checkpoint()`. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="carelines-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root
