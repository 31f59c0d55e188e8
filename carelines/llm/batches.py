"""Helpers for processing Arrow batches of text inside tasks and summing fixed-size tables across tasks."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

# Bytes of text a task processes at a time, which bounds its memory use. A longer text is still processed whole.
CHUNK_BYTES = 3 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_NUM_STRIPES = 256
_STRIPE_SCHEMA = "stripe long, cells binary"


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text i is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about `CHUNK_BYTES`, unless a limit is already configured.

    By default a batch can be twenty times larger, and both the executor and its Python worker hold copies of it.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, CHUNK_BYTES)


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices that each cover about `CHUNK_BYTES` of text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the size of their `text` column."""
    _release_unused_memory()
    for batch in batches:
        yield from (batch[row_slice] for row_slice in chunk_slices(batch["text"]))
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Return unused memory to the OS.

    Workers are reused across tasks, and the Arrow and NumPy allocators would otherwise each retain their peak usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and each text's offsets. `texts` must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array over `values`, with one element per pair of consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. A null text has no words."""
    tokens = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = tokens.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(is_word).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, a bijection that distributes them uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the ascending `sorted_keys` for `values`. Return a match mask and the indices of the matches."""
    indices = np.searchsorted(sorted_keys, values)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == values[found]
    return found, indices[found]


def aggregate_table(
    df: DataFrame, size: int, update_fn: Callable[[np.ndarray, pa.RecordBatch], None]
) -> np.ndarray:
    """Build a table of `size` integers by calling `update_fn` to add each batch of `df` to it in place.

    Each task builds a partial table. These are split into stripes, which are shuffled and summed, so the driver
    collects only one table. Integer sums make the result independent of the partitioning.
    """
    limit_arrow_batch_size(df.sparkSession)
    stripe_width = -(-size // _NUM_STRIPES)

    def compress_stripes(
        stripes: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for stripe_id, cells in stripes:
            if cells.any():
                yield pa.record_batch(
                    {
                        "stripe": [stripe_id],
                        "cells": [pa.compress(cells, "zstd", asbytes=True)],
                    }
                )

    def add_stripes(
        totals: np.ndarray | dict, batch: pa.RecordBatch | pa.Table
    ) -> None:
        for stripe_id, cells in zip(batch["stripe"].to_pylist(), batch["cells"]):
            totals[stripe_id] += np.frombuffer(
                pa.decompress(cells.as_buffer(), stripe_width * 8, "zstd"), np.int64
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_unused_memory()
        partial_table = np.zeros(_NUM_STRIPES * stripe_width, np.int64)
        for batch in batches:
            update_fn(partial_table[:size], batch)
        yield from compress_stripes(
            enumerate(partial_table.reshape(_NUM_STRIPES, stripe_width))
        )

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(stripe_width, np.int64))
        for batch in batches:
            add_stripes(totals, batch)
        yield from compress_stripes(totals.items())

    merged_df = (
        df.mapInArrow(aggregate_partition, _STRIPE_SCHEMA)
        .repartition("stripe")
        .mapInArrow(merge_stripes, _STRIPE_SCHEMA)
    )
    table = np.zeros((_NUM_STRIPES, stripe_width), np.int64)
    add_stripes(table, merged_df.toArrow())
    return table.ravel()[:size]
