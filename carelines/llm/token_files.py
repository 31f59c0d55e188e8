"""Read and write a tokenized corpus as flat files that a trainer can memory-map.

A corpus is a directory of shards, range-partitioned by ascending `doc_id`. A shard is three little-endian arrays:

    <stem>.tokens   the concatenated token ids of its documents: uint16 if all ids fit, otherwise uint32
    <stem>.offsets  uint64: the start offset of each document in the shard, and the end offset of the last one
    <stem>.docs     int64: each document's id

The Parquet table `shards` is the manifest. It lists each shard with its `base`, the number of tokens in all preceding
shards, and is written last. Every task attempt uses a unique stem, so files from a lost executor are never listed.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelines.llm.batches import iter_chunks, to_binary_array
from carelines.llm.columns import text_or_empty
from carelines.llm.tokenizing import Encoder, broadcast_encoder
from carelines.operators.staging import materialise, get_shuffle_partitions
from carelines.sources.folders import HadoopDirectory

# A read task loads about this many tokens at a time, or one document if that is longer.
TOKENS_PER_BATCH = 1 << 20

# A write task sorts and encodes about this much text, unless the caller specifies the number of shards.
TEXT_BYTES_PER_SHARD = 256 << 20

_MANIFEST_DIR = "shards"
_MANIFEST_SCHEMA = "shard long, stem string, token_bytes long, n_docs long, n_null_ids long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize every text, append `eos_id`, and write the corpus to `folder`, which must not already contain one.

    `folder` must be accessible from every executor, as a mounted path or through a pyarrow file system. At most
    `shards` shards are written; by default the total text size is computed first, giving one shard per
    `TEXT_BYTES_PER_SHARD` and at least one per shuffle partition. An empty or null text is encoded as just `eos_id`.
    Null document ids sort first, and rows with duplicate ids are all written, ordered by text hash.
    """
    spark = docs.sparkSession
    target = HadoopDirectory(spark, folder)
    if target.holds(_MANIFEST_DIR):
        raise FileExistsError(f"{folder} already holds a tokenized corpus")
    uri = target.uri
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks(batches)
        if (first := next(chunks, None)) is not None:
            yield pa.RecordBatch.from_pylist(
                [_write_shard(chain([first], chunks), uri, get_encoder(), eos_id)]
            )

    sort_keys = ("doc_id", "text_hash")
    manifest = materialise(
        docs.select(
            F.col("doc_id").cast("long"),
            text_or_empty(),
            F.xxhash64(text_or_empty()).alias("text_hash"),
        )
        .repartitionByRange(shards or _estimate_num_shards(docs), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    base = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest.withColumn("base", base).write.parquet(f"{folder}/{_MANIFEST_DIR}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids` (packed uint32)."""
    uri = HadoopDirectory(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(uri, shard)

    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, base long").parquet(
        f"{folder}/{_MANIFEST_DIR}"
    )
    partitioned_by_shard = manifest.repartition(max(1, manifest.count()))
    return partitioned_by_shard.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _estimate_num_shards(docs: DataFrame) -> int:
    text_bytes = (
        docs.select(text_or_empty())
        .agg(F.expr("coalesce(sum(octet_length(text)), 0)"))
        .first()[0]
    )
    return max(
        get_shuffle_partitions(docs.sparkSession),
        -(-text_bytes // TEXT_BYTES_PER_SHARD),
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a pyarrow file system and path."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_shard(
    chunks: Iterator[pa.RecordBatch], uri: str, encoder: Encoder, eos_id: int
) -> dict:
    """Stream one partition into a shard and return its manifest row."""
    filesystem, folder = _resolve_filesystem(uri)
    filesystem.create_dir(folder)
    partition_id = TaskContext.get().partitionId()
    stem = f"shard-{partition_id:06d}-{uuid.uuid4().hex[:12]}"
    token_bytes = 2 if max(encoder.largest_id, eos_id) < 1 << 16 else 4
    shard = {
        "shard": partition_id,
        "stem": stem,
        "token_bytes": token_bytes,
        "n_docs": 0,
        "n_null_ids": 0,
        "n_tokens": 0,
    }
    with (
        filesystem.open_output_stream(f"{folder}/{stem}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{folder}/{stem}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{folder}/{stem}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for chunk in chunks:
            ids, offsets = encoder.encode(chunk["text"], eos_id)
            tokens_file.write(ids.astype(f"<u{token_bytes}"))
            offsets_file.write((offsets[1:] + shard["n_tokens"]).astype("<u8"))
            docs_file.write(chunk["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            shard["n_docs"] += len(chunk)
            shard["n_null_ids"] += chunk["doc_id"].null_count
            shard["n_tokens"] += len(ids)
    return shard


def _read_shard(uri: str, shard: dict) -> Iterator[pa.RecordBatch]:
    """Yield a shard's documents in batches. Files on a mounted path are memory-mapped; others use range reads."""
    filesystem, folder = _resolve_filesystem(uri)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    stem = f"{folder}/{shard['stem']}"
    token_bytes = shard["token_bytes"]
    with (
        open_file(f"{stem}.tokens") as tokens_file,
        open_file(f"{stem}.offsets") as offsets_file,
        open_file(f"{stem}.docs") as docs_file,
    ):
        offsets, doc_ids = (
            np.frombuffer(file.read_buffer(), "<i8")
            for file in (offsets_file, docs_file)
        )
        if not (
            len(doc_ids) == len(offsets) - 1 == shard["n_docs"]
            and tokens_file.size() == shard["n_tokens"] * token_bytes
        ):
            raise OSError(f"the files of {stem} do not have the listed sizes")
        start = 0
        while start < len(doc_ids):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + TOKENS_PER_BATCH)),
                len(doc_ids),
            )
            batch_offsets = offsets[start : end + 1]
            ids = np.frombuffer(
                tokens_file.read_buffer(
                    int(batch_offsets[-1] - batch_offsets[0]) * token_bytes
                ),
                f"<u{token_bytes}",
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_ids[start:end],
                        mask=np.arange(start, end) < shard["n_null_ids"],
                    ),
                    "start": batch_offsets[:-1] + shard["base"],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": to_binary_array(
                        ids.astype("<u4"), batch_offsets - batch_offsets[0]
                    ).cast(pa.binary()),
                }
            )
            start = end
