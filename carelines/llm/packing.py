"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991)."""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelines.llm.batches import sizes_to_offsets, iter_chunks, to_binary_array
from carelines.llm.columns import pack_row, unpack_row, text_or_empty
from carelines.llm.tokenizing import broadcast_encoder
from carelines.operators.joins import broadcast_if_small
from carelines.operators.staging import materialise

# Approximate number of pieces packed per task. A group this large has short pieces to fill nearly every gap, and its
# final, partially filled sequence is only one among thousands.
PIECES_PER_GROUP = 50_000


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split documents over `capacity` into full pieces plus a remainder.

    Each output row has `doc_id`, `piece` (0-based), `start`, `length` and `ids` as little-endian unsigned 32-bit
    integers. An empty or null text produces one piece containing only `eos_id`.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            token_ids, doc_offsets = get_encoder().encode(chunk["text"], eos_id)
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - sizes_to_offsets(piece_counts)[doc_indices]
            )
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(token_ids, piece_offsets).cast(pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    return texts.mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_lot: int = PIECES_PER_GROUP,
    copies_share: Sequence[str] = (),
    min_lots: int = 1,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, contiguous from 0.

    Only `length` is read; a value that is null or outside 1 to `capacity` raises an error. Pieces are materialised with
    a unique row id and hash-partitioned on it into evenly sized groups (lots), so copies of a document are distributed
    like any other rows and a retried task packs the same group. Pieces of equal length are packed in row id order.

    If `copies_share` is given, pieces with equal values in those columns are assigned to groups round-robin instead,
    so up to `min_lots` of them never share a sequence. Each such set of pieces is numbered in a single task, so choose
    high-cardinality columns to avoid skew.
    """
    length = F.col("length").cast("long")
    valid_length = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error("a piece does not fit a sequence")
    )
    row_id = F.monotonically_increasing_id().alias("number")
    copy_key_cols = (
        [F.xxhash64(*copies_share).alias("original")] if copies_share else []
    )
    staged = materialise(
        pieces.select(
            pack_row(pieces), valid_length.alias("length"), row_id, *copy_key_cols
        )
    )
    num_groups = max(min_lots, -(-staged.count() // pieces_per_lot))
    round_robin_key = F.pmod("original", F.lit(num_groups)) + F.row_number().over(
        Window.partitionBy("original").orderBy("number")
    )
    partition_key = round_robin_key if copies_share else F.xxhash64("number")

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("number")
        lengths = group["length"].to_pylist()
        bin_indices, offsets = np.empty((2, len(lengths)), np.int64)
        for bin_idx, bin_items in enumerate(best_two_fit(lengths, capacity)):
            offset = 0
            for item in bin_items:
                bin_indices[item], offsets[item] = bin_idx, offset
                offset += lengths[item]
        sequence_ids = bin_indices * num_groups + group["lot"].to_numpy()
        return pa.table(
            {"number": group["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = materialise(
        staged.select(
            "number", "length", F.pmod(partition_key, F.lit(num_groups)).alias("lot")
        )
        .groupBy("lot")
        .applyInArrow(pack_group, "number long, sequence_id long, offset long")
    )
    return unpack_row(
        staged.join(broadcast_if_small(assignments), "number"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated `ids`, and its pieces' `doc_ids` and `offsets` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack items into bins, yielding each bin as a list of indices into `lengths`.

    Each bin is filled greedily with the longest item that fits. If it holds more than one item, its shortest item is
    then replaced by the best-fitting pair of pending items, provided that leaves less unused space.
    """
    pending = _PendingItems(lengths)
    while pending.lengths:
        bin_items: list[int] = []
        free_space = pending.fill(bin_items, capacity)
        if free_space and len(bin_items) > 1:
            shortest = lengths[bin_items[-1]]
            pair = pending.best_pair(free_space + shortest)
            if sum(pair) > shortest:
                evicted = bin_items.pop()
                bin_items += map(pending.take, pair)
                pending.put(evicted, shortest)
                pending.fill(bin_items, free_space + shortest - sum(pair))
        yield bin_items


class _PendingItems:
    """Items not yet assigned to a bin, indexed by length. `lengths` lists the distinct lengths in ascending order."""

    def __init__(self, lengths: Sequence[int]):
        self._items: dict[int, list[int]] = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self._items[lengths[item]].append(item)
        self.lengths = sorted(self._items)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._items[length].pop()

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)

    def fill(self, bin_items: list[int], free_space: int) -> int:
        """Repeatedly add the longest item that fits to `bin_items`, and return the remaining free space."""
        while num_fitting := bisect_right(self.lengths, free_space):
            length = self.lengths[num_fitting - 1]
            bin_items.append(self.take(length))
            free_space -= length
        return free_space

    def best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the lengths of the two items with the largest sum within `free_space`, or `()` if no pair fits."""
        best: tuple[int, ...] = ()
        low = 0
        high = bisect_right(self.lengths, free_space) - 1
        while low <= high and sum(best) < free_space:
            pair = self.lengths[high], self.lengths[low]
            if sum(pair) > free_space:
                high -= 1
                continue
            if sum(pair) > sum(best) and (low < high or len(self._items[pair[0]]) > 1):
                best = pair
            low += 1
        return best
