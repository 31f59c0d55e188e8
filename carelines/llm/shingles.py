"""Word shingle sets as 64-bit hashes, and the summaries and prefixes that a similarity join shuffles."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from carelines.llm.batches import (
    sizes_to_offsets,
    iter_chunks,
    find_sorted,
    hash_strings,
    mix64,
    split_words,
)

# Prefixes exceed the length that the threshold requires by this percentage of the set size, so a matching pair must
# share that many more prefix shingles.
EXTRA_PREFIX_PERCENT = 8

SHINGLE_SET_SCHEMA = "doc_id long, shingles array<long>"
SUMMARY_SCHEMA = "doc_id long, n_shingles long, digest binary, recurring array<struct<shingle: long, holders: long>>"
PREFIX_SCHEMA = "shingle long, doc_id long, size int, anchor long"

# A shingle is recurring in a chunk of texts if at least this many of the chunk's distinct sets contain it.
_MIN_RECURRING_DOC_FREQ = 3


class CommonShingles(NamedTuple):
    """Sorted shingle hashes, each with its document frequency (`holders`) and one containing document (`anchor`)."""

    shingle: np.ndarray
    holders: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class Shingler:
    """Maps batches of `doc_id` and `text` for a join of `width`-word shingles at `percent` Jaccard similarity."""

    width: int
    percent: int

    def sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shingles": build_shingle_sets(chunk["text"], self.width),
                }
            )

    def summaries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each set's size, digest and recurring shingles.

        A recurring shingle is reported once per chunk, on the first distinct set that contains it.
        """
        for chunk in self.sets(batches):
            sets = chunk["shingles"]
            shingles, offsets = sets.values.to_numpy(), sets.offsets.to_numpy()
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ]
            distinct_rows = np.sort(
                list({digest: row for row, digest in enumerate(digests)}.values())
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": np.diff(offsets).astype(np.int64),
                    "digest": pa.array(digests, pa.binary()),
                    "recurring": _find_recurring_shingles(sets, distinct_rows),
                }
            )

    def prefixes(
        self, batches: Iterator[pa.RecordBatch], common: CommonShingles
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per prefix shingle of each set, ordering shingles by document frequency and then by hash."""
        for chunk in self.sets(batches):
            shingles, offsets = (
                chunk["shingles"].values.to_numpy(),
                chunk["shingles"].offsets.to_numpy(),
            )
            is_common, positions = find_sorted(common.shingle, shingles)
            doc_freqs, anchors = np.zeros((2, len(shingles)), np.int64)
            doc_freqs[is_common], anchors[is_common] = (
                common.holders[positions],
                common.anchor[positions],
            )
            sizes = np.diff(offsets).astype(np.int64)
            prefix_lengths = np.minimum(
                sizes * (100 - self.percent) // 100
                + 1
                + sizes * EXTRA_PREFIX_PERCENT // 100,
                sizes,
            )
            orders = (
                start + doc_freqs[start:end].argsort(kind="stable")
                for start, end in pairwise(offsets)
            )
            prefix_indices = np.concatenate(
                [order[:length] for order, length in zip(orders, prefix_lengths)]
            )
            yield pa.record_batch(
                {
                    "shingle": shingles[prefix_indices],
                    "doc_id": np.repeat(chunk["doc_id"].to_numpy(), prefix_lengths),
                    "size": np.repeat(sizes.astype(np.int32), prefix_lengths),
                    "anchor": pa.array(
                        anchors[prefix_indices], mask=~is_common[prefix_indices]
                    ),
                }
            )


def build_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    Only ASCII letters are lowercased. A text shorter than `width` words forms a single shingle, and a text without
    words has none.
    """
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    word_hashes = np.insert(
        hash_strings(vocabulary)[codes], np.repeat(offsets[1:], padding), 0
    )
    shingles = word_hashes[: max(len(word_hashes) - width + 1, 0)]
    for shift in range(1, width):
        shingles = mix64(shingles) + word_hashes[shift : shift + len(shingles)]
    spans = pairwise(sizes_to_offsets(lengths + padding).tolist())
    sets = [
        _sorted_unique(shingles[start : max(start, end - width + 1)].view(np.int64))
        for start, end in spans
    ]
    return _to_list_array(
        np.concatenate(sets), np.array([len(shingle_set) for shingle_set in sets])
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def _find_recurring_shingles(sets: pa.ListArray, rows: np.ndarray) -> pa.ListArray:
    """List each shingle that recurs among `rows`, with its document frequency, on the first of them to contain it."""
    distinct_sets = sets.take(rows)
    shingles = distinct_sets.values.to_numpy()
    ordered = np.sort(shingles)
    lag = _MIN_RECURRING_DOC_FREQ - 1
    recurring = np.unique(ordered[lag:][ordered[lag:] == ordered[:-lag]])
    is_recurring, positions = find_sorted(recurring, shingles)
    _, first_indices, doc_freqs = np.unique(
        positions, return_index=True, return_counts=True
    )
    first_rows = rows[
        np.searchsorted(
            distinct_sets.offsets.to_numpy(),
            np.flatnonzero(is_recurring)[first_indices],
            "right",
        )
        - 1
    ]
    order = np.argsort(first_rows)
    entries = pa.StructArray.from_arrays(
        [recurring[order], doc_freqs[order]], ["shingle", "holders"]
    )
    return _to_list_array(entries, np.bincount(first_rows, minlength=len(sets)))
