"""Word vectors by random indexing (Kanerva et al., 2000), and document features pooled from them.

Every word has a fixed, sparse index vector of +1 and -1 entries determined by its hash. A word's context vector is the
sum of the index vectors of its neighbours across the corpus, rotated by one position for left neighbours, so words
used in similar contexts get similar vectors. A word's shape (its character classes and trailing punctuation) gets a
context vector in the same way, which provides a signal for unseen words. A word's vector concatenates the two.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelines.llm.batches import (
    EncodedWords,
    chunk_slices,
    hash_strings,
    to_byte_buffer,
    mix64,
    split_words,
    aggregate_table,
)
from carelines.llm.columns import text_or_empty

DIMENSIONS = 32
WORD_ROWS = 1 << 16
POOLED_SIZE = 4 * DIMENSIONS + 1

_NONZEROS = 3

# Byte classes, one bit each: lowercase or non-ASCII, uppercase, digit, punctuation, other.
_BYTE_CLASSES = np.full(256, 16, np.uint8)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = 1
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = 2
_BYTE_CLASSES[ord("0") : ord("9") + 1] = 4
_BYTE_CLASSES[list(b".,;:!?'\"()-")] = 8
_SHAPE_ROWS = 32 * 128

# Pooled vectors are shrunk towards zero as if each text had this many more words, since short texts are noisy.
_PRIOR_WORDS = 10
_WORDS_PER_BLOCK = 8192


def fit_word_vectors(docs: DataFrame, n_buckets: int = WORD_ROWS) -> np.ndarray:
    """Fit context vectors on all texts: one row for each of `n_buckets` word hash buckets, then one per word shape.

    Words in the same bucket share a vector, so use more buckets for a large vocabulary; each takes 256 bytes per task.
    The common component is removed from every row, and rows have unit length, or are zero if never observed.
    """

    def accumulate(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for words in _iter_word_chunks(batch["text"]):
            has_previous = np.ones(len(words.codes) + 1, bool)
            has_previous[words.bounds] = False
            left = words.codes[has_previous[1:]]
            right = words.codes[has_previous[:-1]]
            for rows, seeds in _rows_and_seeds(words.vocabulary, n_buckets):
                for target, neighbour, rotation in ((left, right, 0), (right, left, 1)):
                    row_offsets = rows[target] * DIMENSIONS
                    neighbour_seeds = seeds[neighbour]
                    for shift in range(0, 8 * _NONZEROS, 8):
                        bits = neighbour_seeds >> shift
                        np.add.at(
                            table,
                            row_offsets + ((bits >> 1) + rotation & DIMENSIONS - 1),
                            (bits & 1) * 2 - 1,
                        )

    sums = aggregate_table(
        docs.select(text_or_empty()), (n_buckets + _SHAPE_ROWS) * DIMENSIONS, accumulate
    )
    return np.concatenate(
        [
            _normalize_vectors(part)
            for part in np.split(sums.reshape(-1, DIMENSIONS), [n_buckets])
        ]
    )


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector, mean element-wise product of adjacent word vectors, and log word count.

    The product is large when adjacent words are similar. A text without words is all zeros.
    """
    pooled = np.zeros((len(texts), POOLED_SIZE), np.float32)
    output_rows = iter(pooled)
    for words in _iter_word_chunks(texts):
        lookups = _rows_and_seeds(words.vocabulary, len(vectors) - _SHAPE_ROWS)
        rows = np.stack([rows for rows, _ in lookups], axis=1)[words.codes]
        for (start, end), features in zip(pairwise(words.bounds.tolist()), output_rows):
            for block_start in range(start, end, _WORDS_PER_BLOCK):
                block = rows[block_start : min(block_start + _WORDS_PER_BLOCK + 1, end)]
                block_vectors = vectors.take(block, axis=0).reshape(len(block), -1)
                features[: 2 * DIMENSIONS] += block_vectors[:_WORDS_PER_BLOCK].sum(
                    axis=0
                )
                features[2 * DIMENSIONS : -1] += np.einsum(
                    "wd,wd->d", block_vectors[1:], block_vectors[:-1]
                )
            features /= end - start + _PRIOR_WORDS
            features[-1] = np.log1p(end - start)
    return pooled


def _iter_word_chunks(texts: pa.Array) -> Iterator[EncodedWords]:
    return (split_words(texts[rows]) for rows in chunk_slices(texts))


def _rows_and_seeds(
    vocabulary: pa.Array, n_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the context vector row indices and index vector seeds, first for the words and then for their shapes."""
    hashes = hash_strings(vocabulary)
    data, offsets = to_byte_buffer(vocabulary)
    last_bytes = data[offsets[1:] - 1]
    class_masks = np.bitwise_or.reduceat(_BYTE_CLASSES[data], offsets[:-1]).astype(
        np.int64
    )
    shapes = class_masks * 128 + np.where(_BYTE_CLASSES[last_bytes] >= 8, last_bytes, 0)
    return [
        ((hashes >> 32).view(np.int64) % n_buckets, hashes.view(np.int64)),
        (n_buckets + shapes, mix64(shapes.view(np.uint64)).view(np.int64)),
    ]


def _normalize_vectors(sums: np.ndarray) -> np.ndarray:
    def l2_normalize(values: np.ndarray) -> np.ndarray:
        return values / np.maximum(np.linalg.norm(values, axis=-1, keepdims=True), 1e-6)

    rows = l2_normalize(sums.astype(np.float64))
    mean_direction = l2_normalize(rows.sum(axis=0))
    return l2_normalize(rows - np.outer(rows @ mean_direction, mean_direction)).astype(
        np.float32
    )
