"""Detect periodic runs (tandem repeats) in text, such as those produced by looping generators and broken scrapers.

A run with period q matches itself at an offset of q words for at least q words. The words are split into blocks at
each scale (2, 4, 8, ...), and each scale handles the periods long enough for such a match to contain a whole block.
Convolution locates each block in the window that follows it, and each matching offset becomes a seed that is
extended word by word in both directions.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carelines.llm.batches import (
    EncodedWords,
    sizes_to_offsets,
    chunk_slices,
    limit_arrow_batch_size,
    split_words,
)
from carelines.llm.columns import with_text_analysis
from carelines.llm.convolution import find_exact_matches

MIN_RUN_LENGTH = 12

_WORDS_PER_CONVOLUTION = 1 << 16
_NO_RECURRENCE = np.iinfo(np.int64).max
_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RESULT_TYPE = pa.struct({"runs": pa.list_(_RUN_TYPE), "collapsed": pa.string()})


class _Stretches(NamedTuple):
    """Half-open word spans [`start`, `end`), each with the `period` at which its words repeat."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def only(self, indexer: np.ndarray) -> "_Stretches":
        return _Stretches(*(column[indexer] for column in self))


def find_periodic_runs(docs: DataFrame, min_length: int = MIN_RUN_LENGTH) -> DataFrame:
    """Add each document's periodic `runs` and its `collapsed` text to `docs`.

    Runs have a `start`, `length` and `period`, measured in words, and are sorted by start and period. A run is maximal,
    spans at least `min_length` words and two full periods, and is reported with its smallest period. Runs may overlap
    or nest. `collapsed` drops every word after the first period of any run and joins the rest with single spaces.

    Null or empty text has no runs and collapses to an empty string. A text of n words takes about n log^2 n steps
    regardless of how it repeats. Rows are processed independently, including duplicates and rows with null ids, so
    there is no shuffle and empty input yields no rows. Existing `runs` and `collapsed` columns are overwritten; all
    other columns are preserved.
    """

    def analyse_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _detect_and_collapse_runs(split_words(texts[rows]), min_length)
                for rows in chunk_slices(texts)
            ]
        )

    limit_arrow_batch_size(docs.sparkSession)
    return with_text_analysis(docs, analyse_texts, _RESULT_TYPE)


def _detect_and_collapse_runs(words: EncodedWords, min_length: int) -> pa.Array:
    runs = _find_runs(*_compute_symbols_and_gaps(words), min_length)
    run_offsets = np.searchsorted(runs.start, words.bounds)
    starts = runs.start - np.repeat(words.bounds[:-1], np.diff(run_offsets))
    run_structs = pa.StructArray.from_arrays(
        [starts, runs.end - runs.start, runs.period], fields=list(_RUN_TYPE)
    )
    n_opened, n_closed = (
        np.bincount(edges, minlength=len(words.codes) + 1)
        for edges in (runs.start + runs.period, runs.end)
    )
    keep_mask = np.cumsum(n_opened - n_closed)[:-1] == 0
    retained_words = pa.ListArray.from_arrays(
        sizes_to_offsets(keep_mask)[words.bounds],
        words.vocabulary.take(words.codes[keep_mask]),
    )
    collapsed = pc.binary_join(retained_words.cast(pa.list_(pa.string())), " ")
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(run_offsets, run_structs), collapsed],
        fields=list(_RESULT_TYPE),
    )


def _compute_symbols_and_gaps(words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's symbol id, unique per (text, word), and the distance to that symbol's next occurrence."""
    n_words = len(words.codes)
    codes, positions = np.divmod(
        np.sort(words.codes.astype(np.int64) * n_words + np.arange(n_words)),
        max(n_words, 1),
    )
    text_ids = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[
        positions
    ]
    has_next = (np.diff(codes) == 0) & (np.diff(text_ids) == 0)
    symbols = np.empty(n_words, np.int64)
    gaps = np.full(n_words, _NO_RECURRENCE)
    symbols[positions] = sizes_to_offsets(~has_next)[:n_words]
    gaps[positions[:-1][has_next]] = np.diff(positions)[has_next]
    return symbols, gaps


def _find_runs(symbols: np.ndarray, gaps: np.ndarray, min_length: int) -> _Stretches:
    """Find the runs in a batch of texts. Runs cannot cross text boundaries because texts share no symbols.

    A block containing a word that does not recur within the search window cannot match, so it skips the convolution.
    """
    runs = _Stretches(*np.empty((3, 0), np.int64))
    for block_size, periods in _iter_block_scales(len(symbols), min_length):
        while len(gaps) > len(symbols) // block_size:
            gaps = np.maximum(gaps[:-1:2], gaps[1::2])
        candidate_starts = block_size * np.flatnonzero(gaps < periods.stop)
        if len(candidate_starts):
            new_runs = _extend_seeds(
                symbols,
                _find_seeds(symbols, candidate_starts, block_size, periods),
                block_size,
                runs,
            )
            new_runs = new_runs.only(
                new_runs.end - new_runs.start
                >= np.maximum(2 * new_runs.period, min_length)
            )
            runs = _deduplicate_runs(
                _Stretches(*map(np.concatenate, zip(runs, new_runs)))
            )
    return runs.only(np.lexsort((runs.period, runs.start)))


def _iter_block_scales(n_words: int, min_length: int) -> Iterator[tuple[int, range]]:
    """Yield each block size with its periods. Any match of 2 * block_size - 1 words contains a whole block."""
    block_size = 2 if min_length >= 5 else 1
    min_period = 1
    while 2 * min_period <= n_words:
        yield block_size, range(min_period, 4 * block_size - 1)
        block_size, min_period = 2 * block_size, 4 * block_size - 1


def _find_seeds(
    symbols: np.ndarray, starts: np.ndarray, block_size: int, periods: range
) -> _Stretches:
    """Find chains of adjacent blocks that all recur at the same offset in `periods`."""
    hits = []
    for chunk in np.array_split(
        starts,
        min(len(starts), 1 + 4 * block_size * len(starts) // _WORDS_PER_CONVOLUTION),
    ):
        blocks = symbols[chunk[:, None] + np.arange(block_size)]
        windows = symbols.take(
            chunk[:, None] + periods.start + np.arange(4 * block_size), mode="clip"
        )
        rows, shifts = np.nonzero(
            find_exact_matches(blocks, windows)[:, : len(periods)]
        )
        hits.append((chunk[rows], chunk[rows] + block_size, periods.start + shifts))
    blocks = _Stretches(*map(np.concatenate, zip(*hits)))
    blocks = blocks.only(blocks.end + blocks.period <= len(symbols))
    start, end, period = blocks.only(np.lexsort((blocks.start, blocks.period)))
    is_chain_start = (np.diff(period, prepend=0) != 0) | (
        np.diff(start, prepend=0) != block_size
    )
    return _Stretches(
        start[is_chain_start], end[np.roll(is_chain_start, -1)], period[is_chain_start]
    )


def _extend_seeds(
    symbols: np.ndarray, seeds: _Stretches, block_size: int, known_runs: _Stretches
) -> _Stretches:
    """Extend each seed to the maximal span with the same period.

    A block that is itself periodic has very many occurrences. The block and its occurrences lie in `known_runs` with
    the same short period, so they match up to the nearer run boundary and words are only compared from there on.
    """
    short_period_runs = known_runs.only(
        (2 * known_runs.period <= block_size)
        & (known_runs.end - known_runs.start >= block_size)
    )
    starts = np.append(-1, short_period_runs.start)
    ends = np.append(-1, short_period_runs.end)

    def get_margins(block_start: np.ndarray) -> np.ndarray:
        run = np.searchsorted(starts, block_start, "right") - 1
        return np.where(
            ends[run] >= block_start + block_size,
            [block_start - starts[run], ends[run] - block_start - block_size],
            0,
        )

    def get_common_margins(block_start: np.ndarray) -> np.ndarray:
        return np.minimum(
            get_margins(block_start), get_margins(block_start + seeds.period)
        )

    start = seeds.start - get_common_margins(seeds.start)[0]
    end = seeds.end + get_common_margins(seeds.end - block_size)[1]
    start -= _match_lengths(
        symbols[::-1], len(symbols) - start - seeds.period, seeds.period
    )
    return _Stretches(
        start,
        end + _match_lengths(symbols, end, seeds.period) + seeds.period,
        seeds.period,
    )


def _match_lengths(
    symbols: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the consecutive words from each position that match those at its offset, doubling the stride each pass."""
    lengths = np.zeros_like(positions)
    active = np.arange(len(positions))
    stride = 1
    while len(active):
        left = (positions + lengths)[active, None] + np.arange(stride)
        right = left + offsets[active, None]
        is_match = (
            symbols.take(left, mode="clip") == symbols.take(right, mode="clip")
        ) & (right < len(symbols))
        n_matched = np.logical_and.accumulate(is_match, axis=1).sum(axis=1)
        lengths[active] += n_matched
        active = active[n_matched == stride]
        stride = 2 * stride
    return lengths


def _deduplicate_runs(runs: _Stretches) -> _Stretches:
    """Sort by start and keep the smallest period per span, since multiples of a period extend to the same span."""
    runs = runs.only(np.lexsort(runs[::-1]))
    return runs.only(
        (np.diff(runs.start, prepend=-1) != 0) | (np.diff(runs.end, prepend=-1) != 0)
    )
