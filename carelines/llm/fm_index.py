"""Bidirectional FM-index (Lam et al., 2009) over one shard's word ids, for phrases of bounded length.

A phrase's occurrences form an interval in the suffix array of the text, and an interval of equal size in the suffix
array of the reversed text. The Burrows-Wheeler transform (BWT) of the text extends a phrase by one word to the left,
the BWT of the reversed text extends it to the right, and each step keeps the opposite interval in sync. A phrase's
count is the size of its interval, so the text never has to be rescanned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from carelines.llm.batches import sizes_to_offsets

# Sentinel id that terminates each text segment. It never appears inside a phrase.
BREAK = 0
LEFT, RIGHT = 0, 1


class PhraseIntervals(NamedTuple):
    """Distinct phrases of equal length: `words` (one row of ids each), `counts`, and the `starts` of both intervals."""

    words: np.ndarray
    counts: np.ndarray
    starts: np.ndarray


class FmIndex:
    """Index of the phrases of up to `depth` words in `ids`, which must end with a `BREAK`."""

    def __init__(self, ids: np.ndarray, depth: int):
        self._depth = depth
        self._first = np.sort(ids)
        self._first_to_last = [
            _stable_argsort(text[_build_suffix_array(text, depth) - 1])
            for text in (ids, ids[::-1])
        ]

    def single_words(self) -> PhraseIntervals:
        starts = np.flatnonzero(np.diff(self._first, prepend=BREAK))
        return PhraseIntervals(
            self._first[starts, None],
            np.diff(starts, append=len(self._first)),
            np.stack([starts, starts]),
        )

    def extend(self, phrases: PhraseIntervals, side: int) -> PhraseIntervals:
        """Return all one-word extensions of `phrases` on the given `side`.

        Rows of an interval that share a BWT word map to consecutive rows of the first column, which form the new
        interval. In the opposite direction, a phrase's extensions partition its interval in order of the added word,
        following the occurrences that are adjacent to a `BREAK`.
        """
        interval_ids = self._owners(phrases.starts[side], phrases.counts)[
            self._first_to_last[side]
        ]
        interval_ids[self._first == BREAK] = -1
        starts = np.flatnonzero(
            (np.diff(interval_ids, prepend=-1) != 0)
            | (np.diff(self._first, prepend=BREAK) != 0)
        )
        counts = np.diff(starts, append=len(interval_ids))
        valid_runs = np.flatnonzero(interval_ids[starts] >= 0)
        by_parent = valid_runs[_stable_argsort(interval_ids[starts[valid_runs]])]
        starts = starts[by_parent]
        counts = counts[by_parent]
        parents = interval_ids[starts]
        offsets = sizes_to_offsets(counts)
        parent_ends = offsets[
            np.cumsum(np.bincount(parents, minlength=len(phrases.counts)))
        ]
        opposite_starts = (phrases.starts[1 - side] + phrases.counts - parent_ends)[
            parents
        ] + offsets[:-1]
        new_words = self._first[starts, None]
        parent_words = phrases.words[parents]
        if side == LEFT:
            return PhraseIntervals(
                np.hstack([new_words, parent_words]),
                counts,
                np.stack([starts, opposite_starts]),
            )
        return PhraseIntervals(
            np.hstack([parent_words, new_words]),
            counts,
            np.stack([opposite_starts, starts]),
        )

    def all_phrases(self) -> Iterator[PhraseIntervals]:
        """Yield the phrases of each length up to `depth`, extending alternately right and left of the middle word."""
        yield (phrases := self.single_words())
        for length in range(1, self._depth):
            yield (phrases := self.extend(phrases, RIGHT if length % 2 else LEFT))

    def _owners(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the index of the interval containing each row, or -1 if there is none."""
        deltas = np.zeros(len(self._first) + 1, np.int64)
        labels = np.arange(1, len(starts) + 1)
        deltas[starts] = labels
        deltas[starts + counts] -= labels
        return np.cumsum(deltas[:-1]) - 1


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of the cyclic suffixes, sorted by prefix doubling on at least `depth` leading ids."""
    keys, prefix_len = text.astype(np.int64), 1
    while prefix_len < depth:
        ranks = keys if prefix_len == 1 else np.unique(keys, return_inverse=True)[1]
        keys = ranks << 32 | np.roll(ranks, -prefix_len)
        prefix_len = 2 * prefix_len
    return np.argsort(keys)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that sort `values` ascending, keeping ties in input order. Values must be below 2^31."""
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & 0xFFFFFFFF
