"""A context-mixing model that predicts text bit by bit (Mahoney, 2005), vectorized over context windows.

A window packs a byte and its context into one integer: the byte in the lowest 8 bits, then the four preceding bytes,
then the byte's position within its word (its depth). Each context is a masked part of the window. Its hash, combined
with the current byte's preceding bits, indexes a slot that counts the zeros and ones that followed. A mixer sums the
log odds of all contexts using weights selected by a gate, and an adaptive probability map (APM) refines the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from carelines.llm.batches import mix64

HISTORY_BYTES = 4
MAX_DEPTH = 15

_DEPTH_SHIFT = 8 * (HISTORY_BYTES + 1)

# Each context is (number of preceding bytes, whether it includes the depth within the word).
_CONTEXT_SPECS = ((0, True), (1, False), (2, True), (3, False), (4, False), (4, True))
_CONTEXT_MASKS = np.array(
    [
        ((1 << 8 * order) - 1) << 8 | use_depth * MAX_DEPTH << _DEPTH_SHIFT
        for order, use_depth in _CONTEXT_SPECS
    ],
    "u8",
)
_CONTEXT_SALTS = np.arange(1, len(_CONTEXT_SPECS) + 1, dtype=np.uint64) << 56

_BIT_POSITIONS = np.arange(8, dtype=np.int32)
_PRIOR = np.float32(0.3)
_CONFIDENT_COUNT = 8
_NUM_GATES = (len(_CONTEXT_SPECS) + 1) * 8
_MAX_LOG_ODDS = 12
_NUM_KNOTS = 2 * _MAX_LOG_ODDS + 2
_MIXER_SIZE = _NUM_GATES * len(_CONTEXT_SPECS)

_LEARNING_RATE = 0.1
_WINDOWS_PER_UPDATE = 256
_WINDOWS_PER_BLOCK = 4096
_MAX_CACHED_WINDOWS = 1 << 21


def build_context_windows(
    stream: np.ndarray, token_offsets: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Build the context window for every byte of a token stream. Windows never cross text boundaries."""
    padded = np.concatenate([np.zeros(7, np.uint8), stream])
    windows = np.ndarray(len(stream), ">u8", padded, strides=(1,)).astype(np.uint64)
    windows &= np.uint64((1 << _DEPTH_SHIFT) - 1)
    for history_len in range(HISTORY_BYTES):
        positions = text_offsets[:-1] + history_len
        windows[positions[positions < text_offsets[1:]]] &= np.uint64(
            (1 << 8 * (history_len + 1)) - 1
        )
    depths = np.arange(len(stream), dtype=np.int32) - np.repeat(
        token_offsets[:-1].astype("i4"), np.diff(token_offsets)
    )
    windows |= np.minimum(depths, MAX_DEPTH).astype(np.uint64) << _DEPTH_SHIFT
    return windows


def update_bit_counts(
    table: np.ndarray, windows: np.ndarray, counts: np.ndarray
) -> None:
    """Add `windows`, weighted by `counts`, to a table of (zeros, ones) slots whose length is a power of two."""
    for block in _blocks(len(windows), _WINDOWS_PER_BLOCK):
        slots, bits, _ = _compute_slot_indices(windows[block], len(table))
        flat_indices = 2 * slots + bits[..., None]
        np.add.at(
            table.reshape(-1),
            flat_indices.ravel(),
            np.repeat(counts[block], flat_indices[0].size),
        )


def initial_parameters() -> np.ndarray:
    """Return equal mixer weights for all contexts, followed by an identity APM."""
    return np.concatenate(
        [np.full(_MIXER_SIZE, 1.2 / len(_CONTEXT_SPECS)), np.zeros(256 * _NUM_KNOTS)]
    ).astype(np.float32)


class _Prediction(NamedTuple):
    bits: np.ndarray
    log_odds: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    knots: np.ndarray
    towards_next: np.ndarray


class BitModel(NamedTuple):
    """Model state: the (zeros, ones) count `slots` of all contexts, and the mixer and APM `parameters`."""

    slots: np.ndarray
    parameters: np.ndarray

    def costs(self, windows: np.ndarray) -> np.ndarray:
        """Return the cost in bits of encoding each window's byte."""
        costs = np.empty(len(windows))
        for block in _blocks(len(windows), _WINDOWS_PER_BLOCK):
            prediction = self._predict(windows[block], own_count=0)
            error_log_odds = np.clip(
                np.where(prediction.bits, -prediction.log_odds, prediction.log_odds),
                -60,
                60,
            )
            costs[block] = np.log1p(np.exp(error_log_odds)).sum(axis=1) / np.log(2)
        return costs

    def learn(self, windows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the parameters after one online AdaGrad pass over the training `windows`, weighted by `counts`.

        Each prediction excludes the window's own occurrence (leave-one-out), or the mixer would overfit rare contexts.
        """
        model = BitModel(self.slots, self.parameters.copy())
        grad_sq_sum = np.ones(len(self.parameters))
        for block in _blocks(len(windows), _WINDOWS_PER_UPDATE):
            prediction = model._predict(windows[block], own_count=1)
            errors = (
                prediction.bits - (1 + np.tanh(prediction.log_odds / 2)) / 2
            ) * counts[block, None]
            weight_indices = prediction.gates[..., None] * len(
                _CONTEXT_SPECS
            ) + np.arange(len(_CONTEXT_SPECS))
            sparse_grads = (
                (weight_indices, errors[..., None] * prediction.inputs),
                (prediction.knots, errors * (1 - prediction.towards_next)),
                (prediction.knots + 1, errors * prediction.towards_next),
            )
            gradient = sum(
                np.bincount(idx.ravel(), grad.ravel(), len(grad_sq_sum))
                for idx, grad in sparse_grads
            )
            grad_sq_sum += gradient**2
            model.parameters[:] += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
        return model.parameters

    def _predict(self, windows: np.ndarray, own_count: int) -> _Prediction:
        """Predict each bit, gating on its position and the number of contexts with enough observations."""
        slots, bits, partial_bytes = _compute_slot_indices(windows, len(self.slots))
        bit_counts = self.slots.take(slots, axis=0)
        zeros = bit_counts[..., 0]
        ones = bit_counts[..., 1]
        if own_count:
            labels = bits[..., None].astype(np.float32)
            zeros = np.maximum(zeros - own_count * (1 - labels), 0)
            ones = np.maximum(ones - own_count * labels, 0)
        inputs = np.log((ones + _PRIOR) / (zeros + _PRIOR))
        num_confident = np.einsum(
            "wbc->wb", (zeros + ones >= _CONFIDENT_COUNT).view(np.uint8)
        )
        gates = num_confident * 8 + _BIT_POSITIONS
        weights = (
            self.parameters[:_MIXER_SIZE].reshape(_NUM_GATES, -1).take(gates, axis=0)
        )
        mixed = np.einsum("wbc,wbc->wb", weights, inputs)
        knot_position = np.clip(mixed, -_MAX_LOG_ODDS, _MAX_LOG_ODDS) + _MAX_LOG_ODDS
        fraction = knot_position - np.floor(knot_position)
        knots = (
            _MIXER_SIZE + partial_bytes * _NUM_KNOTS + knot_position.astype(np.int32)
        )
        correction = (
            self.parameters.take(knots) * (1 - fraction)
            + self.parameters.take(knots + 1) * fraction
        )
        return _Prediction(bits, mixed + correction, inputs, gates, knots, fraction)


class CostCache:
    """Direct-mapped cache of `BitModel.costs`, for tasks in which the same windows recur across chunks."""

    def __init__(self, model: BitModel):
        self._model = model
        self._windows = np.full(_MAX_CACHED_WINDOWS, np.iinfo(np.uint64).max)
        self._costs = np.zeros(_MAX_CACHED_WINDOWS)

    def costs(self, windows: np.ndarray) -> np.ndarray:
        indices = mix64(windows) % _MAX_CACHED_WINDOWS
        costs = self._costs[indices]
        misses = np.flatnonzero(self._windows[indices] != windows)
        costs[misses] = self._model.costs(windows[misses])
        self._windows[indices[misses]], self._costs[indices[misses]] = (
            windows[misses],
            costs[misses],
        )
        return costs


def _blocks(size: int, block_size: int) -> Iterator[slice]:
    return (slice(start, start + block_size) for start in range(0, size, block_size))


def _compute_slot_indices(
    windows: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per window and bit, each context's slot index, the bit, and the preceding bits prefixed with a 1."""
    prefixed_bytes = (windows & 0xFF).astype(np.int32)[:, None] | 0x100
    partial_bytes = prefixed_bytes >> (8 - _BIT_POSITIONS)
    hashes = (
        mix64(windows[:, None] & _CONTEXT_MASKS | _CONTEXT_SALTS)
        & np.uint64(num_slots - 1)
    ).astype(np.int64)
    return (
        hashes[:, None, :] ^ partial_bytes[..., None],
        prefixed_bytes >> (7 - _BIT_POSITIONS) & 1,
        partial_bytes,
    )
