"""Exact matching of integer blocks within windows, using convolution without floating-point rounding.

A block matches its window at a given offset if and only if their sum of squared differences is zero. That sum is
sum(block^2) - 2 * sum(block * window) + sum(window^2), and a number-theoretic transform (NTT) computes the cross term
for all offsets at once, modulo a prime. If the sum is zero modulo primes whose product exceeds it, it is exactly zero.
"""

import numpy as np

# Primes of the form k * 2^26 + 1 whose squares fit in 63 bits, each mapped to a primitive root.
PRIMES = {2281701377: 3, 2013265921: 31, 1811939329: 13}
MAX_WIDTH = 1 << 26


def find_exact_matches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where each row's block matches its window. Window width must be a power of two."""
    length, width = blocks.shape[1], windows.shape[1]
    if width > MAX_WIDTH or width.bit_count() != 1:
        raise ValueError(
            f"a window needs a width that is a power of two up to {MAX_WIDTH}, not {width}"
        )
    value_range = int(max(blocks.max(), windows.max())) - int(
        min(blocks.min(), windows.min())
    )
    matches = np.ones((len(blocks), width - length + 1), bool)
    modulus = 1
    for prime in PRIMES:
        active_rows = matches.any(axis=1)
        if modulus > length * value_range**2 or not active_rows.any():
            break
        matches[active_rows] &= (
            squared_differences(blocks[active_rows], windows[active_rows], prime) == 0
        )
        modulus *= prime
    return matches


def squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int
) -> np.ndarray:
    """Return the sum of squared differences modulo `prime` for each row and offset. Values must be in [0, 2^31)."""
    length, width = blocks.shape[1], windows.shape[1]
    signal = np.ascontiguousarray(windows.T, np.int64) % prime
    kernel = np.zeros_like(signal)
    kernel[:length] = blocks.T[::-1]
    kernel %= prime
    root = pow(PRIMES[prime], (prime - 1) // width, prime)
    spectrum = _ntt(signal, root, prime) * _ntt(kernel, root, prime) % prime
    cross_terms = (
        _ntt(spectrum, pow(root, -1, prime), prime)[length - 1 :]
        * pow(width, -1, prime)
        % prime
    )
    cum_squares = np.cumsum(np.pad(signal * signal % prime, ((1, 0), (0, 0))), axis=0)
    block_squares = (kernel[:length] ** 2 % prime).sum(axis=0)
    return (
        (block_squares - 2 * cross_terms + cum_squares[length:] - cum_squares[:-length])
        % prime
    ).T


def _ntt(columns: np.ndarray, root: int, prime: int) -> np.ndarray:
    """Compute the NTT of each column with the Stockham algorithm, which avoids a bit-reversal permutation."""
    size = len(columns)
    twiddles = np.ones(1, np.int64)
    while len(twiddles) < size // 2:
        twiddles = np.concatenate(
            [twiddles, twiddles * pow(root, len(twiddles), prime) % prime]
        )
    result = columns[None]
    while len(result) < size:
        even, odd = np.split(result, 2, axis=1)
        twiddled = odd * twiddles[:: size // (2 * len(result)), None, None]
        result = np.concatenate([even + twiddled, even - twiddled]) % prime
    return result[:, 0]
