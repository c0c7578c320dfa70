"""Polynomial prefix hashes for comparing any two spans of a sequence in constant time."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# A Mersenne prime and two of its primitive roots. The two 31-bit hashes combine into 62 bits.
PRIME = 2**31 - 1
BASES = (742_938_285, 950_706_376)
_MIN_POWER_BITS = 20


class PrefixHashes:
    """Polynomial hashes of all prefixes of a sequence of integers below ``PRIME - 1``.

    A span's hash is the sum of ``(symbol + 1) * base ** k`` over its positions ``k``. Equal spans
    always compare equal; unequal spans collide with probability about 2^-62 on non-adversarial
    input. All methods take and return arrays with one entry per span.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._size = len(symbols)
        self._powers = _powers(max(self._size.bit_length(), _MIN_POWER_BITS))
        self._prefixes = np.zeros((len(BASES), self._size + 1), np.int64)
        for prefixes, powers in zip(self._prefixes, self._powers):
            terms = np.multiply(symbols + 1, powers[: self._size], dtype=np.int64)
            # Partial Mersenne reduction preserves the residue and lets 2^31 terms sum in an int64.
            high_bits = terms >> 31
            terms &= PRIME
            terms += high_bits
            np.cumsum(terms, out=prefixes[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each span's 62-bit hash, which is comparable across positions and sequences."""
        hashes = np.zeros(len(starts), np.int64)
        for base, prefixes, powers in zip(BASES, self._prefixes, self._powers):
            span_sums = (prefixes[starts + lengths] - prefixes[starts]) % PRIME
            end_aligned = span_sums * powers[self._size - starts] % PRIME
            hashes = hashes << 31 | end_aligned * pow(base, -self._size, PRIME) % PRIME
        return hashes

    def equal(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return whether the spans of the given lengths at ``left`` and ``right`` are equal."""
        is_equal = np.ones(len(left), bool)
        for prefixes, powers in zip(self._prefixes, self._powers):
            left_hashes = (
                (prefixes[left + lengths] - prefixes[left]) % PRIME * powers[right]
            )
            right_hashes = (
                (prefixes[right + lengths] - prefixes[right]) % PRIME * powers[left]
            )
            is_equal &= (left_hashes - right_hashes) % PRIME == 0
        return is_equal

    def common_extension(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limits: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the longest common extension length of each position pair, capped at ``limits``.

        Uses exponential search followed by binary search, so the cost is logarithmic in the match
        length. ``backward`` compares the symbols preceding the positions instead.
        """
        low = np.zeros(len(left), np.int64)
        high = limits.astype(np.int64)
        active = np.flatnonzero(high > 0)
        while len(active):
            active_low = low[active]
            active_high = high[active]
            probe = np.minimum(2 * active_low + 1, (active_low + active_high + 1) >> 1)
            shift = probe if backward else 0
            is_equal = self.equal(left[active] - shift, right[active] - shift, probe)
            low[active] = np.where(is_equal, probe, active_low)
            high[active] = np.where(is_equal, active_high, probe - 1)
            active = active[low[active] < high[active]]
        return low


@lru_cache(maxsize=2)
def _powers(bits: int) -> np.ndarray:
    """Return the first ``2 ** bits`` powers of each base, modulo ``PRIME``."""
    powers = np.ones((len(BASES), 1 << bits), np.int32)
    for base, row in zip(BASES, powers):
        for n_filled in (1 << bit for bit in range(bits)):
            row[n_filled : 2 * n_filled] = (
                row[:n_filled].astype(np.int64) * pow(base, n_filled, PRIME) % PRIME
            )
    return powers
