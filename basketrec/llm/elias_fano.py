"""Elias-Fano coding: a sorted sequence in about ``2 + log2(max_value / size)`` bits per value."""

from __future__ import annotations

import numpy as np

from basketrec.llm.arrays import sizes_to_offsets, unaligned_uint64_view

_HEADER_WORDS = 3
# Lookup table of the set bit positions in each byte value, least significant first.
_SET_BITS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty, non-decreasing sequence of non-negative integers as 64-bit words.

    The low bits of each value are stored verbatim. The high bits select a bucket and are stored in
    unary: a 0 starts each possible bucket, followed by a 1 for each value in it.
    """
    size, max_value = len(values), int(values[-1])
    width = min(max((max_value // size).bit_length() - 1, 0), 56)
    unary = np.zeros((size + (max_value >> width) + 3 + 63) // 64 * 64, bool)
    unary[(values >> width) + np.arange(1, size + 1)] = True
    upper = np.packbits(unary, bitorder="little").view(np.int64)

    low_bits = values & (1 << width) - 1
    bit_offsets = np.arange(size) * width
    lower = np.zeros(size * width // 64 + 2, np.int64)
    np.add.at(lower, bit_offsets >> 6, low_bits << (bit_offsets & 63))
    np.add.at(lower, (bit_offsets >> 6) + 1, low_bits >> 1 >> (63 - (bit_offsets & 63)))
    return np.concatenate([[size, width, len(upper)], upper, lower])


class EliasFano:
    """Vectorized reader for the output of :func:`encode`, which may be memory-mapped.

    Values are decoded on demand. Only cumulative bit counts of the upper words are precomputed.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.size, self._width, n_upper = words[:_HEADER_WORDS].tolist()
        self._upper = words[_HEADER_WORDS : _HEADER_WORDS + n_upper]
        self._lower = unaligned_uint64_view(words[_HEADER_WORDS + n_upper :])
        cumulative_ones = sizes_to_offsets(
            np.bitwise_count(self._upper.view(np.uint64))
        )
        self._before = (
            np.arange(len(cumulative_ones)) * 64 - cumulative_ones,
            cumulative_ones,
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._value(indices, self._select(1, indices))

    def with_next(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values at ``indices`` and at ``indices + 1``."""
        positions, next_positions = self._select_two(1, indices)
        return self._value(indices, positions), self._value(indices + 1, next_positions)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high = np.minimum(targets >> self._width, self._before[0][-1] - 2)
        low = targets & (1 << self._width) - 1
        bucket_start, bucket_end = self._select_two(0, high)
        first = bucket_start - high
        end = bucket_end - high - 1
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(first < end)
        left = first[active]
        right = end[active]
        low = low[active]
        while len(active):
            mid = (left + right) >> 1
            mid_low = self._low(mid)
            is_equal[active[mid_low == low]] = True
            is_less = mid_low < low
            left = np.where(is_less, mid + 1, left)
            right = np.where(is_less, right, mid)
            first[active] = left
            remaining = np.flatnonzero(left < right)
            active = active[remaining]
            left = left[remaining]
            right = right[remaining]
            low = low[remaining]
        return first, is_equal

    def _value(self, indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (positions - indices - 1) << self._width | self._low(indices)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._lower[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )

    def _select_two(self, bit: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return :meth:`_select` for ``ranks`` and ``ranks + 1``, which usually share a word."""
        positions = self._select(bit, ranks)
        words = self._upper[positions >> 6]
        remaining_bits = (words if bit else ~words) & np.int64(-2) << (positions & 63)
        next_positions = positions & -64 | np.bitwise_count(
            ~remaining_bits & remaining_bits - 1
        )
        in_later_word = np.flatnonzero(remaining_bits == 0)
        next_positions[in_later_word] = self._select(bit, ranks[in_later_word] + 1)
        return positions, next_positions

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` in the upper bits, for each zero-based rank k."""
        word_indices = np.searchsorted(self._before[bit], ranks, "right") - 1
        bits = self._upper[word_indices] if bit else ~self._upper[word_indices]
        ranks = ranks - self._before[bit][word_indices]
        positions = word_indices << 6
        for half_width in (32, 16, 8):
            lower_count = np.bitwise_count(bits & (1 << half_width) - 1)
            in_upper_half = ranks >= lower_count
            shift = in_upper_half * np.uint8(half_width)
            ranks -= lower_count * in_upper_half
            bits >>= shift
            positions += shift
        return positions + _SET_BITS.take((bits & 255) << 3 | ranks)
