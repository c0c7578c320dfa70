"""Suffix array over one corpus shard, with vectorized phrase search."""

from __future__ import annotations

import numpy as np

from basketrec.llm.arrays import run_start_mask
from basketrec.llm.prefix_hashes import PrefixHashes


class SuffixArray:
    """Index of the suffixes of ``symbols[:size]``, sorted lexicographically in ``order``.

    Query phrases are spans of ``symbols[size:]``. Every text in either part must end with a unique
    sentinel symbol so that matches cannot cross text boundaries.
    """

    def __init__(self, symbols: np.ndarray, size: int) -> None:
        self.hashes = PrefixHashes(symbols)
        self._symbols = symbols
        self._bits = max(1, int(symbols.max()).bit_length())
        self._depth = 63 // self._bits
        # Pack each suffix's leading symbols into one integer, which resolves most comparisons.
        self._heads = np.zeros(len(symbols), np.int64)
        for offset in range(self._depth):
            shifted = symbols[offset:]
            self._heads <<= self._bits
            self._heads[: len(shifted)] |= shifted
        self.order = np.argsort(self._heads[:size])
        self._sorted_heads = self._heads[self.order]
        self._break_ties()

    def search(
        self, starts: np.ndarray, lengths: np.ndarray, after: bool = False
    ) -> np.ndarray:
        """Binary search ``order`` for the suffixes that start with each phrase.

        Return the lower bound of each range, or the upper bound if ``after`` is true.
        """
        padding_mask = (1 << self._bits * np.maximum(self._depth - lengths, 0)) - 1
        low = np.searchsorted(
            self._sorted_heads, self._heads[starts] & ~padding_mask, "left"
        )
        high = np.searchsorted(
            self._sorted_heads, self._heads[starts] | padding_mask, "right"
        )
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            phrase = starts[active]
            suffix = self.order[middle]
            length = lengths[active]
            lcp = self.hashes.common_extension(phrase, suffix, length)
            is_smaller = self._symbols[suffix + lcp] < self._symbols[phrase + lcp]
            is_before = np.where(lcp == length, after, is_smaller)
            low[active[is_before]] = middle[is_before] + 1
            high[active[~is_before]] = middle[~is_before]
        return low

    def shared_with(
        self, ranks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length of each phrase and the suffix at the given rank.

        Out-of-range ranks yield 0.
        """
        in_range = (ranks >= 0) & (ranks < len(self.order))
        suffixes = self.order.take(ranks, mode="clip")
        return self.hashes.common_extension(starts, suffixes, lengths * in_range)

    def _break_ties(self) -> None:
        """Sort suffixes tied on ``depth`` symbols by the next ``depth`` (prefix doubling)."""
        size = len(self.order)
        depth = self._depth
        keys = self._sorted_heads
        tied = np.arange(size)
        ranks = np.empty(size, np.int64)
        while len(tied):
            is_run_start = run_start_mask(keys)
            ranks[self.order[tied]] = np.maximum.accumulate(tied * is_run_start)
            tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
            suffixes = self.order[tied]
            keys = ranks[suffixes] * size + ranks[suffixes + depth]
            sort_order = np.argsort(keys, kind="stable")
            self.order[tied], keys, depth = (
                suffixes[sort_order],
                keys[sort_order],
                2 * depth,
            )
