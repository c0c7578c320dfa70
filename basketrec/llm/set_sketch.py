"""SetSketch (Ertl, 2021): a compact, mergeable sketch for estimating set similarity.

Each element generates points with exponentially distributed spacing and assigns them to random
registers. A register stores its minimum point, quantized on a logarithmic scale. The sketch of a
union is the element-wise maximum of the sketches, and the probability that two sets match in a
register is at least their Jaccard similarity.
"""

from __future__ import annotations

import math

import numpy as np

from basketrec.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64

# Published parameters for 16-bit registers, supporting cardinalities from 1 to 10^18.
BASE = 1.001
RATE = 20
NUM_REGISTERS = 192

_ELEMENT_BATCH_SIZE = 1 << 15
_REGISTER_BITS = 20
_SEARCH_GRID = np.linspace(0, 1, 41)


def build_sketches(sets: RaggedArray) -> np.ndarray:
    """Build one row of registers per set of 64-bit hashes. An empty set yields all zeros.

    Elements are processed in batches, and partial sketches are merged for sets that span batches.
    """
    registers = np.zeros((len(sets), NUM_REGISTERS), np.uint16)
    set_ids = sets.owners()
    for start in range(0, len(set_ids), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        rows = slice(set_ids[start], set_ids[batch][-1] + 1)
        partial_sketches = _sketch_part(sets.values[batch], set_ids[batch] - rows.start)
        registers[rows] = merge_sketches(registers[rows], partial_sketches)
    return registers


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(left, right)


def band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the widest LSH band whose false negative rate at ``similarity`` is within the limit."""
    for width in range(NUM_REGISTERS, 0, -1):
        if (1 - similarity**width) ** (NUM_REGISTERS // width) <= max_miss_rate:
            return width
    raise ValueError(
        f"{NUM_REGISTERS} registers cannot find a similarity of {similarity} so surely"
    )


class JointEstimate:
    """Likelihood model for the Jaccard similarity between a query set and each candidate set.

    Uses the set cardinalities and the number of query registers that are larger than, smaller
    than and equal to the candidate's.
    """

    def __init__(
        self, query: np.ndarray, size: int, candidates: np.ndarray, sizes: np.ndarray
    ) -> None:
        self._larger = np.count_nonzero(query > candidates, axis=1)
        self._smaller = np.count_nonzero(query < candidates, axis=1)
        self._share = size / (size + sizes)
        self._ceiling = np.minimum(size, sizes) / np.maximum(size, sizes)

    def log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` for each candidate.

        ``similarity`` must not exceed the upper bound implied by the set cardinalities.
        """
        p_larger = _larger_register_probability(
            self._share - (1 - self._share) * similarity
        )
        p_smaller = _larger_register_probability(
            1 - self._share - self._share * similarity
        )
        return (
            self._larger * np.log(p_larger)
            + self._smaller * np.log(p_smaller)
            + (NUM_REGISTERS - self._larger - self._smaller)
            * np.log1p(-p_larger - p_smaller + 1e-12)
        )

    def likeliest(self) -> np.ndarray:
        """Return the maximum-likelihood similarities, on a grid finer than their standard error."""
        grid = _SEARCH_GRID[:, None] * self._ceiling
        return _SEARCH_GRID[self.log_likelihood(grid).argmax(axis=0)] * self._ceiling

    def may_reach(self, threshold: float, max_miss_rate: float) -> np.ndarray:
        """Flag candidates whose similarity may reach ``threshold``, by a likelihood-ratio test.

        The false negative rate at the threshold is approximately ``max_miss_rate``.
        """
        estimate = self.likeliest()
        constrained_estimate = np.clip(threshold, estimate, self._ceiling)
        log_ratio = self.log_likelihood(constrained_estimate) - self.log_likelihood(
            estimate
        )
        return (self._ceiling >= threshold) & (log_ratio >= math.log(max_miss_rate))


def _sketch_part(elements: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
    minima = np.full((set_ids[-1] + 1, NUM_REGISTERS), np.inf)
    last_points, n_draws = np.zeros(len(elements)), 0
    while len(elements):
        draw_indices = np.arange(n_draws, n_draws + n_draws // 3 + 1, dtype=np.uint64)
        bits = mix64(elements + (draw_indices[:, None] + 1) * GOLDEN_GAMMA)
        uniform = ((bits >> _REGISTER_BITS) + 0.5) / 2.0 ** (64 - _REGISTER_BITS)
        points = last_points - np.cumsum(np.log(uniform), axis=0)
        register_ids = (
            bits.view(np.int64) & (1 << _REGISTER_BITS) - 1
        ) * NUM_REGISTERS >> _REGISTER_BITS
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * NUM_REGISTERS + register_ids).ravel(),
            points.ravel(),
        )
        # Points increase monotonically, so drop an element once it exceeds every register minimum.
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        n_draws += len(draw_indices)
    levels = np.floor(1 - np.log(minima / (NUM_REGISTERS * RATE)) / math.log(BASE))
    return levels.clip(0, np.iinfo(np.uint16).max).astype(np.uint16)


def _larger_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that one set's register is larger than the other's.

    ``exclusive_fraction`` is the fraction of the union that belongs only to that set.
    """
    return -np.log1p(
        -np.maximum(exclusive_fraction, 1e-15) * (BASE - 1) / BASE
    ) / math.log(BASE)
