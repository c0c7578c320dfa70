"""NumPy utilities for vectorized operations on variable-length rows."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The odd number nearest to 2^64 divided by the golden ratio, which spreads consecutive integers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + size)`` into arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def unaligned_uint64_view(data: bytes | np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 at each byte offset except the last seven."""
    return np.ndarray(memoryview(data).nbytes - 7, "<u8", data, strides=1)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with ``operation`` (sum by default). Empty rows reduce to 0."""
        nonempty_rows = np.flatnonzero(self.sizes)
        reduced = operation.reduceat(self.values, self.offsets[nonempty_rows])
        result = np.zeros(len(self), reduced.dtype)
        result[nonempty_rows] = reduced
        return result

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select values by ascending flat ``indices``, keeping each in its original row."""
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_run_start = np.append(run_start_mask(values), True)
        is_run_start[self.offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return RaggedArray(values, self.offsets).take(run_starts[:-1]), np.diff(
            run_starts
        )

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Serialize the rows to an Arrow binary array."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    @classmethod
    def from_binary(
        cls, rows: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> RaggedArray:
        """Deserialize rows produced by :meth:`to_binary`."""
        blobs = rows.to_pylist()
        values = np.frombuffer(b"".join(blobs), dtype)
        return cls(
            values, sizes_to_offsets([len(blob) for blob in blobs]) // values.itemsize
        )

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> RaggedArray:
        """Build a ragged array from the rows of a 2D array."""
        return cls(matrix.reshape(-1), np.arange(len(matrix) + 1) * matrix.shape[1])
