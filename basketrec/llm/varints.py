"""Varint encoding (7 bits per byte) of integer rows, to reduce the shuffle size of token ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from basketrec.llm.arrays import RaggedArray, sizes_to_offsets


def pack(rows: RaggedArray) -> pa.Array:
    """Encode rows of non-negative integers as a binary array. The high bit marks continuation."""
    values = rows.values
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    starts = sizes_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return RaggedArray(data, starts[rows.offsets]).to_binary()


def unpack(blobs: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Decode the output of :func:`pack` into rows of integers."""
    rows = RaggedArray.from_binary(blobs)
    data = np.append(rows.values, np.uint8(0))
    ends = np.flatnonzero(rows.values < 128)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] > 127)
    lookback = 1
    while len(pending):
        positions = ends[pending] - lookback
        values[pending] = values[pending] << 7 | data[positions] & 127
        pending = pending[data[positions - 1] > 127]
        lookback = lookback + 1
    return RaggedArray(values, np.searchsorted(ends, rows.offsets))
