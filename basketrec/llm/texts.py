"""Text processing inside Spark tasks: size-bounded batching and tokenization into NumPy arrays.

A text is never split across chunks, so task memory scales with the longest text. Nulls are treated
as empty strings throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from basketrec.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    sizes_to_offsets,
    expand_ranges,
    unaligned_uint64_view,
)

CHUNK_BYTES = 1 << 20
# Fixed per-row overhead, which bounds the row count of a chunk of very short texts.
_ROW_BYTES = 256
_SPACE = ord(" ")

# Byte translation tables for split_words that map every delimiter to a space.
_ALL_BYTES = bytes(range(256))
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_WHITESPACE_TABLE = WHITESPACE_TABLE.lower()
LOWER_ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in _ALL_BYTES.lower()
)


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of at most ``max_bytes`` each, not counting the last row of a slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    boundaries = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*boundaries.tolist(), len(texts)])
    ]


def iter_batch_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield slices of each record batch, split by applying :func:`chunks` to ``column``."""
    for batch in batches:
        for rows in chunks(batch[column], max_bytes):
            yield batch[rows]


def make_text_udf(
    func: Callable[..., Mapping | pa.Array],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks. The first input column must be text.

    ``func`` returns an Arrow array or, if ``return_type`` is a struct, its fields keyed by name.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def cast_result(result: Mapping | pa.Array) -> pa.Array:
        if isinstance(result, Mapping):
            result = pa.record_batch(result, pa.schema(arrow_type)).to_struct_array()
        return result.cast(arrow_type)

    def apply_by_chunk(*columns: pa.Array) -> pa.Array:
        chunk_args = (
            [column[rows] for column in columns]
            for rows in chunks(columns[0], max_bytes)
        )
        return pa.concat_arrays([cast_result(func(*args)) for args in chunk_args])

    return arrow_udf(apply_by_chunk, spark_type)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def code_points(texts: pa.Array | pa.ChunkedArray, margin: str = "") -> RaggedArray:
    """Return each text's code points, padded with ``margin`` on both sides.

    Malformed bytes are replaced with U+FFFD.
    """
    strings = [
        f"{margin}{text.decode(errors='replace')}{margin}" for text in as_bytes(texts)
    ]
    values = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return RaggedArray(values, sizes_to_offsets([len(string) for string in strings]))


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` delimits texts."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.Array:
        """Return all words as a binary Arrow array."""
        word_bytes = np.frombuffer(self.data.translate(None, b" "), np.uint8)
        return RaggedArray(
            word_bytes, sizes_to_offsets(self.ends - self.starts)
        ).to_binary()

    def hashes(self) -> RaggedArray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte blocks."""
        blocks = unaligned_uint64_view(self.data)
        lengths = self.ends - self.starts

        def hash_block(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            return mix64(
                (blocks[starts] << excess_bits)
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_block(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        range_idx, block_idx = expand_ranges(
            np.ones_like(long_words), (lengths[long_words] - 1) >> 3
        )
        word_idx = long_words[range_idx]
        np.add.at(
            hashes,
            word_idx,
            hash_block(
                self.starts[word_idx] + 8 * block_idx, lengths[word_idx] - 8 * block_idx
            ),
        )
        return RaggedArray(hashes, self.offsets)


def split_words(texts: pa.Array | pa.ChunkedArray, translation_table: bytes) -> Words:
    """Map each byte through ``translation_table``, then split the texts on spaces."""
    encoded = as_bytes(texts)
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = sizes_to_offsets([len(text) + 1 for text in encoded])
    return Words(data, starts, ends, np.searchsorted(starts, text_starts))


def hash_shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash every shingle of ``width`` words. A shorter, non-empty text yields one shingle."""
    sizes = word_hashes.sizes
    n_words = len(word_hashes.values)
    remaining = np.repeat(word_hashes.offsets[1:], sizes) - np.arange(n_words)
    padded = np.append(word_hashes.values, np.zeros(width, np.uint64))
    hashes = word_hashes.values.copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + n_words] * (remaining > offset)
    is_shingle_start = remaining >= width
    is_shingle_start[word_hashes.offsets[:-1][sizes > 0]] = True
    return RaggedArray(mix64(hashes), word_hashes.offsets).take(
        np.flatnonzero(is_shingle_start)
    )
