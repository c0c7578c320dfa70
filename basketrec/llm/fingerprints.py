"""Document fingerprints and span comparisons based on polynomial prefix hashes.

A single pass over a text builds its prefix arrays. These give the hash of any span and, by binary
search, the longest common extension of two positions. A *fingerprint* is a compact summary of the
arrays: the length, the full-text hash, and prefix and suffix hashes at increasing *checkpoint*
lengths, four per doubling. Its format is ``length:hash:prefix_hashes:suffix_hashes``.

These are column functions: they need no shuffle, and preserve other columns, duplicate rows and
empty tables. Positions (zero-based) and lengths are in code points. Null text is treated as empty.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    greatest,
    least,
    lit,
    octet_length,
    split,
    struct,
    transform,
    when,
)

from basketrec.llm.arrays import RaggedArray, mix64, sizes_to_offsets, expand_ranges
from basketrec.llm.prefix_hashes import PrefixHashes
from basketrec.llm.texts import code_points, make_text_udf

# Prefix and suffix lengths to hash: 1, 2, 3, 4, 5, 7, 9, 11, 13, 17, 21, ... up to 2^32.
CHECKPOINT_LENGTHS = np.array(
    [((4 + level % 4) << (level // 4)) - 3 for level in range(120)]
)
_CHECKPOINT_DIGITS = 4
_CHUNK_BYTES = 1 << 18


def fingerprint(text: Column | str) -> Column:
    """Compute a text's fingerprint. Equal texts, including duplicate rows, get the same one."""

    def compute(texts: pa.Array) -> pa.Array:
        points = code_points(texts)
        return pa.array(
            _compute_fingerprints(PrefixHashes(points.values), points.offsets)
        )

    return make_text_udf(compute, "string", _CHUNK_BYTES)(text)


def compare_texts(left: Column | str, right: Column | str) -> Column:
    """Return a struct of both fingerprints and the exact ``common_prefix`` and ``common_suffix``.

    The suffix is matched only in the text after the common prefix, so the two never overlap.
    """
    schema = "left string, right string, common_prefix long, common_suffix long"
    return make_text_udf(_compare_batch, schema, _CHUNK_BYTES)(left, right)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of the longer text covered by the common prefix and suffix.

    Uses only the two fingerprints, and returns 1 only for equal texts. The prefix and suffix
    lengths are each rounded down to a checkpoint, which underestimates them by at most 20%.
    """
    pair = array(struct(split(left, ":").alias("a"), split(right, ":").alias("b")))

    def compute_similarity(parts: Column) -> Column:
        a, b = parts["a"], parts["b"]
        sizes = a[0].cast("long"), b[0].cast("long")
        common_length = _longest_common_checkpoint(
            a[2], b[2]
        ) + _longest_common_checkpoint(a[3], b[3])
        max_length = greatest(*sizes)
        return when(a == b, 1.0).otherwise(
            least(common_length, *sizes, max_length - 1) / max_length
        )

    return transform(pair, compute_similarity)[0]


def span_hashes(text: Column | str, spans: Column | str) -> Column:
    """Hash each ``(start, length)`` span in an array, returning null for out-of-bounds spans.

    Equal hashes indicate equal spans, so they can be used as a join key across documents.
    """

    def compute(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        points = code_points(texts)
        row_indices, starts, lengths = _flatten_pairs(span_lists)
        in_bounds = (
            (starts >= 0)
            & (lengths >= 0)
            & (lengths <= points.sizes[row_indices] - starts)
        )
        positions = (points.offsets[row_indices] + starts)[in_bounds]
        hashes = PrefixHashes(points.values).of(positions, lengths[in_bounds])
        return _build_result_lists(hashes, in_bounds, row_indices, len(texts))

    return make_text_udf(compute, "array<long>", _CHUNK_BYTES)(text, spans)


def common_extensions(
    left: Column | str, right: Column | str, positions: Column | str
) -> Column:
    """Return the longest common extension for each ``(left, right)`` position pair in an array.

    The result is null for a pair with an out-of-bounds position.
    """

    def compute(
        lefts: pa.Array, rights: pa.Array, position_lists: pa.Array
    ) -> pa.Array:
        points = code_points(pa.chunked_array([lefts, rights]))
        row_indices, *local_starts = _flatten_pairs(position_lists)
        text_indices = np.stack([row_indices, row_indices + len(lefts)])
        local_starts = np.stack(local_starts)
        max_lengths = (points.sizes[text_indices] - local_starts).min(axis=0)
        in_bounds = (local_starts >= 0).all(axis=0) & (max_lengths >= 0)
        starts = (points.offsets[text_indices] + local_starts)[:, in_bounds]
        lengths = PrefixHashes(points.values).common_extension(
            *starts, max_lengths[in_bounds]
        )
        return _build_result_lists(lengths, in_bounds, row_indices, len(lefts))

    return make_text_udf(compute, "array<long>", _CHUNK_BYTES)(left, right, positions)


def _compute_fingerprints(hashes: PrefixHashes, offsets: np.ndarray) -> list[str]:
    starts, sizes = offsets[:-1], np.diff(offsets)
    checkpoint_counts = np.searchsorted(CHECKPOINT_LENGTHS, sizes, "right")
    row_indices, checkpoint_indices = expand_ranges(
        np.zeros_like(checkpoint_counts), checkpoint_counts
    )
    lengths = CHECKPOINT_LENGTHS[checkpoint_indices]
    prefix_hex, suffix_hex = (
        mix64(hashes.of(positions, lengths)).astype(">u2").tobytes().hex()
        for positions in (starts[row_indices], offsets[1:][row_indices] - lengths)
    )
    hex_ranges = pairwise(
        (sizes_to_offsets(checkpoint_counts) * _CHECKPOINT_DIGITS).tolist()
    )
    return [
        f"{size}:{text_hash:016x}:{prefix_hex[start:end]}:{suffix_hex[start:end]}"
        for size, text_hash, (start, end) in zip(
            sizes, hashes.of(starts, sizes).tolist(), hex_ranges
        )
    ]


def _compare_batch(lefts: pa.Array, rights: pa.Array) -> dict:
    points = code_points(pa.chunked_array([lefts, rights]))
    hashes = PrefixHashes(points.values)
    starts = points.offsets[:-1].reshape(2, -1)
    ends = points.offsets[1:].reshape(2, -1)
    min_lengths = (ends - starts).min(axis=0)
    prefix_lengths = hashes.common_extension(*starts, min_lengths)
    fingerprints = _compute_fingerprints(hashes, points.offsets)
    return {
        "left": fingerprints[: len(lefts)],
        "right": fingerprints[len(lefts) :],
        "common_prefix": prefix_lengths,
        "common_suffix": hashes.common_extension(
            *ends, min_lengths - prefix_lengths, backward=True
        ),
    }


def _longest_common_checkpoint(left: Column, right: Column) -> Column:
    """Binary search for the longest checkpoint length up to which two hash sequences match."""

    def advance(n_matched: Column, step: Column) -> Column:
        n_digits = (n_matched + step) * _CHECKPOINT_DIGITS
        is_match = (octet_length(left) >= n_digits) & right.startswith(
            F.left(left, n_digits)
        )
        return when(is_match, n_matched + step).otherwise(n_matched)

    n_matched = aggregate(lit([64, 32, 16, 8, 4, 2, 1]), lit(0), advance)
    return get(lit(np.append(0, CHECKPOINT_LENGTHS)), n_matched)


def _flatten_pairs(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten lists of integer pairs into row indices and one array per field. Nulls become -1."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    fields = [
        field.cast(pa.int64()).fill_null(-1).to_numpy()
        for field in lists.flatten().flatten()
    ]
    return np.repeat(np.arange(len(lists)), sizes), *fields


def _build_result_lists(
    results: np.ndarray, is_valid: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Build one list per row, with ``results`` where ``is_valid`` is true and null elsewhere."""
    values = np.ma.masked_all(len(is_valid), np.int64)
    values[is_valid] = results
    return RaggedArray(
        values, np.searchsorted(row_indices, np.arange(n_rows + 1))
    ).to_lists()
