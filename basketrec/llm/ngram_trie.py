"""A trie holding one shard of an n-gram model, read zero-copy from a memory-mapped file.

Level ``k`` stores the k-grams, grouped by their first ``k - 1`` words. Its *pointers* hold each
group's start offset, and its *words* hold each last word's id, offset by the previous group's final
value. Both sequences are therefore monotonic and are Elias-Fano encoded. Each n-gram also has one
byte for its smoothed probability and, as a context, one byte for its backoff weight.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs

from basketrec.llm import elias_fano
from basketrec.llm.arrays import run_start_mask
from basketrec.llm.elias_fano import EliasFano

# Codes 1 to 255 represent values from 1 down to 1e-12, most densely near 1. Code 0 means absent.
_DECADES = 12
_QUANTISATION_LEVELS = 10.0 ** (-_DECADES * np.linspace(0, 1, 255) ** 2)
PROBABILITY_CODEBOOK = np.append(0.0, _QUANTISATION_LEVELS)
BACKOFF_CODEBOOK = np.append(1.0, _QUANTISATION_LEVELS)
# Small enough for a lookup's working arrays to fit in the CPU cache.
_LOOKUP_BATCH_SIZE = 1 << 14


def quantise(values: np.ndarray) -> np.ndarray:
    """Quantise each value in [0, 1] to the nearest one-byte code."""
    decades = -np.log10(values.clip(_QUANTISATION_LEVELS[-1], 1))
    return ((1 + np.rint(254 * np.sqrt(decades / _DECADES))) * (values > 0)).astype(
        np.uint8
    )


def argsort_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return the indices that sort the columns of ``ngrams`` lexicographically.

    Sorting integers is much faster than argsort. Starting from the last word, each pass therefore
    packs as many words as fit into a 64-bit sort key, along with the column's current position.
    """
    size = ngrams.shape[1]
    index_bits = max(size - 1, 0).bit_length()
    indices = np.arange(size, dtype=np.uint64)
    order, keys, used_bits = None, indices.copy(), index_bits

    def run_sort_pass() -> np.ndarray:
        keys.sort()
        permutation = (keys & (1 << index_bits) - 1).view(np.int64)
        return permutation if order is None else order.take(permutation)

    for words in ngrams[::-1]:
        word_bits = int(words.max(initial=0)).bit_length()
        if used_bits + word_bits > 64:
            order, keys, used_bits = run_sort_pass(), indices.copy(), index_bits
        keys |= (words if order is None else words.take(order)).astype(
            np.uint64
        ) << used_bits
        used_bits += word_bits
    return run_sort_pass()


def node_starts(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return, for each level, the column indices of ``ngrams`` where a new prefix starts."""
    return [
        np.flatnonzero(level)
        for level in accumulate(map(run_start_mask, ngrams), np.logical_or)
    ]


@dataclass(frozen=True)
class TrieLevel:
    """Arrays for one trie level. The first level has no codes and the last has no backoffs."""

    pointers: np.ndarray
    words: np.ndarray
    probabilities: np.ndarray
    backoffs: np.ndarray


class Trie:
    """Maps n-grams and their prefixes to quantised probability and backoff codes."""

    def __init__(self, levels: Sequence[TrieLevel]) -> None:
        self.levels = levels
        self._readers = [
            (EliasFano(level.pointers), EliasFano(level.words)) for level in levels
        ]

    @classmethod
    def build(
        cls,
        ngrams: np.ndarray,
        probabilities: Sequence[np.ndarray],
        backoffs: Sequence[np.ndarray],
    ) -> Trie:
        """Build a trie from sorted n-grams (one per column) and each level's node values."""
        levels, parents = [], np.zeros(1, np.int64)
        for words, nodes, *values in zip(
            ngrams, node_starts(ngrams), probabilities, backoffs
        ):
            pointers = np.append(np.searchsorted(nodes, parents), len(nodes))
            offset_ids = np.append(0, words[nodes] + 1)
            offset_ids[1:] += np.repeat(
                np.cumsum(offset_ids[pointers[:-1]]), np.diff(pointers)
            )
            sequences = elias_fano.encode(pointers), elias_fano.encode(offset_ids)
            levels.append(TrieLevel(*sequences, *map(quantise, values)))
            parents = nodes
        return cls(levels)

    def lookup(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability and backoff codes for each n-gram's prefixes of 2 or more words.

        The full n-gram has no backoff, so each row has ``2 * order - 3`` codes.
        """
        sort_order = argsort_ngrams(ngrams[:-1])
        codes = np.empty((len(sort_order), 2 * len(ngrams) - 3), np.uint8)
        for start in range(0, len(sort_order), _LOOKUP_BATCH_SIZE):
            columns = sort_order[start : start + _LOOKUP_BATCH_SIZE]
            for code_index, batch_codes in enumerate(
                self._walk(ngrams.take(columns, axis=1))
            ):
                codes[columns, code_index] = batch_codes
        return codes

    def save(self, uri: str) -> None:
        """Write the trie atomically so that task retries are safe."""
        table = pa.table(
            {
                f"{name} {depth}": pa.LargeListArray.from_arrays(
                    [0, len(values)], values
                )
                for depth, level in enumerate(self.levels)
                for name, values in vars(level).items()
            }
        )
        filesystem, path = _resolve_filesystem(uri)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, table.schema
        ) as writer:
            writer.write_table(table)
        filesystem.move(temp_path, path)

    @classmethod
    def open(cls, uri: str) -> Trie:
        """Memory-map a saved trie. Remote files cannot be mapped and are read into memory."""
        filesystem, path = _resolve_filesystem(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            columns = pa.ipc.open_file(source).get_batch(0).columns
        arrays = [column.values.to_numpy() for column in columns]
        return cls(
            [
                TrieLevel(*arrays[start : start + 4])
                for start in range(0, len(arrays), 4)
            ]
        )

    def _walk(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield codes level by level. A prefix shared by adjacent n-grams is looked up once."""
        nodes = np.zeros(ngrams.shape[1], np.int64)
        for depth, (level, starts) in enumerate(zip(self.levels, node_starts(ngrams))):
            children = self._children(depth, nodes[starts], ngrams[depth, starts])
            nodes = np.repeat(children, np.diff(starts, append=len(nodes)))
            code_arrays = [level.probabilities, level.backoffs][
                : len(self.levels) - depth
            ]
            for codes in code_arrays if depth else []:
                yield (
                    codes[nodes] * (nodes >= 0)
                    if len(codes)
                    else np.zeros(len(nodes), np.uint8)
                )

    def _children(
        self, depth: int, parents: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Search each parent's group for the given word and return the child, or -1 if absent."""
        pointers, words = self._readers[depth]
        children = np.full(len(parents), -1)
        active = np.flatnonzero(parents >= 0)
        is_group_start = run_start_mask(parents[active])
        groups = parents[active[is_group_start]]
        group_indices = np.cumsum(is_group_start) - 1
        starts, ends = pointers.with_next(groups)
        positions, is_equal = words.successor(
            words[starts][group_indices] + word_ids[active] + 1
        )
        children[active] = np.where(
            is_equal & (positions <= ends[group_indices]), positions - 1, -1
        )
        return children


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
