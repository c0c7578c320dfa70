"""Benchmark decontamination with suffix arrays over the training documents.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per
shard, and binary-searches it for every suffix of every benchmark item. The corpus is never
shuffled. The benchmark is broadcast in blocks of about ``block_bytes``, with one corpus scan each.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
*window* is an n-gram of ``window`` words from an item, or the whole item if it is shorter and
non-empty. Positions and lengths are measured in words, and positions are zero-based.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from basketrec.llm.arrays import run_start_mask, sizes_to_offsets, expand_ranges
from basketrec.llm.frames import store
from basketrec.llm.suffix_array import SuffixArray
from basketrec.llm.texts import (
    LOWER_ALPHANUMERIC_TABLE,
    iter_batch_chunks,
    split_words,
    make_text_udf,
)
from basketrec.operators.groups import top_k_per_group
from basketrec.sources.scratch import IterationState

WINDOW = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

_OVERLAP_SCHEMA = """struct<
    n_words: long, n_hit: long, longest_match: long, longest_start: long,
    hit_spans: array<struct<start: long, end: long>>, item_ids: array<string>
>"""
_MATCHES_SCHEMA = (
    "item_id string, length long, item_start long, doc_id long, doc_start long"
)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with how each ``text`` overlaps the benchmark items ``(item_id, text)``.

    Adds the following columns, replacing any existing columns with the same names:

    - ``n_words`` and ``n_hit``: the total word count and the number covered by matching windows;
    - ``longest_match`` and ``longest_start``: the length and position of the longest exact match
      containing a window, with ties broken by earliest position; 0 and null if there is none;
    - ``hit_spans``: the contiguous ``[start, end)`` spans of matched words;
    - ``item_ids``: the distinct ids of the items with a matching window, as sorted strings.

    Null text is treated as empty in both tables. Items with a null id still match but are omitted
    from ``item_ids``. Duplicate documents are preserved, duplicate items count once, and an empty
    benchmark produces no matches.
    """
    overlap_df = _with_overlap(docs, benchmark, window, block_bytes)
    row = col("row")
    for name in overlap_df.schema["overlap"].dataType.names:
        row = row.withField(name, col("overlap")[name])
    return overlap_df.select(row.alias("row")).select("row.*")


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_overlaps` finds no match."""
    overlap_df = _with_overlap(docs, benchmark, window, block_bytes)
    return overlap_df.where("overlap.n_hit = 0").select("row.*")


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Locate each item's longest exact match in the corpus, with no minimum length.

    The output columns are ``(item_id, length, item_start, doc_id, doc_start)``. Ties on length are
    broken by ascending ``item_start``, ``doc_id`` (nulls last) and ``doc_start``. Items that share
    no words with the corpus are omitted.
    """
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    sort_order = [desc("length"), "item_start", asc_nulls_last("doc_id"), "doc_start"]

    def select_best_matches(matches_df: DataFrame) -> DataFrame:
        return top_k_per_group(matches_df, ["item_id"], sort_order, 1).drop("rank")

    match_dfs = []
    for block in _blocks(benchmark, block_bytes):
        match_dfs.append(
            store(
                select_best_matches(
                    texts_df.mapInArrow(
                        partial(_find_item_matches, block), _MATCHES_SCHEMA
                    )
                )
            )
        )
        block.unpersist()
    return select_best_matches(reduce(DataFrame.unionByName, match_dfs))


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Deduplicate the items and broadcast them one block at a time, yielding at least one block."""
    items_df = store(benchmark.select(col("item_id").cast("string"), "text").distinct())
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    n_blocks = math.ceil(
        (items_df.agg(F.sum(item_bytes)).first()[0] or 1) / block_bytes
    )
    for block_id in range(n_blocks):
        in_block = pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        yield benchmark.sparkSession.sparkContext.broadcast(
            items_df.where(in_block).toArrow()
        )


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its ``overlap`` merged across all blocks."""
    if window < 1:
        raise ValueError("window must be at least 1")
    overlap_df = docs.select(
        struct("*").alias("row"), lit(None).cast(_OVERLAP_SCHEMA).alias("overlap")
    )
    state, previous_block = IterationState(), None
    for block in _blocks(benchmark, block_bytes):
        if previous_block is not None:
            overlap_df = store(overlap_df, state.advance)
            previous_block.unpersist()
        overlap_udf = make_text_udf(
            partial(_compute_document_overlaps, block, window),
            _OVERLAP_SCHEMA,
            SHARD_BYTES,
        )
        block_overlap = explode(
            array(overlap_udf("row.text", "overlap.hit_spans"))
        ).alias("found")
        merged = _merge_overlaps(col("overlap"), col("found")).alias("overlap")
        overlap_df = overlap_df.select("row", "overlap", block_overlap).select(
            "row", merged
        )
        previous_block = block
    return overlap_df


def _merge_overlaps(earlier: Column, current: Column) -> Column:
    """Merge the ``earlier`` item ids and longest match into the current block's overlap.

    The spans in ``current`` already include those from earlier blocks.
    """

    def sort_key(overlap: Column) -> Column:
        return array(-overlap["longest_match"], overlap["longest_start"])

    longest = when(
        earlier.isNotNull() & (sort_key(earlier) < sort_key(current)), earlier
    ).otherwise(current)
    item_ids = array_union(current["item_ids"], coalesce(earlier, current)["item_ids"])
    return (
        current.withField("item_ids", sort_array(array_compact(item_ids)))
        .withField("longest_match", longest["longest_match"])
        .withField("longest_start", longest["longest_start"])
    )


class _Shard:
    """A suffix array over a document shard, with search results for every item suffix in a block.

    Document words are concatenated, followed by item words, with a unique sentinel after each
    text. Query suffix ``k`` starts at ``starts[k]``, belongs to item ``items[k]`` and has
    ``lengths[k]`` words. Its insertion point in the suffix array is ``ranks[k]``, and its longest
    match is ``matched[k]`` words long.
    """

    def __init__(self, texts: pa.Array, block: pa.Table) -> None:
        all_texts = pa.chunked_array([texts, *block["text"].cast(texts.type).chunks])
        words = split_words(all_texts, LOWER_ALPHANUMERIC_TABLE)
        encoded = pc.dictionary_encode(words.strings())
        sentinels = len(encoded.dictionary) + np.arange(len(all_texts))
        symbols = np.insert(encoded.indices.to_numpy(), words.offsets[1:], sentinels)
        word_counts = np.diff(words.offsets)
        offsets = sizes_to_offsets(word_counts + 1)
        self.n_docs = len(texts)
        self.doc_starts, self.item_starts = (
            offsets[: self.n_docs + 1],
            offsets[self.n_docs : -1],
        )
        self.doc_sizes, self.item_sizes = (
            word_counts[: self.n_docs],
            word_counts[self.n_docs :],
        )
        self.index = SuffixArray(symbols, self.doc_starts[-1])

        self.items, self.starts = expand_ranges(self.item_starts, self.item_sizes)
        self.lengths = (self.item_starts + self.item_sizes)[self.items] - self.starts
        self.ranks = self.index.search(self.starts, self.lengths)
        left_lcp = self.index.shared_with(self.ranks - 1, self.starts, self.lengths)
        right_lcp = self.index.shared_with(self.ranks, self.starts, self.lengths)
        self.matched = np.maximum(left_lcp, right_lcp)
        self._in_order = np.lexsort((right_lcp - left_lcp, self.ranks))

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each position."""
        return np.searchsorted(self.doc_starts, positions, "right") - 1

    def occurrences(self, suffixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the half-open rank range matching each query suffix's first ``lengths`` words."""
        starts = self.starts[suffixes]
        return np.stack(
            [
                self.index.search(starts, lengths, upper_bound)
                for upper_bound in (False, True)
            ]
        )

    def longest_at(self, ranks: np.ndarray) -> np.ndarray:
        """Return the longest match length for the document suffix at each rank.

        The longest match is always with one of the two adjacent query suffixes in sort order.
        """
        next_indices = np.searchsorted(self.ranks[self._in_order], ranks, "right")
        neighbors = (
            self._in_order.take(idx, mode="clip")
            for idx in (next_indices - 1, next_indices)
        )
        return np.maximum(
            *(
                self.index.shared_with(ranks, self.starts[k], self.lengths[k])
                for k in neighbors
            )
        )


def _compute_document_overlaps(
    block: Broadcast, window: int, texts: pa.Array, earlier: pa.Array
) -> dict:
    shard = _Shard(texts, block.value)
    query_widths = np.minimum(shard.item_sizes, window)[shard.items]
    hit_suffixes = np.flatnonzero(shard.matched >= query_widths)
    # Identical windows share a rank range, so deduplicate across items to scan each range once.
    rank_ranges = np.vstack(
        [
            shard.occurrences(hit_suffixes, query_widths[hit_suffixes]),
            query_widths[hit_suffixes],
        ]
    )
    (lower, upper, hit_widths), item_windows = np.unique(
        rank_ranges, axis=1, return_inverse=True
    )
    doc_windows, ranks = expand_ranges(lower, upper - lower)
    positions = shard.index.order[ranks]
    hit_widths = hit_widths[doc_windows]
    docs = shard.document_at(positions)

    lengths = shard.longest_at(ranks)
    lengths = np.where(lengths >= window, lengths, hit_widths)
    sort_order = np.lexsort((positions, -lengths, docs))
    best_hits = sort_order[run_start_mask(docs[sort_order])]
    longest_match, longest_start = np.zeros((2, shard.n_docs), np.int64)
    longest_match[docs[best_hits]], longest_start[docs[best_hits]] = (
        lengths[best_hits],
        positions[best_hits],
    )

    matched_docs, matched_items = _find_doc_item_pairs(
        doc_windows, docs, item_windows, shard.items[hit_suffixes]
    )
    item_ids = block.value["item_id"].combine_chunks().take(matched_items)
    return {
        "n_words": shard.doc_sizes,
        "longest_match": longest_match,
        "longest_start": pa.array(
            longest_start - shard.doc_starts[:-1], mask=longest_match == 0
        ),
        "item_ids": _group_by_document(matched_docs, item_ids, shard.n_docs),
        **_merge_hit_spans(shard, positions, positions + hit_widths, earlier),
    }


def _find_doc_item_pairs(
    doc_windows: np.ndarray,
    docs: np.ndarray,
    item_windows: np.ndarray,
    items: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``(doc, item)`` pairs that share a window, sorted by document."""
    doc_windows, docs = np.unique(np.stack([doc_windows, docs]), axis=1)
    item_windows, items = np.unique(np.stack([item_windows, items]), axis=1)
    lower, upper = (
        np.searchsorted(item_windows, doc_windows, side) for side in ("left", "right")
    )
    doc_rows, item_rows = expand_ranges(lower, upper - lower)
    packed_pairs = np.unique(docs[doc_rows] << 32 | items[item_rows])
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _merge_hit_spans(
    shard: _Shard, starts: np.ndarray, ends: np.ndarray, earlier: pa.Array
) -> dict:
    """Merge the given spans with the ``earlier`` ones and return ``n_hit`` and ``hit_spans``."""
    doc_offsets = np.repeat(
        shard.doc_starts[:-1], pc.list_value_length(earlier).fill_null(0).to_numpy()
    )
    earlier_starts, earlier_ends = (
        field.to_numpy() + doc_offsets for field in earlier.flatten().flatten()
    )
    starts = np.sort(np.append(starts, earlier_starts))
    ends = np.sort(np.append(ends, earlier_ends))
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    docs = shard.document_at(starts)
    doc_offsets = shard.doc_starts[docs]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return {
        "n_hit": np.bincount(docs, ends - starts, shard.n_docs).astype(np.int64),
        "hit_spans": _group_by_document(docs, spans, shard.n_docs),
    }


def _group_by_document(docs: np.ndarray, values: pa.Array, n_docs: int) -> pa.Array:
    offsets = np.searchsorted(docs, np.arange(n_docs + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _find_item_matches(
    block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each item's longest match in each shard."""
    for chunk in iter_batch_chunks(batches, SHARD_BYTES):
        chunk = chunk.sort_by("doc_id")
        shard = _Shard(chunk["text"], block.value)
        sort_order = np.lexsort((-shard.matched, shard.items))
        best_suffixes = sort_order[
            run_start_mask(shard.items[sort_order]) & (shard.matched[sort_order] > 0)
        ]
        rank_ranges = shard.occurrences(best_suffixes, shard.matched[best_suffixes]).T
        positions = np.array(
            [shard.index.order[lower:upper].min() for lower, upper in rank_ranges],
            np.int64,
        )
        items = shard.items[best_suffixes]
        docs = shard.document_at(positions)
        yield pa.record_batch(
            {
                "item_id": block.value["item_id"].combine_chunks().take(items),
                "length": shard.matched[best_suffixes],
                "item_start": shard.starts[best_suffixes] - shard.item_starts[items],
                "doc_id": chunk["doc_id"].take(docs),
                "doc_start": positions - shard.doc_starts[docs],
            }
        )
