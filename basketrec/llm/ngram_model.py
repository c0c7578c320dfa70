"""Train and score a corpus-wide n-gram language model sharded into Elias-Fano tries.

The model is unpruned and interpolates every order down to unigrams::

    P(w | h) = (c(h w) + r(h) * P(w | h without its first word)) / (c(h) + r(h))

This is Witten-Bell smoothing, except that ``r(h)``, the number of distinct words following a
context, is estimated with Heaps' law instead of counted. Smoothing then needs only the context's
count, so n-grams can be sharded by their leading bigram and very frequent bigrams can be salted
across several shards. Scores do not depend on the sharding.

Tries are stored as files in the shared folder and are never broadcast. During scoring, each chunk
of documents sends its distinct n-grams to their shards and receives a few bytes per n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketrec.llm import varints
from basketrec.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    expand_ranges,
)
from basketrec.llm.frames import store
from basketrec.llm.ngram_trie import (
    BACKOFF_CODEBOOK,
    PROBABILITY_CODEBOOK,
    Trie,
    node_starts,
    argsort_ngrams,
)
from basketrec.llm.texts import iter_batch_chunks
from basketrec.llm.tokens import (
    EOS_ID,
    Chunk,
    Corpus,
    Unigrams,
    Vocabulary,
    encode_corpus,
)
from basketrec.sources.files import get_qualified_uri
from basketrec.sources.scratch import create_temporary_folder

SHARD_TOKENS = 1_000_000
_REQUEST_BYTES = 1 << 20
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: a context with count ``c`` has ``r(h) = strength * c ** growth``."""

    strength: float = 3.0
    growth: float = 0.8

    def backoff(self, counts: np.ndarray) -> np.ndarray:
        """Return the backoff weight for each context count."""
        return 1 / (1 + counts ** (1 - self.growth) / self.strength)


@dataclass(frozen=True)
class ModelLayout:
    """Sharding and smoothing metadata needed by each task.

    A *heavy* bigram is the prefix of more than ``piece_tokens`` training n-grams, so there are at
    most a few per shard. Both of its word ids are below ``n_frequent``. ``heavy_keys`` is sorted.
    """

    folder: str
    order: int
    n_shards: int
    piece_tokens: int
    n_frequent: int
    heavy_keys: np.ndarray
    heavy_counts: np.ndarray
    unigrams: Unigrams
    smoothing: Smoothing

    def file(self, shard: int) -> str:
        """Return the URI of a shard's trie file."""
        return f"{self.folder}/shard-{shard}.arrow"

    def heavy(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the columns that start with a heavy bigram, and its counts."""
        columns = np.flatnonzero(
            (ngrams[0] < self.n_frequent) & (ngrams[1] < self.n_frequent)
        )
        keys = ngrams[0, columns] * self.n_frequent + ngrams[1, columns]
        positions = np.searchsorted(self.heavy_keys, keys)
        is_heavy = np.append(self.heavy_keys, -1)[positions] == keys
        return columns[is_heavy], self.heavy_counts[positions[is_heavy]]

    def shard(self, ngrams: np.ndarray) -> np.ndarray:
        """Hash each n-gram's leading bigram to a shard, salting heavy ones by the third word."""
        keys = (
            ngrams[0].astype(np.uint64) * GOLDEN_GAMMA + ngrams[1].astype(np.uint64)
        ) * GOLDEN_GAMMA
        columns, counts = self.heavy(ngrams)
        if len(columns):
            keys[columns] += (ngrams[2, columns] % self.pieces(counts)).astype(
                np.uint64
            )
        return (mix64(keys) % self.n_shards).astype(np.min_scalar_type(self.n_shards))

    def pieces(self, counts: np.ndarray) -> np.ndarray:
        """Return the number of salt buckets for heavy bigrams with the given counts."""
        return counts // self.piece_tokens + 1


@dataclass(frozen=True)
class NgramModel:
    """A trained model. Its tables and files have the same lifetime as other materialized tables."""

    vocabulary: Vocabulary
    layout: ModelLayout


def train_ngram_model(
    corpus: Corpus,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    shard_tokens: int = SHARD_TOKENS,
) -> NgramModel:
    """Count n-grams in the texts marked for training and build one trie per ``shard_tokens``.

    Duplicate rows are each counted. If no text is marked, the model is empty and assigns every
    token probability 1. The shared folder must be accessible to Arrow on the executors.
    """
    if not (
        order >= 2
        and shard_tokens >= 4
        and smoothing.strength > 0
        and smoothing.growth < 1
    ):
        raise ValueError(
            "need order >= 2, shard_tokens >= 4, strength > 0 and growth < 1"
        )
    spark = corpus.chunks.sparkSession
    unigrams = corpus.vocabulary.unigrams
    piece_tokens = shard_tokens // 4
    frequent_id_bounds = unigrams.first_ids[1:][unigrams.counts[:-1] > piece_tokens]
    n_frequent = int(frequent_id_bounds.max(initial=0)) if order > 2 else 0
    layout = ModelLayout(
        get_qualified_uri(spark, create_temporary_folder(spark).path),
        order,
        math.ceil(max(unigrams.total, 1) / shard_tokens),
        piece_tokens,
        n_frequent,
        *_find_heavy_bigrams(corpus, n_frequent, piece_tokens),
        unigrams,
        smoothing,
    )

    def write_shard(blocks: pa.Table) -> pa.Table:
        _build_trie(layout, blocks).save(layout.file(blocks["shard"][0].as_py()))
        return blocks.select(["shard"])[:1]

    schema = _block_schema(order + 1)
    ngram_counts = corpus.chunks.mapInArrow(partial(_count_ngrams, layout), schema)
    placeholders = spark.range(0, 1, 1, 1).mapInArrow(
        partial(_placeholder_ngrams, layout), schema
    )
    store(
        ngram_counts.unionByName(placeholders)
        .groupBy("shard")
        .applyInArrow(write_shard, "shard long")
    )
    return NgramModel(corpus.vocabulary, layout)


def score_corpus(corpus: Corpus, model: NgramModel, n_passes: int = 2) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for each row of an encoded corpus.

    ``score`` is the log10 probability of the text including its EOS token, and ``base_score`` is
    the same under the unigram model. A null or empty text consists of just the EOS token. Rows with
    null or duplicate ids are preserved, and an empty corpus returns an empty DataFrame.

    Chunks are scored in ``n_passes`` passes, so only one pass's requests are on disk at a time.
    """
    if corpus.vocabulary is not model.vocabulary:
        raise ValueError("the corpus must be encoded with the model's vocabulary")
    layout = model.layout

    def score_chunk(chunk_row: pa.Table, responses: pa.Table) -> pa.Table:
        codes = RaggedArray.from_binary(responses.sort_by("shard")["codes"]).values
        return _interpolate_scores(layout, Chunk(chunk_row.to_batches()[0]), codes)

    def run_pass(pass_index: int) -> DataFrame:
        chunks = corpus.chunks.where(col("chunk") % n_passes == pass_index)
        # Any task can open any trie, so Spark can split a skewed shard's requests across tasks.
        responses = (
            chunks.mapInArrow(
                partial(_request_ngrams, layout), _block_schema(layout.order)
            )
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                partial(_lookup_ngram_codes, layout),
                "shard long, chunk long, codes binary",
            )
        )
        by_chunk = chunks.groupBy("chunk").cogroup(responses.groupBy("chunk"))
        return store(by_chunk.applyInArrow(score_chunk, _SCORES_SCHEMA))

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Encode ``docs`` and run :func:`score_corpus`. Only ``doc_id`` and ``text`` are used."""
    return score_corpus(encode_corpus(docs, vocabulary=model.vocabulary), model)


def _find_heavy_bigrams(
    corpus: Corpus, n_frequent: int, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and counts of frequent-word bigrams whose count exceeds ``threshold``."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in Chunk.each(batches):
            bigrams = chunk.windows(2, marked_only=True)
            first, second = chunk.ids[
                bigrams[:, (chunk.ids < n_frequent)[bigrams].all(axis=0)]
            ]
            keys, counts = np.unique(first * n_frequent + second, return_counts=True)
            yield pa.record_batch({"key": keys, "n": counts})

    if not n_frequent:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    by_key = corpus.chunks.mapInArrow(count_bigrams, "key long, n long").groupBy("key")
    heavy = (
        by_key.agg(F.sum("n").alias("n"))
        .where(col("n") > threshold)
        .toArrow()
        .sort_by("key")
    )
    return heavy["key"].to_numpy(), heavy["n"].to_numpy()


class _ShardedNgrams:
    """A chunk's distinct n-grams, sorted by shard."""

    def __init__(
        self, layout: ModelLayout, chunk: Chunk, marked_only: bool = False
    ) -> None:
        windows = chunk.windows(layout.order, marked_only)
        self._sorted = argsort_ngrams(windows)
        windows = windows.take(self._sorted, axis=1)
        self._is_new = np.any([run_start_mask(slots) for slots in windows], axis=0)
        self._ngrams = chunk.ids.take(windows.compress(self._is_new, axis=1))
        shards = layout.shard(self._ngrams)
        self._by_shard = np.argsort(shards, kind="stable")
        self.shards = shards.take(self._by_shard)

    def ngrams(self) -> np.ndarray:
        return self._ngrams.take(self._by_shard, axis=1)

    def counts(self) -> np.ndarray:
        return np.diff(np.flatnonzero(self._is_new), append=len(self._sorted)).take(
            self._by_shard
        )

    def to_windows(self, values: np.ndarray) -> np.ndarray:
        """Expand one row of values per distinct n-gram to one row per original window."""
        positions = np.empty_like(self._by_shard)
        rows = np.empty_like(self._sorted)
        positions[self._by_shard] = np.arange(len(positions))
        rows[self._sorted] = positions[np.cumsum(self._is_new) - 1]
        return values.take(rows, axis=0)


def _block_schema(n_fields: int) -> str:
    return "shard long, chunk long, " + ", ".join(
        f"field{n} binary" for n in range(n_fields)
    )


def _blocks(
    chunk: int, shards: np.ndarray, fields: Iterable[np.ndarray]
) -> pa.RecordBatch:
    """Build one block per run of equal shard ids, packing fields separately to compress better."""
    offsets = np.append(np.flatnonzero(run_start_mask(shards)), len(shards))
    shard_ids = shards[offsets[:-1]].astype(np.int64)
    packed = {
        f"field{n}": varints.pack(RaggedArray(field, offsets))
        for n, field in enumerate(fields)
    }
    return pa.record_batch(
        {"shard": shard_ids, "chunk": np.full_like(shard_ids, chunk), **packed}
    )


def _count_ngrams(
    layout: ModelLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in Chunk.each(batches):
        sharded = _ShardedNgrams(layout, chunk, marked_only=True)
        yield _blocks(chunk.key, sharded.shards, [*sharded.ngrams(), sharded.counts()])


def _placeholder_ngrams(
    layout: ModelLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield zero-count n-grams so each shard has a trie and each heavy-bigram bucket has a node."""
    for _ in batches:
        counts = layout.heavy_counts
        bigram_indices, salts = expand_ranges(
            np.zeros_like(counts), layout.pieces(counts)
        )
        fields = np.zeros((layout.order + 1, len(bigram_indices)), np.int64)
        fields[:3] = (
            *divmod(layout.heavy_keys[bigram_indices], max(layout.n_frequent, 1)),
            salts,
        )
        yield _blocks(-1, layout.shard(fields), fields)
        shards = np.arange(layout.n_shards)
        yield _blocks(-1, shards, [np.zeros_like(shards)] * len(fields))


def _build_trie(layout: ModelLayout, blocks: pa.Table) -> Trie:
    fields = np.stack([varints.unpack(field).values for field in blocks.columns[2:]])
    fields = fields.take(argsort_ngrams(fields[:-1]), axis=1)
    ngrams = fields[:-1]
    nodes = node_starts(fields[:-1])
    cumulative_counts = sizes_to_offsets(fields[-1])
    counts = [
        np.diff(cumulative_counts[starts], append=cumulative_counts[-1])
        for starts in nodes
    ]
    # Use global counts for unigrams and heavy bigrams, which also prefix n-grams in other shards.
    counts[0] = layout.unigrams.count(ngrams[0, nodes[0]])
    columns, global_counts = layout.heavy(ngrams[:2, nodes[1]])
    counts[1][columns] = global_counts

    empty = np.zeros(0)
    backoffs = [layout.smoothing.backoff(level) for level in counts[:-1]]
    probabilities = [empty]
    for depth, backoff in enumerate(backoffs):
        child_starts = nodes[depth + 1]
        n_children = np.diff(
            np.searchsorted(child_starts, nodes[depth]), append=len(child_starts)
        )
        mass_per_count = (1 - backoff) / np.maximum(counts[depth], 1)
        probabilities.append(counts[depth + 1] * np.repeat(mass_per_count, n_children))
    return Trie.build(ngrams, probabilities, [empty, *backoffs[1:], empty])


def _request_ngrams(
    layout: ModelLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in Chunk.each(batches):
        sharded = _ShardedNgrams(layout, chunk)
        yield _blocks(chunk.key, sharded.shards, sharded.ngrams())


def _lookup_ngram_codes(
    layout: ModelLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each block's n-grams with their trie codes. Expects blocks sorted by shard."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(shards)), len(shards)]
        ):
            trie = Trie.open(layout.file(shards[start]))
            for blocks in iter_batch_chunks(
                [batch[start:end]], _REQUEST_BYTES, "field0"
            ):
                request_fields = [varints.unpack(field) for field in blocks.columns[2:]]
                codes = trie.lookup(
                    np.stack([words.values for words in request_fields])
                )
                responses = RaggedArray(
                    codes.reshape(-1), request_fields[0].offsets * codes.shape[1]
                )
                yield blocks.select(["shard", "chunk"]).append_column(
                    "codes", responses.to_binary()
                )


def _interpolate_scores(
    layout: ModelLayout, chunk: Chunk, flat_codes: np.ndarray
) -> pa.Table:
    """Score each text. A token's higher-order contexts are prefixes of the preceding windows."""
    codes = (
        _ShardedNgrams(layout, chunk)
        .to_windows(flat_codes.reshape(-1, 2 * layout.order - 3))
        .T
    )
    counts = layout.unigrams.count(chunk.ids)
    prev_tokens = chunk.slots[:-1]
    tokens = chunk.slots[1:]
    unigram_probs = layout.unigrams.probability(counts)[tokens]
    probs = (
        PROBABILITY_CODEBOOK[codes[0]]
        + layout.smoothing.backoff(counts)[prev_tokens] * unigram_probs
    )
    has_context = np.ones(len(tokens), bool)
    for lag in range(1, layout.order - 1):
        has_context &= np.roll(prev_tokens, lag - 1) != EOS_ID
        backoff_codes, prob_codes = (
            np.roll(codes[2 * lag - 1 : 2 * lag + 1], lag, axis=1) * has_context
        )
        probs = (
            PROBABILITY_CODEBOOK[prob_codes] + BACKOFF_CODEBOOK[backoff_codes] * probs
        )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return RaggedArray(values, sizes_to_offsets(chunk.sizes)).reduce()

    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "n_tokens": chunk.sizes,
            "n_known": sum_per_text((counts > 0)[tokens]),
            "base_score": sum_per_text(np.log10(unigram_probs)),
            "score": sum_per_text(np.log10(probs.clip(max=1))),
        }
    )
