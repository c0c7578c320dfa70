"""Tests for the sharded n-gram model on synthetic texts against an in-memory reference model."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from basketrec.llm import queries
from basketrec.llm.frames import read_corpus_table
from basketrec.llm.ngram_model import score_corpus, score_documents, train_ngram_model
from basketrec.llm.ngram_trie import PROBABILITY_CODEBOOK, quantise
from basketrec.llm.tokens import encode_corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS_SCHEMA, table, tokens, words
from tests.support import collect_sorted_rows


class ReferenceNgramModel:
    """In-memory model with the sharded model's smoothing. None is the start and end token."""

    def __init__(
        self, texts: list[str | None], order: int, quantised: bool = True
    ) -> None:
        self.order, self.quantised = order, quantised
        self.counts, self.contexts = Counter(), Counter()
        for text in texts:
            for ngram in self.ngrams(text):
                for start in range(len(ngram)):
                    self.counts[ngram[start:]] += 1
                    self.contexts[ngram[start:-1]] += 1
        self.known = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def ngrams(self, text: str | None) -> list[tuple]:
        padded = (None, *tokens(text), None)
        return [
            padded[max(end - self.order, 0) : end] for end in range(2, len(padded) + 1)
        ]

    def chance(self, ngram: tuple) -> float:
        context_count = self.contexts[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                context_count + 0.5 * (len(self.known) + 1)
            )
        if not context_count:
            return self.chance(ngram[1:])
        exact_probs = np.array([self.counts[ngram], 3 * context_count**0.8]) / (
            context_count + 3 * context_count**0.8
        )
        discounted_prob, backoff = (
            PROBABILITY_CODEBOOK[quantise(exact_probs)]
            if self.quantised
            else exact_probs
        )
        return discounted_prob + (
            exact_probs[1] if len(ngram) == 2 else backoff
        ) * self.chance(ngram[1:])

    def scores(self, text: str | None) -> tuple:
        ngram_counts = Counter(self.ngrams(text))
        return (
            ngram_counts.total(),
            sum(n for ngram, n in ngram_counts.items() if self.counts[ngram[-1:]]),
            sum(
                n * math.log10(self.chance(ngram[-1:]))
                for ngram, n in ngram_counts.items()
            ),
            sum(
                n * math.log10(min(self.chance(ngram), 1))
                for ngram, n in ngram_counts.items()
            ),
        )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    phrases = [[f"Of the {word}", word] for word in words(rng, 40, 25)]
    return [
        " ".join(map(rng.choice, rng.sample(phrases, n % 20))) for n in range(80)
    ] + EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    "order, shard_tokens", [(2, 200), (3, 100), (3, 10**6), (4, 100)]
)
def test_scores_match_reference_model_regardless_of_sharding(
    spark, texts, order, shard_tokens
):
    docs_df = table(spark, enumerate(texts))
    corpus = encode_corpus(
        docs_df, col("doc_id") % 4 != 0, chunk_bytes=40 * shard_tokens
    )
    model = train_ngram_model(corpus, order, shard_tokens=shard_tokens)
    assert bool(len(model.layout.heavy_keys)) == (shard_tokens == 100)
    reference = ReferenceNgramModel(
        [text for n, text in enumerate(texts) if n % 4], order
    )
    actual = collect_sorted_rows(score_corpus(corpus, model))
    assert actual == [
        pytest.approx((n, *reference.scores(text))) for n, text in enumerate(texts)
    ]


def test_smoothed_probabilities_sum_to_one_in_every_context(texts):
    reference = ReferenceNgramModel(texts, 3, quantised=False)
    for context in [
        (None,),
        ("of", "the"),
        ("the", "of"),
        ("new", "of"),
        ("new", "new"),
    ]:
        total = sum(
            reference.chance((*context, word)) for word in [*reference.known, "unknown"]
        )
        assert total == pytest.approx(1)


def test_scores_unseen_documents_including_edge_cases(spark, texts):
    model = train_ngram_model(encode_corpus(table(spark, enumerate(texts))))
    reference = ReferenceNgramModel(texts, 3)
    rows = [
        (1, "of the new", "x"),
        (1, "of the new", "x"),
        (None, "of the w3 " * 100_000, "x"),
    ]
    actual = collect_sorted_rows(
        score_documents(table(spark, rows, f"{TEXTS_SCHEMA}, learn string"), model)
    )
    assert actual == [
        pytest.approx((doc_id, *reference.scores(text))) for doc_id, text, _ in rows
    ]


def test_model_trained_on_empty_corpus_returns_zero_scores(spark):
    corpus = encode_corpus(table(spark, []))
    model = train_ngram_model(corpus)
    assert score_corpus(corpus, model).collect() == []
    scored_df = score_documents(table(spark, [(1, "a b"), (2, None)]), model)
    assert collect_sorted_rows(scored_df) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]


def test_sample_corpus_counts_are_exact_and_scores_beat_unigram_baseline(
    spark, sample_shop
):
    texts = dict(
        collect_sorted_rows(
            read_corpus_table(spark, sample_shop, "documents"), "doc_id", "text"
        )
    )
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    reference = ReferenceNgramModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 1
    )
    rows = queries.ngram_scores(spark, sample_shop).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.contexts[()],
        )
        actual = row.n_tokens, row.n_known, row.base_score
        assert actual == pytest.approx(reference.scores(texts[row.doc_id])[:3])
        assert row.score < 0 and (row.held_out or row.score > row.base_score)
    assert np.median([row.score - row.base_score for row in rows if row.held_out]) > 0
