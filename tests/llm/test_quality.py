"""Tests for the weakly supervised quality model. Manual labels are used only for evaluation."""

from __future__ import annotations

import numpy as np
import pytest

from basketrec.llm.frames import read_corpus_table
from basketrec.llm.quality import (
    estimate_accuracies,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS_SCHEMA, table
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def trained(spark, larger_shop):
    docs_df, labels_df = (
        read_corpus_table(spark, larger_shop, name) for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df.join(labels_df, "doc_id", "left_anti"), max_examples=500
    )
    return model, docs_df.join(labels_df, "doc_id")


def test_estimates_accuracies_from_votes_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.3])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    is_correct, has_vote = rng.random((2, 50_000, 5)) < [
        [accuracies],
        [np.full(5, 0.6)],
    ]
    votes = np.where(is_correct, true_labels, -true_labels) * has_vote
    estimates = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimates == pytest.approx(accuracies, abs=0.02)


def test_predictions_match_labels_on_held_out_documents(trained):
    model, labelled_df = trained
    mean_scores = dict(
        score_quality(labelled_df, model)
        .groupBy("quality")
        .agg({"score": "avg"})
        .collect()
    )
    predictions = collect_sorted_rows(
        score_quality(labelled_df, model), "quality", "keep"
    )
    assert mean_scores[0] < 0.2 and mean_scores[1] > 0.9
    assert np.mean([keep for quality, keep in predictions if quality]) > 0.99
    assert np.mean([keep for quality, keep in predictions if not quality]) < 0.1


def test_handles_edge_case_rows(spark, trained):
    texts = [*EDGE_CASE_TEXTS, "BUY!! " * 100_000, "BUY!! " * 100_000]
    schema = f"{TEXTS_SCHEMA}, score string, plain int"
    docs_df = table(spark, [(None, text, "x", 1) for text in texts], schema)
    scored_df = score_quality(docs_df, trained[0])
    assert scored_df.columns == [
        "doc_id",
        "text",
        "score",
        "plain",
        "votes",
        "weak_label",
        "keep",
    ]
    rows = scored_df.collect()
    assert [(row.score, row.weak_label, row.keep) for row in rows[:3]] == [
        (0, 0.5, False)
    ] * 3
    assert all(0 <= row.score <= 1 and row.plain == 1 for row in rows)
    assert rows[-1] == rows[-2] and not rows[-1].keep


@pytest.mark.parametrize(
    "texts", [[], [None, ""], ["One line of prose is all there is."] * 2]
)
def test_trains_on_empty_or_minimal_input(spark, texts):
    docs_df = table(spark, enumerate(texts))
    keep_flags = [
        row.keep
        for row in score_quality(docs_df, train_quality_model(docs_df)).collect()
    ]
    assert keep_flags == [bool(text) for text in texts]
