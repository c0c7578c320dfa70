"""Tests for language identification: held-out accuracy, a naive Bayes reference and edge cases."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest

from basketrec.llm import queries
from basketrec.llm.frames import read_corpus_table
from basketrec.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import collect_sorted_rows

DOCS_SCHEMA = "lang string, text string"
LABELLED_DOCS = [
    ("xx", "Abba, abé"),
    ("xx", "baba"),
    ("yy", "cab Écc"),
    ("zz", None),
    (None, "ddd"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(table(spark, LABELLED_DOCS, DOCS_SCHEMA), max_order=2)


def test_predicts_language_of_held_out_documents(spark, larger_shop):
    true_labels = dict(
        collect_sorted_rows(
            read_corpus_table(spark, larger_shop, "documents"), "doc_id", "lang"
        )
    )
    rows = queries.predicted_languages(spark, larger_shop).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_score_matches_naive_bayes_posterior(spark, model):
    def extract_ngrams(text: str) -> list[str]:
        padded = "".join(c.lower() if c.isalpha() else " " for c in f" {text} ")
        bigrams = [padded[i : i + 2] for i in range(len(padded) - 1)]
        return [
            ngram
            for bigram in bigrams
            if bigram != "  "
            for ngram in (bigram, bigram[1])
        ]

    counts = Counter(extract_ngrams("Abba, abé") + extract_ngrams("baba")), Counter(
        extract_ngrams("cab Écc")
    )
    unseen_prob = 0.1 / (counts[0].total() + 0.1 * 2**16)

    def likelihood(lang_counts: Counter, ngram: str) -> float:
        is_seen = ngram in counts[0] + counts[1]
        return (
            (lang_counts[ngram] + 0.1) / (lang_counts.total() + 0.1 * 2**16)
            if is_seen
            else unseen_prob
        )

    query_ngrams = extract_ngrams("CAB 7 q")
    priors = (2 / 3, 1 / 3)
    joint_probs = [
        p * math.prod(likelihood(lang_counts, ngram) for ngram in query_ngrams)
        for p, lang_counts in zip(priors, counts)
    ]
    joint_probs.append(0.01 / 2 ** (16 * len(query_ngrams)))
    row = identify_languages(
        table(spark, [("xx", "CAB 7 q")], DOCS_SCHEMA), model
    ).first()
    assert (row.lang_pred, row.score) == (
        "yy",
        pytest.approx(joint_probs[1] / sum(joint_probs)),
    )


def test_handles_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "cab " * 1000 + "baba " * 200_000, "cc", "cc"]
    schema = f"{DOCS_SCHEMA}, Score string, `a.b` int"
    docs_df = table(spark, [(None, text, "x", 1) for text in texts], schema)
    predictions_df = identify_languages(docs_df, model)
    assert model.languages == ("xx", "yy")
    assert predictions_df.columns == ["lang", "text", "a.b", "lang_pred", "score"]
    rows = predictions_df.collect()
    assert [n for n, row in enumerate(rows) if row[-2:] == ("und", 0)] == [0, 1, 2, 6]
    assert [row.lang_pred for row in rows[-3:]] == ["xx", "yy", "yy"]
    assert (
        filter_by_language(docs_df, model, 0.9999, ["yy"]).collect()
        == [("yy", "cc", "x", 1)] * 2
    )


def test_filters_out_text_in_unknown_languages(spark, larger_shop):
    docs_df = read_corpus_table(spark, larger_shop, "documents").select("lang", "text")
    unknown_lang_df = table(
        spark,
        [("en", "это выдуманный текст"), ("en", "xkqz vvjw qqpx zzkj")],
        DOCS_SCHEMA,
    )
    model = train_language_model(docs_df)
    assert filter_by_language(unknown_lang_df, model).collect() == []
    assert filter_by_language(docs_df, model).count() >= 0.997 * docs_df.count()


def test_ties_resolve_to_first_language_in_sort_order(spark):
    docs_df = table(spark, [("b", "same"), ("a", "same")], DOCS_SCHEMA)
    predictions_df = identify_languages(docs_df, train_language_model(docs_df))
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "score")
        == [("a", pytest.approx(0.5))] * 2
    )


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_df = table(spark, [], DOCS_SCHEMA)
    docs_df = table(spark, [("xx", "abc"), ("xx", "123")], DOCS_SCHEMA)
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).collect() == []
    assert (
        collect_sorted_rows(
            identify_languages(docs_df, empty_model), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
    assert collect_sorted_rows(filter_by_language(docs_df, empty_model)) == [
        ("xx", "abc")
    ]


def test_raises_when_matrix_is_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        train_language_model(table(spark, LABELLED_DOCS, DOCS_SCHEMA), bucket_bits=24)
