"""Tests for cross-site line deduplication on synthetic documents and the sample corpus."""

from __future__ import annotations

import pytest

from basketrec.llm import queries, queries_sql
from basketrec.llm.line_dedup import (
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpus import get_physical_plan, table
from tests.support import assert_matches_sql, collect_sorted_rows

DOCS_SCHEMA = "doc_id long, source string, text string"


def test_sample_corpus_matches_brute_force(spark, larger_shop):
    cleaned_df = queries.texts_without_boilerplate(spark, larger_shop)
    assert "Python" not in get_physical_plan(cleaned_df)
    assert_matches_sql(cleaned_df, queries_sql.TEXTS_WITHOUT_BOILERPLATE, larger_shop)


def test_handles_edge_case_rows(spark):
    long_text = "".join(f"menu\nline {n}\n" for n in range(30_000))
    rows = [
        (1, "a", "menu\nfirst\n\nown\nown"),
        (1, "b", " menu\t\r\n\nsecond\nrare"),
        (None, "c", "menu"),
        (None, "c", "menu"),
        (3, None, "rare\nmenu\n"),
        (4, "a", "own\nrare"),
        (5, "d", None),
        (6, "d", ""),
        (7, "d", long_text),
    ]
    docs_df = table(
        spark,
        [(*row, "x", "y") for row in rows],
        f"{DOCS_SCHEMA}, cut string, N_LINES string",
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=3)
    assert cleaned_df.columns == [
        "doc_id",
        "source",
        "text",
        "cut",
        "n_lines",
        "n_removed",
    ]
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "n_lines", "n_removed"
    ) == [
        (1, "\nsecond\nrare", 4, 1),
        (1, "first\n\nown\nown", 5, 1),
        (3, "rare\n", 3, 1),
        (4, "own\nrare", 2, 0),
        (5, None, 0, 0),
        (6, "", 1, 0),
        (7, long_text.replace("menu\n", ""), 60_001, 30_000),
        (None, "", 1, 1),
        (None, "", 1, 1),
    ]


def test_keep_first_retains_duplicate_lines_in_first_document(spark):
    docs_df = table(
        spark, [(n or None, f"site {n}", "one\ntwo") for n in range(4)], DOCS_SCHEMA
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=3, keep_first=True)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (1, "one\ntwo"),
        (2, ""),
        (3, ""),
        (None, ""),
    ]


def test_low_precision_sketches_fall_back_to_exact_counts_near_threshold(spark):
    site_counts = [5, *range(280, 320), 2000]
    rows = [
        (n, f"site {n}", "\n".join(f"on {s}" for s in site_counts if n < s))
        for n in range(2000)
    ]
    boilerplate_df = find_boilerplate_lines(
        extract_line_occurrences(table(spark, rows, DOCS_SCHEMA)), 300, sketch_bits=7
    )
    *exact_counts, (estimate, is_exact) = collect_sorted_rows(
        boilerplate_df, "n_sites", "is_exact"
    )
    assert exact_counts == [(n, True) for n in range(300, 320)]
    assert not is_exact and estimate == pytest.approx(2000, rel=0.3)


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(table(spark, [], DOCS_SCHEMA)).count() == 0
