"""Test fingerprints and span comparisons on synthetic texts against plain string operations."""

from __future__ import annotations

import random
from itertools import product
from os.path import commonprefix

from basketrec.llm.fingerprints import (
    common_extensions,
    compare_texts,
    fingerprint,
    fingerprint_similarity,
    span_hashes,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, table, words

LONG_TEXT = " ".join(words(random.Random(0), 200_000))
POSITIONS_TYPE = "array<struct<a: long, b: long>>"


def test_fingerprints_match_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\x00",
        "x\x00",
        LONG_TEXT,
        LONG_TEXT[:700_000] + "!" + LONG_TEXT[700_001:],
    ] * 2
    fingerprints = [
        row[0]
        for row in table(spark, enumerate(texts)).select(fingerprint("text")).collect()
    ]
    for (text_a, fingerprint_a), (text_b, fingerprint_b) in product(
        zip(texts, fingerprints), repeat=2
    ):
        assert (fingerprint_a == fingerprint_b) == ((text_a or "") == (text_b or ""))


def test_similarity_approximates_common_prefix_and_suffix_ratio(spark):
    text = LONG_TEXT[:5000]
    variants = [
        text,
        text[:2500] + LONG_TEXT[-2500:],
        "!" + text,
        text[:900] + "é" + text[901:],
        "aaaa",
    ]
    pairs = list(product([*EDGE_CASE_TEXTS, *variants, "aaaaaa"], repeat=2))
    comparisons = table(spark, pairs, "a string, b string").select(
        compare_texts("a", "b").alias("c")
    )
    rows = comparisons.select(
        "c", fingerprint_similarity("c.left", "c.right")
    ).collect()
    for (a, b), (comparison, similarity) in zip(pairs, rows):
        a, b = a or "", b or ""
        prefix_len = len(commonprefix([a, b]))
        suffix_len = len(commonprefix([a[prefix_len:][::-1], b[prefix_len:][::-1]]))
        assert (comparison.common_prefix, comparison.common_suffix) == (
            prefix_len,
            suffix_len,
        )
        exact_ratio = 1 if a == b else (prefix_len + suffix_len) / max(len(a), len(b))
        assert 0.8 * exact_ratio <= similarity <= exact_ratio and (similarity == 1) == (
            a == b
        )


def test_span_hashes_match_iff_substrings_are_equal(spark):
    spans = [*product(range(-1, 9), repeat=2), (None, 1), None, (1, 2**63 - 1)]
    rows = [("abab😀aba", spans), ("b😀ab", spans), (None, spans), ("a", None)]
    docs = table(spark, rows, f"text string, spans {POSITIONS_TYPE}")
    seen = set()
    for (text, row_spans), [hashes] in zip(
        rows, docs.select(span_hashes("text", "spans")).collect()
    ):
        for span, span_hash in zip(row_spans or [], hashes, strict=True):
            is_valid = (
                span
                and None not in span
                and min(span) >= 0
                and sum(span) <= len(text or "")
            )
            assert (span_hash is not None) == bool(is_valid)
            if is_valid:
                seen.add(((text or "")[span[0] : sum(span)], span_hash))
    assert (
        len(seen)
        == len({span for span, _ in seen})
        == len({span_hash for _, span_hash in seen})
    )


def test_common_extensions_for_all_position_pairs(spark):
    left = "banana bandana"
    right = "ananas é band"
    positions = list(product(range(-1, 16), repeat=2))
    docs = table(
        spark,
        [(left, right, positions)],
        f"a string, b string, places {POSITIONS_TYPE}",
    )
    assert docs.select(common_extensions("a", "b", "places")).first()[0] == [
        (
            len(commonprefix([left[i:], right[j:]]))
            if 0 <= i <= 14 and 0 <= j <= 13
            else None
        )
        for i, j in positions
    ]


def test_empty_input_returns_no_rows(spark):
    assert table(spark, []).withColumn("text", fingerprint("text")).collect() == []
