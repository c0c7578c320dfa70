"""Tests for near-duplicate clustering of synthetic texts against an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from basketrec.llm import near_dedup, queries, queries_sql
from basketrec.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import TEXTS_SCHEMA, table, tokens, words
from tests.support import assert_matches_sql, collect_sorted_rows


def brute_force_clusters(
    texts: list[str], config: SimilarityConfig
) -> list[tuple[int, int]]:
    shingle_size, labels = config.shingle_words, list(range(len(texts)))
    shingles = [
        set(zip(*(doc[offset:] for offset in range(shingle_size))))
        for doc in map(tokens, texts)
    ]
    for i, j in combinations(range(len(texts)), 2):
        if (
            len(shingles[i] & shingles[j]) / len(shingles[i] | shingles[j])
            >= config.threshold
        ):
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return list(enumerate(labels))


def replace_random_words(
    rng: random.Random, doc_words: list[str], n_edits: int
) -> list[str]:
    edit_indices = set(rng.sample(range(len(doc_words)), n_edits))
    return [
        words(rng, 1)[0] if i in edit_indices else word
        for i, word in enumerate(doc_words)
    ]


@pytest.fixture
def seat_counts(monkeypatch):
    """Record the number of cell assignments in each comparison pass."""
    counts, original_connect = [], near_dedup._connect

    def connect_spy(assignments_df, *args):
        counts.append(assignments_df.count())
        return original_connect(assignments_df, *args)

    monkeypatch.setattr(near_dedup, "_connect", connect_spy)
    return counts


def test_sample_corpus_matches_brute_force(spark, larger_shop):
    groups_df = queries.near_copy_groups(spark, larger_shop)
    assert_matches_sql(groups_df, queries_sql.NEAR_COPY_GROUPS, larger_shop)


def test_splitting_oversized_candidate_group_into_cells_preserves_connectivity(
    spark, seat_counts
):
    rng = random.Random(5)
    variants = [words(rng, 150)]
    for _ in range(200):
        parent = rng.choice([variants[0], rng.choice(variants)])
        variants.append(
            replace_random_words(rng, parent, rng.choice([0, 1, 2, 3, 4, 5, 7]))
        )
    rng.shuffle(variants)
    texts = [" ".join(variant) for variant in variants]
    groups_df = find_near_duplicate_groups(table(spark, enumerate(texts)), cell_nodes=8)
    assert collect_sorted_rows(
        groups_df, "doc_id", "component_id"
    ) == brute_force_clusters(texts, SimilarityConfig())
    assert seat_counts[1] > 0


def test_texts_sharing_only_a_passage_are_kept_without_pairwise_comparison(
    spark, seat_counts
):
    rng = random.Random(6)
    passage = words(rng, 80)
    texts = [" ".join(passage + words(rng, 16, 10**9)) for _ in range(600)]
    groups_df = find_near_duplicate_groups(
        table(spark, enumerate(texts)), cell_nodes=32
    )
    assert groups_df.where("kept").count() == len(texts)
    assert seat_counts[1] == 0


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_doc = words(random.Random(7), 150_000)
    rows = [
        *(
            (1, None),
            (2, None),
            (3, " "),
            (3, " "),
            (4, "Just  THIS"),
            (None, "just\nthis"),
        ),
        *((5, "a b c d e f g h i"), (6, "a b c d e f g h"), (7, "c d e f g h i")),
        *(
            (7, "alone"),
            (None, "nameless"),
            (8, " ".join(long_doc)),
            (9, " ".join(long_doc[9:])),
        ),
    ]
    docs_df = table(
        spark,
        [(*row, n) for n, row in enumerate(rows)],
        f"{TEXTS_SCHEMA}, document int",
    )
    assert collect_sorted_rows(find_near_duplicate_groups(docs_df)) == [
        *(
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (3, 0, 3, True),
            (4, 1, 4, True),
        ),
        *((5, 5, 5, True), (6, 4, 5, False), (7, 1, 7, True), (7, 3, 7, True)),
        *((8, 149_996, 8, True), (9, 149_987, 8, False)),
        *((None, 1, 4, False), (None, 1, None, True)),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.document for row in deduplicated_df.collect()) == [
        0,
        1,
        2,
        4,
        6,
        8,
        9,
        10,
        11,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []
