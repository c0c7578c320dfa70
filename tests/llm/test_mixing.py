"""Tests for temperature-based mixing of synthetic sources."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from basketrec.llm.mixing import SourceSizes, mix_sources
from tests.llm.corpus import get_physical_plan, table
from tests.support import collect_sorted_rows

DOCS_SCHEMA = "doc_id long, source string, text string"
MAX_DOC_LENGTH = 30


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    sources = ["large"] * 2400 + ["middle"] * 500 + [None] * 150
    return [
        (n, source, "la " * rng.randint(1, MAX_DOC_LENGTH))
        for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def stream(spark, rows):
    mixed_df = mix_sources(
        table(spark, rows, DOCS_SCHEMA), target_entropy=0.9, block_tokens=200
    )
    assert "Python" not in get_physical_plan(mixed_df)
    return mixed_df.orderBy("block_position", "place").collect()


def test_exponent_meets_target_entropy_unless_capped_by_epoch_limit():
    sizes = SourceSizes({1000: 1, 10: 3})
    assert sizes.entropy(sizes.choose_exponent(1030, 0.8, 100)) == pytest.approx(0.8)
    constrained_exponent = sizes.choose_exponent(1030, 0.8, 3)
    assert 1030 * 10**constrained_exponent / (
        1000**constrained_exponent + 3 * 10**constrained_exponent
    ) == pytest.approx(3 * 10)
    assert sizes.choose_exponent(1030, 0.01, 3) == 1
    assert sizes.choose_exponent(40, 1, 1) == pytest.approx(0, abs=1e-6)
    with pytest.raises(ValueError, match="epochs"):
        sizes.choose_exponent(5000, 0.8, 3)


def test_token_budget_is_split_by_temperature_scaled_weights(rows, stream):
    source_tokens = Counter()
    sampled_tokens = Counter()
    for _, source, text in rows:
        source_tokens[source] += len(text.split())
    for row in stream:
        sampled_tokens[row.source] += row.n_tokens
    weights = {row.source: row.source_weight for row in stream}
    assert -sum(w * math.log(w, 3) for w in weights.values()) == pytest.approx(0.9)
    raw_weights = {
        source: size ** stream[0].exponent for source, size in source_tokens.items()
    }
    for source, weight in weights.items():
        assert weight == pytest.approx(raw_weights[source] / sum(raw_weights.values()))
        assert (
            0
            <= sampled_tokens[source] - round(weight * source_tokens.total())
            < MAX_DOC_LENGTH
        )


def test_documents_repeat_only_after_source_is_exhausted(rows, stream):
    sample_counts = Counter(row.doc_id for row in stream)
    assert len({(row.doc_id, row.epoch) for row in stream}) == len(stream)
    for source_name, expected in {
        "large": {0, 1},
        "middle": {1, 2},
        None: {3, 4},
    }.items():
        assert {
            sample_counts[doc_id] for doc_id, source, _ in rows if source == source_name
        } == expected
    first_epoch, second_epoch = (
        [r.doc_id for r in stream if (r.source, r.epoch) == (None, e)] for e in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_each_stream_window_matches_source_weights(stream):
    assert len({(row.block_position, row.place) for row in stream}) == len(stream)
    assert {row.block_position for row in stream} == set(
        range(stream[-1].block_position + 1)
    )
    for start in range(0, len(stream) - 500, 500):
        counts_by_weight = Counter(
            row.source_weight for row in stream[start : start + 500]
        )
        assert all(
            n / 500 == pytest.approx(weight, abs=0.06)
            for weight, n in counts_by_weight.items()
        )


def test_stream_is_independent_of_partitioning(spark, rows, stream):
    docs_df = table(spark, rows[::-1], DOCS_SCHEMA).repartition(5)
    mixed_df = mix_sources(docs_df, target_entropy=0.9, block_tokens=200)
    assert mixed_df.orderBy("block_position", "place").collect() == stream


def test_handles_edge_case_rows(spark):
    texts = [
        (1, None),
        (2, " "),
        (None, "a b"),
        (3, "c"),
        (3, "c"),
        (4, "la " * 100_000),
    ]
    rows = [(doc_id, "only", text, "x", "y") for doc_id, text in texts]
    mixed_df = mix_sources(
        table(spark, rows, f"{DOCS_SCHEMA}, epoch string, block string")
    )
    assert collect_sorted_rows(mixed_df, "doc_id", "n_tokens", "epoch", "block") == [
        *((3, 1, 0, "y"), (3, 1, 0, "y"), (4, 100_000, 0, "y"), (None, 2, 0, "y"))
    ]


def test_heavily_duplicated_row_is_distributed_across_blocks(spark, rows):
    skewed_rows = [*rows, *[(None, None, "la la la")] * (len(rows) // 2)]
    mixed_df, repartitioned_df = (
        mix_sources(docs_df, target_entropy=0, block_tokens=200).sort(
            "block_position", "place"
        )
        for docs_df in (
            table(spark, skewed_rows, DOCS_SCHEMA),
            table(spark, skewed_rows, DOCS_SCHEMA).repartition(3),
        )
    )
    stream = mixed_df.collect()
    assert Counter(row[:3] for row in stream) == Counter(skewed_rows)
    assert max(Counter(row.block_position for row in stream).values()) < 100
    assert repartitioned_df.collect() == stream


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, [], DOCS_SCHEMA), budget=10).collect() == []
