"""Test benchmark overlap detection on synthetic texts against a brute-force reference."""

from __future__ import annotations

import hashlib
import random
import re
from os.path import commonprefix

import pytest

from basketrec.llm import decontamination, queries
from basketrec.llm.decontamination import (
    find_overlaps,
    find_longest_matches,
    remove_contaminated,
)
from basketrec.llm.frames import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    lower_ascii,
    get_physical_plan,
    table,
    words,
)
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_matches(text: str | None, item: str | None) -> list[tuple[int, int, int]]:
    """Return ``(match length, text start, item start)`` for every pair of token positions."""
    doc_tokens, item_tokens = split(text), split(item)
    positions = (
        (i, j) for i in range(len(doc_tokens)) for j in range(len(item_tokens))
    )
    return [
        (len(commonprefix([doc_tokens[i:], item_tokens[j:]])), i, j)
        for i, j in positions
    ]


@pytest.fixture(scope="module")
def tangle():
    rng = random.Random(3)
    docs = [(n, " ".join(words(rng, rng.randrange(40), 4))) for n in range(60)]
    items = [
        (n, ", ".join(words(rng, rng.randrange(3, 14), 4)).upper()) for n in range(14)
    ]
    items += [
        items[0],
        (5, "Straße É"),
        (None, "12-345"),
        (20, None),
        (21, "?!"),
        (22, "nowhere"),
    ]
    return [*docs, docs[1], *((None, text) for text in EDGE_CASE_TEXTS)], items


@pytest.mark.parametrize("block_bytes, shard_bytes", [(1 << 20, 1 << 20), (200, 2000)])
def test_overlaps_match_brute_force(
    spark, tangle, monkeypatch, block_bytes, shard_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    docs, items = tangle
    actual = find_overlaps(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA), 5, block_bytes
    ).collect()
    assert len(actual) == len(docs)
    for row in actual:
        hits = [
            (length, start, item_id)
            for item_id, item in items
            for length, start, _ in find_matches(row.text, item)
            if length >= min(5, len(split(item)))
        ]
        hit_positions = sorted(
            {pos for length, start, _ in hits for pos in range(start, start + length)}
        )
        assert (row.n_words, row.n_hit) == (len(split(row.text)), len(hit_positions))
        assert [pos for span in row.hit_spans for pos in range(*span)] == hit_positions
        assert row.item_ids == sorted(
            {str(item_id) for *_, item_id in hits if item_id is not None}
        )
        longest = min(
            ((-length, start) for length, start, _ in hits), default=(0, None)
        )
        assert (-row.longest_match, row.longest_start) == longest


def test_finds_longest_match_and_position_per_item(spark, tangle):
    docs = tangle[0][:60]
    items = [item for item in tangle[1] if item[0] is not None]
    best_matches = {}
    for item_id, item in items:
        for doc_id, text in docs:
            for length, start, item_start in find_matches(text, item):
                match = -length, item_start, doc_id, start
                best_matches[str(item_id)] = min(
                    match, best_matches.get(str(item_id), match)
                )
    actual = find_longest_matches(
        table(spark, docs[::-1]), table(spark, items, ITEMS_SCHEMA), block_bytes=300
    )
    assert collect_sorted_rows(actual) == sorted(
        (key, -n, *rest) for key, (n, *rest) in best_matches.items() if n
    )


def test_sample_corpus_overlaps_match_ngram_reference(spark, larger_shop):
    ngram_index = {}
    for item_id, text in read_corpus_table(spark, larger_shop, "benchmark").collect():
        item_tokens = split(text)
        for pos in range(len(item_tokens) - 9):
            ngram_index.setdefault(tuple(item_tokens[pos : pos + 10]), set()).add(
                str(item_id)
            )
    expected = []
    for doc_id, text, *_ in read_corpus_table(
        spark, larger_shop, "documents"
    ).collect():
        doc_tokens = split(text)
        hits = [
            pos
            for pos in range(len(doc_tokens))
            if tuple(doc_tokens[pos : pos + 10]) in ngram_index
        ]
        item_ids = sorted(
            {
                hit_id
                for pos in hits
                for hit_id in ngram_index[tuple(doc_tokens[pos : pos + 10])]
            }
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        n_hit = len({pos + offset for pos in hits for offset in range(10)})
        expected.append(
            (doc_id, len(doc_tokens), n_hit, len(item_ids), digest, n_hit > 0)
        )
    actual = queries.benchmark_overlaps(spark, larger_shop)
    assert (
        "Exchange" not in get_physical_plan(actual)
        and get_physical_plan(actual).count("ArrowEvalPython") == 1
    )
    assert collect_sorted_rows(actual, *actual.columns[:6]) == sorted(expected)


def test_handles_long_repetitive_texts_and_column_name_collisions(spark):
    rows = [
        (1, "la " * 200_000, "x", "y"),
        (2, "la " * 9 + "di " + "la " * 9, "x", "y"),
    ]
    docs = table(spark, rows, f"{TEXTS_SCHEMA}, n_hit string, overlap string")
    items = table(spark, [(1, "la " * 20_000)], ITEMS_SCHEMA)
    actual = collect_sorted_rows(
        find_overlaps(docs, items), "n_hit", "longest_match", "overlap"
    )
    assert actual == [(0, 0, "y"), (200_000, 20_000, "y")]
    assert collect_sorted_rows(remove_contaminated(docs, items)) == rows[1:]


def test_empty_tables(spark):
    docs = table(spark, [(1, "a b"), (2, None)])
    items = table(spark, [(1, "a")], ITEMS_SCHEMA)
    assert remove_contaminated(docs, items.limit(0)).count() == 2
    assert find_overlaps(docs.limit(0), items).collect() == []
    assert find_longest_matches(docs, items.limit(0)).collect() == []
