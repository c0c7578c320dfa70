"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from basketrec.llm.frames import store
from tests.llm.corpus import table, words

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_removed int, row int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    question, texts = " ".join(words(rng, 12)), {
        n: " ".join(words(rng, 90)) for n in range(20)
    }
    texts |= {n: f"Follow us\n{texts[n]}" for n in range(10)}
    texts |= {
        20: None,
        21: "404",
        22: "Follow us",
        23: texts[12],
        24: f"{texts[13]} more",
    }
    texts |= {
        25: f"{question} {' '.join(words(rng, 90))}",
        None: " ".join(words(rng, 50_000)),
    }
    sources = {n: f"site {n}" for n in range(26)}
    rows = [
        (n, text, "xx", sources.get(n), len(text or ""), 7, 8)
        for n, text in texts.items()
    ]
    table(spark, [*rows, rows[15]], DOCS_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    benchmark_df = table(spark, [(1, question)], "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    remaining_ids = {row.doc_id for row in docs_df.collect()}
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{20, 21}, {22}, {23, 24}, {25}]
    ):
        docs_df, remaining_ids = (
            store(stage(spark, docs_df, folder)),
            remaining_ids - removed_ids,
        )
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids
    rows = docs_df.collect()
    assert len(rows) == len(remaining_ids)
    assert [row.doc_id for row in rows if "Follow us" in row.text] == [0]
    assert all(
        (row.n_chars, row.n_removed, row.row) == (len(row.text), 7, 8) for row in rows
    )

    stream = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in stream} == remaining_ids
    assert max(row.epoch for row in stream) == 3


def test_empty_input_returns_no_rows(spark, folder):
    docs_df = table(spark, [], DOCS_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df, folder).collect() == []
