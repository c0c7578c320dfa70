"""Test that extra input columns do not affect operator results, regardless of name or type."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from basketrec.llm.chat import format_conversations
from basketrec.llm.decontamination import find_overlaps, remove_contaminated
from basketrec.llm.fingerprints import fingerprint
from basketrec.llm.frames import store
from basketrec.llm.html_extraction import extract_main_text
from basketrec.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from basketrec.llm.line_dedup import remove_boilerplate
from basketrec.llm.mixing import mix_sources
from basketrec.llm.near_dedup import drop_near_duplicates
from basketrec.llm.ngram_model import score_documents, train_ngram_model
from basketrec.llm.quality import score_quality, train_quality_model
from basketrec.llm.tokens import encode_corpus
from basketrec.session import run_concurrently
from tests.llm.corpus import EDGE_CASE_TEXTS, table, words

INPUT_SCHEMA = """
    doc_id long, item_id long, conv_id long, turn long, text string, html string,
    lang string, source string, url string, role string
"""
# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = """
    row document site position line cut draw block size rank count key part node load digest
    overlap found host wrapper plain col pos token shard chunk learn
""".split()
EDGE_CASE_COLUMNS = {
    "meta.data": "map('a', array(1, NULL))",
    "with space": "named_struct('text', 1, 'row', X'FF')",
    "payload": "parse_json('[1]')",
}


def items(docs):
    return docs.where("doc_id = 0")


OPERATORS = {
    "chat": format_conversations,
    "overlaps": lambda docs: find_overlaps(docs, items(docs)),
    "decontamination": lambda docs: remove_contaminated(docs, items(docs)),
    "fingerprints": lambda docs: docs.withColumn("fingerprint", fingerprint("text")),
    "html": extract_main_text,
    "languages": lambda docs: identify_languages(docs, train_language_model(docs)),
    "language filter": lambda docs: filter_by_language(
        docs, train_language_model(docs)
    ),
    "lines": lambda docs: remove_boilerplate(docs, min_sites=2),
    "mixing": lambda docs: mix_sources(docs, block_tokens=50),
    "near copies": drop_near_duplicates,
    "n-grams": lambda docs: score_documents(
        docs, train_ngram_model(encode_corpus(docs))
    ),
    "quality": lambda docs: score_quality(docs, train_quality_model(docs)),
}


@pytest.fixture(scope="module")
def plain_and_wide(spark):
    rng = random.Random(4)
    texts = [f"Follow us\n{' '.join(words(rng, 60))}" for _ in range(3)]
    rows = [
        (
            n,
            n,
            n // 4,
            n,
            text,
            text and f"<p>{text}",
            "xx",
            f"s{n % 2}",
            "//a.example/",
            "user",
        )
        for n, text in enumerate([*texts, f"{texts[2]} more", *EDGE_CASE_TEXTS])
    ]
    base_df = store(table(spark, [*rows, rows[1], (None,) * 10], INPUT_SCHEMA))
    extra_columns = (
        dict.fromkeys(INTERNAL_COLUMN_NAMES, "'foreign'") | EDGE_CASE_COLUMNS
    )
    wide_df = base_df.select(
        "*", *(F.expr(expr).alias(name) for name, expr in extra_columns.items())
    )
    return base_df, store(wide_df)


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results(spark, plain_and_wide, name):
    base_df, wide_df = plain_and_wide
    operator = OPERATORS[name]
    expected, actual = run_concurrently(
        spark, lambda: store(operator(base_df)), lambda: store(operator(wide_df))
    )
    actual_rows = actual.select(*expected.columns).collect()
    assert actual_rows and sorted(actual_rows, key=repr) == sorted(
        expected.collect(), key=repr
    )
    if set(base_df.columns) <= set(expected.columns):
        assert set(wide_df.dtypes) <= set(actual.dtypes)
        assert set(actual.select(*INTERNAL_COLUMN_NAMES).collect()) == {
            ("foreign",) * len(INTERNAL_COLUMN_NAMES)
        }
