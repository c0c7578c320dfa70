"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from basketrec.llm.chat import format_conversations
from basketrec.llm.decontamination import find_overlaps
from basketrec.llm.frames import read_corpus_table
from basketrec.llm.html_extraction import extract_main_text
from basketrec.llm.language_id import identify_languages, train_language_model
from basketrec.llm.line_dedup import remove_boilerplate
from basketrec.llm.mixing import mix_sources
from basketrec.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from basketrec.llm.ngram_model import score_corpus, train_ngram_model
from basketrec.llm.quality import score_quality, train_quality_model
from basketrec.llm.tokens import encode_corpus


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in many sources from each document's text."""
    cleaned = remove_boilerplate(read_corpus_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality model on the corpus and return each document's score and ``keep`` flag."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, train_quality_model(docs)).drop("text", "votes")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus for evaluation."""
    docs = read_corpus_table(spark, folder, "documents")
    model = train_language_model(docs.where(~is_held_out(3)))
    texts = docs.select("doc_id", is_held_out(3).alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's verbatim benchmark overlap: its size, position and matching items."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return find_overlaps(docs, read_corpus_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        "longest_start",
    )


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations as ChatML, repaired so roles alternate and end with the assistant."""
    return format_conversations(read_corpus_table(spark, folder, "conversations"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, dropping site boilerplate."""
    pages = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on three-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 80% of the corpus."""
    corpus = encode_corpus(
        read_corpus_table(spark, folder, "documents"), learn=~is_held_out(5)
    )
    return score_corpus(corpus, train_ngram_model(corpus)).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(corpus.vocabulary.unigrams.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def mixed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document order of a corpus-sized stream that downweights large sources."""
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "source", "text"
    )
    return mix_sources(docs).drop("text")
