"""Five-stage pipeline that turns raw documents into a mixed training stream.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns. Null ids, sources and languages, duplicate rows
and extra columns are handled as documented by each operator. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from basketrec.llm.decontamination import remove_contaminated
from basketrec.llm.frames import read_corpus_table, store
from basketrec.llm.language_id import filter_by_language, train_language_model
from basketrec.llm.line_dedup import remove_boilerplate
from basketrec.llm.mixing import mix_sources
from basketrec.llm.near_dedup import drop_near_duplicates
from basketrec.session import prepare
from basketrec.sources.scratch import IterationState


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the documents' labels and set ``lang`` to its prediction.

    Documents are dropped if their text is null, has no letters or cannot be confidently classified.
    """
    prepare(spark)
    return filter_by_language(docs, train_language_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but the first document that contains them.

    ``n_chars`` is recomputed for modified documents, and any that become blank are dropped.
    """
    prepare(spark)
    metadata = struct("*").withField("text", lit("")).alias("row")
    cleaned = remove_boilerplate(
        docs.select("doc_id", "source", "text", metadata), keep_first=True
    )
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    filtered = cleaned.where(is_unchanged | col("text").rlike(r"\S"))
    return filtered.select(updated_row.alias("row")).select("row.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (0.8 similarity on 5-word shingles)."""
    prepare(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an entire benchmark item or ten consecutive words of one."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a stream with as many tokens as ``docs``, ordered by ``(block_position, place)``."""
    prepare(spark)
    return mix_sources(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), state.advance)
    return docs
