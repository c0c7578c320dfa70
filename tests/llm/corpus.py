"""Test data and helpers for the corpus tests. All texts in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Straße É ß 字 😀",
    "a\x00b c d",
    "12 345 !!",
]
_ASCII_LOWER_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str = TEXTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, coalesced to two partitions."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(2)


def words(rng: random.Random, n: int, vocab_size: int = 100_000) -> list[str]:
    """Generate ``n`` random words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n)]


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWER_TABLE)


def tokens(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return [word.decode() for word in lower_ascii(text).encode().split()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
