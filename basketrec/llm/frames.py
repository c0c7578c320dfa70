"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, inline, isnull, struct, xxhash64

from basketrec.operators.groups import skewed_join
from basketrec.session import prepare
from basketrec.sources.scratch import materialize, scratch_scope
from basketrec.sources.shop import read_table

# Intermediate data is about as large as the corpus, so clean up shuffle files and compress tables.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_NUM_BUCKETS = 4096


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table at ``<directory>/<name>.parquet``."""
    return read_table(prepare(spark), f"{directory.rstrip('/')}/{name}.parquet")


def store(
    df: DataFrame, write: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Write ``df`` to shared storage, clean up its shuffle files, and read it back."""
    conf = df.sparkSession.conf
    unset_keys = [key for key in _MATERIALIZE_CONF if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _MATERIALIZE_CONF[key])
    try:
        return write(df)
    finally:
        for key in unset_keys:
            conf.unset(key)


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(store, compute())


def document_key() -> Column:
    """Build a key of id and text hash that identifies a document even with null or duplicate ids.

    The key is never null. It sorts by id, with null ids last.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any of the same name.

    The struct is evaluated once per row, regardless of downstream filters and projections.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    other_cols = [
        "`" + name.replace("`", "``") + "`" for name in df.drop(*field_names).columns
    ]
    return df.select(*other_cols, inline(array(struct_col)))


def with_exclusive_cumsum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows in each group.

    The first of ``order_cols`` must be distributed over [0, 1]. Each group is range-bucketed on it,
    so only the bucket totals are processed in a single task. ``df`` is read twice.
    """
    df = df.withColumns(
        {"_slice": floor(col(order_cols[0]) * _NUM_BUCKETS), "_value": value}
    )
    bucket_key = [*group_cols, "_slice"]

    def sum_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        running_total = F.sum("_value").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - col("_value")

    bucket_totals = df.groupBy(*bucket_key).agg(F.sum("_value").alias("_value"))
    bucket_offsets = bucket_totals.select(
        *bucket_key, sum_preceding(group_cols, ["_slice"]).alias("_start")
    )
    joined = skewed_join(
        df.withColumn(output_col, sum_preceding(bucket_key, order_cols)),
        bucket_offsets,
        bucket_key,
    )
    return joined.withColumn(output_col, col(output_col) + col("_start")).drop(
        "_slice", "_value", "_start"
    )
