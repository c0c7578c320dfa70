"""Skew-tolerant ranking, row numbering and summaries within groups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from basketrec.settings import validate_list_length
from basketrec.sources.scratch import materialize

Order = Sequence[Column | str]

TASK_ROWS_SETTING = "spark.basketrec.rowsPerTask"
DEFAULT_TASK_ROWS = 2_000_000
_MAX_TASKS = 100_000
# Smallest task worth scheduling on an idle core, as a fraction of the full task size.
_MIN_TASK_FRACTION = 1 / 32


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows that one task should sort or group."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of tasks for a stage that processes ``n_rows`` in total.

    Adaptive execution sizes tasks by input bytes and cannot account for row fan-out within a task.
    """
    n_full = n_rows / get_max_rows_per_task(spark)
    parallelism = min(
        int(n_full / _MIN_TASK_FRACTION), spark.sparkContext.defaultParallelism
    )
    return min(max(math.ceil(n_full), parallelism, 1), _MAX_TASKS)


def order_by_score_desc(
    score_col: str = "score", item_col: str = "rec_id"
) -> list[Column]:
    """Return the library's standard ranking order: score descending, then id descending."""
    return [desc(score_col), desc(item_col)]


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark limits each group to ``k`` rows per task before the shuffle, so a skewed group is never
    collected in one partition. This requires the filter to directly follow the window.
    """
    validate_list_length(k)
    if not group_cols:
        df = df.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based ``row_number`` per group without moving each group to a single partition.

    Rows are range-partitioned and sorted, so a group may span partitions. Only the per-partition
    row counts are combined to compute offsets. ``order`` must have no ties, and the group columns
    must not be null.
    """
    keys = [*group_cols, "_range"]
    rows = materialize(
        df.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    running_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_size"), F.max("_row").alias("_last"))
        .select(*keys, (running_count - col("_last")).alias("_shift"))
    )
    return rows.join(offsets, keys).select(
        *df.columns, expr("_row + _shift").alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add an inclusive running total of ``weight_col``, partitioned like :func:`with_row_number`."""
    keys = [*group_cols, "_range"]
    partitioned = materialize(df).repartitionByRange(*group_cols, *order)
    rows = materialize(partitioned.withColumn("_range", spark_partition_id()))
    running_total = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = (
        rows.groupBy(*keys)
        .agg(F.sum(weight_col).alias("_size"))
        .select(*keys, (running_total - col("_size")).alias("_start"))
    )
    local_sum = F.sum(weight_col).over(Window.partitionBy(*keys).orderBy(*order))
    return rows.join(offsets, keys).select(
        *df.columns, (local_sum + col("_start")).alias(output_col)
    )


def skewed_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed join keys, to a ``lookup`` with few rows per key.

    Adaptive execution splits a skewed key only if both sides are shuffled for the join and no later
    step reuses that partitioning. This ensures both conditions regardless of the surrounding plan.
    """
    return drop_partitioning(
        df.join(drop_partitioning(lookup, keys), list(keys), how), keys
    )


def drop_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a no-op expression to ``keys`` so Spark no longer treats rows as partitioned by them."""
    return df.withColumns({name: greatest(name, name) for name in keys})


def with_summary(
    df: DataFrame, summary: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``summary``, which has one row per group, or a single row if ungrouped."""
    if group_cols:
        return skewed_join(df, summary, group_cols)
    summary_struct = summary.select(struct("*")).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")


def build_label_grid(spark: SparkSession, **labels: Sequence) -> DataFrame:
    """Return the Cartesian product of the given labels, so reports can include empty groups."""
    grid = spark.range(0, 1, numPartitions=1)
    for name, values in labels.items():
        grid = grid.withColumn(name, explode(lit(list(values))))
    return grid.drop("id")
