"""Offline evaluation using each test basket item as a seed and the other items as ground truth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr, lit

from basketrec.functions.metrics import METRICS, case_metrics, mean_metrics
from basketrec.operators.baskets import Baskets
from basketrec.operators.groups import build_label_grid, skewed_join
from basketrec.sources.scratch import materialize

# The normal quantile for a two-sided 95% interval.
_Z_95 = 1.96
_MAX_INLINE_ITEMS = 64


def cases_with_truth(baskets: Baskets) -> DataFrame:
    """Return one row per case: basket key, ``item_id``, ``truth`` (ascending) and ``truth_size``.

    Intended for inspection and export. Each row contains nearly a whole basket, so metrics are
    computed with :func:`match_cases` instead.
    """
    baskets, key = baskets.where("basket_size > 1"), list(baskets.key)
    if baskets.is_split:
        baskets = baskets.stored()
    chunks = baskets.chunks.where("n_chunks = 1").withColumn("_basket", col("items"))
    if baskets.is_split:
        split = baskets.chunks.where("n_chunks > 1")
        merged = split.groupBy(*key).agg(
            expr("flatten(sort_array(collect_list(items))) _basket")
        )
        n_tasks = split.sparkSession.sparkContext.defaultParallelism
        chunks = chunks.unionByName(
            split.join(merged, key).repartition(n_tasks, *key, "chunk")
        )
    return chunks.withColumn("item_id", explode("items")).selectExpr(
        *key,
        "item_id",
        "array_remove(_basket, item_id) AS truth",
        "basket_size - 1 AS truth_size",
    )


def pack_lists(
    df: DataFrame, *label_cols: str, rank: str = "rank", item: str = "rec_id"
) -> DataFrame:
    """Collect recommendations into one rank-ordered ``rec_ids`` array per seed and label."""
    rec_ids = expr(
        f"sort_array(collect_list(struct({rank}, {item}))).{item} AS rec_ids"
    )
    return df.groupBy(*label_cols, "item_id").agg(rec_ids)


def match_cases(
    baskets: Baskets,
    rec_lists: DataFrame,
    scope: Sequence[str] = (),
    keep_skipped: bool = False,
) -> DataFrame:
    """Compute ``hit_ranks``, the ranks of recommendations matching other items in a seed's basket.

    Args:
        rec_lists: ``item_id`` and ``rec_ids``. A seed may have several lists, distinguished by
            other columns.
        scope: Additional join keys between baskets and lists, such as the fold.
        keep_skipped: Keep the cases whose seed has no list, with null ``hit_ranks``.

    Returns:
        One row per case and list: the columns of both, ``truth_size`` and ``hit_ranks``.
    """
    baskets = baskets.where("basket_size > 1").stored()
    key = list(baskets.key)
    drop_cols = ("items", "chunk", "n_chunks", "basket_size", "rec_ids")

    def join_recs(subset: Baskets) -> DataFrame:
        cases = subset.chunks.selectExpr(
            "*", "basket_size - 1 AS truth_size", "explode(items) AS item_id"
        )
        return skewed_join(
            cases, rec_lists, [*scope, "item_id"], "left" if keep_skipped else "inner"
        )

    # Small baskets keep their items inline through the join; large ones rejoin them afterwards.
    is_small = col("basket_size") <= _MAX_INLINE_ITEMS
    small = baskets.whole().where(is_small)
    large = baskets.whole().where(~is_small)
    rejoined = (
        join_recs(large).drop("items").join(large.chunks.select(*key, "items"), key)
    )
    hit_ranks = expr(
        """IF(!arrays_overlap(items, rec_ids), array(), array_remove(transform(rec_ids,
               (rec, i) -> IF(array_contains(items, rec) AND rec != item_id, i + 1, 0)), 0))"""
    )
    matches = (
        join_recs(small)
        .unionByName(rejoined)
        .withColumn("hit_ranks", hit_ranks)
        .drop(*drop_cols)
    )
    if not baskets.is_split:
        return matches

    # A split basket spans multiple rows, so explode the recommendations and join to find hits.
    split = baskets.where("n_chunks > 1")
    basket_items = split.items(*key).selectExpr(
        *key, "item_id AS rec_id", "true AS _held"
    )
    hits_expr = "collect_list(_at + 1) FILTER (WHERE _held AND rec_id != item_id)"
    split_matches = (
        join_recs(split)
        .selectExpr("*", "posexplode_outer(rec_ids) AS (_at, rec_id)")
        .join(basket_items, [*key, "rec_id"], "left")
        .groupBy(*matches.drop("hit_ranks").columns)
        .agg(
            expr(
                f"IF(any(rec_ids IS NOT NULL), sort_array({hits_expr}), NULL) AS hit_ranks"
            )
        )
    )
    return matches.unionByName(split_matches)


def average_matches(
    matches: DataFrame,
    groups: DataFrame,
    by: Sequence[str],
    k: int | Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``n_cases`` and the four mean metrics for each row of ``groups``.

    Empty groups are kept with null means. ``extra_aggs`` are additional aggregates over the cases.
    """
    passthrough_aggs = [
        F.max(name).alias(name) for name in groups.columns if name not in by
    ]
    return (
        matches.withColumns(case_metrics(k))
        .unionByName(groups, allowMissingColumns=True)
        .groupBy(*by)
        .agg(*passthrough_aggs, *extra_aggs, *mean_metrics())
    )


def clustered_confidence_intervals(
    matches: DataFrame, models: Sequence[str], k: int
) -> DataFrame:
    """Compute each model's mean metrics with 95% confidence intervals.

    Cases from the same order are correlated, so standard errors are clustered by order
    instead of treating cases as independent.
    """
    group_cols = ["model", "metric"]
    order_totals = materialize(
        matches.withColumns(case_metrics(k))
        .groupBy("model", "order_id")
        .agg(count("*").alias("n"), *(F.sum(name).alias(name) for name in METRICS))
    ).unpivot(["model", "n"], list(METRICS), "metric", "total")
    means = order_totals.groupBy(*group_cols).agg(expr("sum(total) / sum(n) AS mean"))
    label_grid = build_label_grid(matches.sparkSession, model=models, metric=METRICS)
    return (
        order_totals.join(broadcast(means), group_cols)
        .withColumn("residual", expr("total - mean * n"))
        .unionByName(label_grid, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            count("n").alias("n_orders"),
            F.max("mean").alias("mean"),
            expr("sqrt(sum(residual * residual)) / sum(n) AS std_error"),
        )
        .withColumn("low", col("mean") - _Z_95 * col("std_error"))
        .withColumn("high", col("mean") + _Z_95 * col("std_error"))
    )


def find_uncovered_items(
    items: DataFrame, rec_lists: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Return the distinct ``(source, item_id)`` each model has no list for, and their percentage."""
    group_cols = ["model", "source"]
    seeds = rec_lists.selectExpr("model", "item_id", "true AS has_list")
    coverage = materialize(
        items.withColumn("model", explode(lit(list(models)))).join(
            seeds, ["model", "item_id"], "left"
        )
    )
    percentages = coverage.groupBy(*group_cols).agg(
        expr("100 * count_if(has_list IS NULL) / count(*) AS percent_without")
    )
    uncovered = coverage.where("has_list IS NULL").join(
        broadcast(percentages), group_cols
    )
    return uncovered.select(*group_cols, "item_id", "percent_without")
