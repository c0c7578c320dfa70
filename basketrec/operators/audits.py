"""Recommendation audits beyond accuracy: model agreement, exposure, revenue and conversions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from basketrec.functions.scores import cooccurrence
from basketrec.operators.baskets import SLICES, Baskets
from basketrec.operators.counts import PairStats
from basketrec.operators.groups import build_label_grid, skewed_join
from basketrec.operators.ranking import explode_lists, rank_lists
from basketrec.operators.temporal import (
    is_purchased_within_24h,
    aggregate_daily_purchases,
)


def list_agreement(rec_lists: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Compare ``rec_ids`` for each pair of models on the seed items that both cover."""
    model_pairs = [
        struct(lit(a).alias("model_a"), lit(b).alias("model_b"))
        for a, b in combinations(sorted(model_names), 2)
    ]
    exploded_pairs = inline(array(*model_pairs))
    paired_lists = (
        rec_lists.groupBy("item_id")
        .agg(expr("map_from_entries(collect_list(struct(model, rec_ids))) AS lists"))
        .select("lists", exploded_pairs)
        .selectExpr(
            "model_a",
            "model_b",
            "try_element_at(lists, model_a) AS a",
            "try_element_at(lists, model_b) AS b",
        )
    )
    jaccard = "array_size(array_intersect(a, b)) / array_size(array_union(a, b))"
    return (
        paired_lists.unionByName(
            build_label_grid(rec_lists.sparkSession).select(exploded_pairs), True
        )
        .groupBy("model_a", "model_b")
        .agg(
            expr("count(a, b) AS n_seeds"),
            expr("count_if(a[0] = b[0]) AS n_same_first"),
            expr("count_if(a = b) AS n_same_list"),
            expr(f"avg({jaccard}) AS mean_overlap"),
        )
    )


def exposure_spread(
    served_recs: DataFrame, items: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Compute catalog coverage and exposure concentration (top share and Gini) per model."""
    exposures = served_recs.selectExpr(
        "model", "recommended_id AS rec_id", "1 AS times"
    )
    catalog = items.withColumn("model", explode(lit(list(model_names))))
    histogram = (
        exposures.unionByName(
            catalog.selectExpr("model", "item_id AS rec_id", "0 AS times")
        )
        .groupBy("model", "rec_id")
        .agg(F.sum("times").alias("exposure"))
        .groupBy("model", "exposure")
        .agg(count("*").alias("n"))
    )
    # In the sum of all pairwise differences, a value is added once for each item below it and
    # subtracted once for each above. T entries yield at most about sqrt(2T) distinct values.
    model_window = Window.partitionBy("model")
    cumulative_count = F.sum("n").over(model_window.orderBy("exposure"))
    below_minus_above = 2 * cumulative_count - col("n") - F.sum("n").over(model_window)
    total = "sum(double(exposure) * n)"
    return (
        histogram.withColumn("balance", below_minus_above)
        .unionByName(
            build_label_grid(served_recs.sparkSession, model=model_names),
            allowMissingColumns=True,
        )
        .groupBy("model")
        .agg(
            expr("coalesce(sum(n), 0) AS n_items"),
            expr("coalesce(sum(n) FILTER (WHERE exposure > 0), 0) AS n_shown"),
            expr(f"try_divide(max(exposure), {total}) AS top_share"),
            expr(
                f"try_divide(sum(double(exposure) * n * balance), sum(n) * {total}) AS gini"
            ),
        )
    )


def holdout_overlap(train: Baskets, test: Baskets) -> DataFrame:
    """Count orders shared with the training set and items unseen in training, per test slice."""
    train, test = train.stored(), test.stored()
    # Identical baskets are chunked identically, so they can be compared chunk by chunk.
    train_chunks = train.chunks.selectExpr(
        "order_id", "chunk", "items AS was", "basket_size AS had"
    )
    orders = (
        test.chunks.join(train_chunks, ["order_id", "chunk"], "left")
        .groupBy("slice", "order_id")
        .agg(
            expr("any(was IS NOT NULL) AS is_shared"),
            expr("every(items <=> was AND basket_size <=> had) AS is_identical"),
        )
    )
    train_items = train.items().distinct().withColumn("is_known", lit(True))
    items = test.items("slice").distinct().join(train_items, "item_id", "left")
    return (
        orders.unionByName(items, allowMissingColumns=True)
        .unionByName(
            build_label_grid(orders.sparkSession, slice=SLICES),
            allowMissingColumns=True,
        )
        .groupBy("slice")
        .agg(
            expr("count(order_id) AS n_baskets"),
            expr("count_if(is_shared) AS n_shared_orders"),
            expr("count_if(is_identical) AS n_identical"),
            expr("count(item_id) AS n_items"),
            expr("count(item_id) - count(is_known) AS n_unseen_items"),
        )
    )


def attached_revenue(stats: PairStats, paid_lines: DataFrame, k: int) -> DataFrame:
    """Compute the revenue of each item's top ``k`` co-purchased items in orders containing both.

    ``paid_lines`` is deduplicated, and null or non-finite amounts are treated as 0.
    """
    top_pairs = (
        explode_lists(rank_lists(stats, [cooccurrence()], k))
        .join(stats.items, "item_id")
        .selectExpr("item_id", "rec_id", "score / freq AS attach_rate")
    )
    amount = (
        "IF(abs(product_net_revenue) < double('Infinity'), product_net_revenue, 0D)"
    )
    order_item_revenue = (
        paid_lines.selectExpr(
            "order_item_id", "order_id", "product_id", f"{amount} AS revenue"
        )
        .distinct()
        .groupBy("order_id", "product_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return (
        skewed_join(
            order_item_revenue.selectExpr("order_id", "product_id AS item_id"),
            top_pairs,
            ["item_id"],
        )
        .join(
            order_item_revenue.withColumnRenamed("product_id", "rec_id"),
            ["order_id", "rec_id"],
        )
        .groupBy("item_id", "rec_id")
        .agg(
            count("*").alias("co_count"),
            F.max("attach_rate").alias("attach_rate"),
            F.sum("revenue").alias("revenue"),
        )
    )


def attribute_conversions(page_views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count impressions and their 24-hour conversions by ``is_fallback`` and ``rank_item``.

    The attribution window covers the rest of the view's day and the start of the next, so only
    that day's last purchase and the next day's first are needed. This turns the range join into an
    equi-join that cannot fan out, regardless of how many views and purchases a customer has.

    Args:
        page_views: Distinct page views with the ``rec_ids`` that they displayed.
        purchases: Paid order lines.
    """
    join_keys = ["customer_id", "product_id", "day"]
    impressions = page_views.dropna(
        subset=["customer_id", "product_id", "viewed_at"]
    ).selectExpr(
        "customer_id",
        "viewed_at",
        "date(viewed_at) AS day",
        "is_fallback",
        "posexplode(rec_ids) AS (_at, product_id)",
    )
    is_converted = is_purchased_within_24h("viewed_at", "viewed_at")
    return (
        skewed_join(
            impressions, aggregate_daily_purchases(purchases), join_keys, "left"
        )
        .groupBy("is_fallback", expr("_at + 1 AS rank_item"))
        .agg(count("*").alias("n_shown"), count_if(is_converted).alias("n_converted"))
        .withColumn("conversion_rate", expr("n_converted / n_shown"))
    )
