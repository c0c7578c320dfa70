"""Approximate queries for statistics that are expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketrec.functions.scores import builtin_models
from basketrec.operators import sketches
from basketrec.operators.baskets import order_baskets
from basketrec.operators.counts import order_stats
from basketrec.operators.orders import get_paid_lines
from basketrec.sources.shop import Shop


def approx_item_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct counts of orders, customers and co-purchased items per product."""
    return sketches.estimate_item_reach(get_paid_lines(Shop(spark, folder).train))


def approx_heavy_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter pairs that each account for at least 0.01% of all co-purchases."""
    return sketches.find_heavy_hitter_pairs(order_baskets(Shop(spark, folder).train))


def approx_similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs with a cosine similarity of at least 0.3. A few may be missed."""
    return sketches.find_similar_items(order_baskets(Shop(spark, folder).train))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each model's score quantiles, to help choose a threshold suited to its scale."""
    stats = order_stats(Shop(spark, folder).train)
    return sketches.estimate_score_quantiles(
        stats, builtin_models(), [1, 10, 25, 50, 75, 90, 99]
    )
