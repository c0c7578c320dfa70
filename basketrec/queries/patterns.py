"""Purchase pattern queries: temporal patterns, category affinity and frequent itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketrec.operators import itemsets, significance, temporal
from basketrec.operators.baskets import dated_baskets, order_baskets
from basketrec.operators.counts import order_stats
from basketrec.operators.orders import get_paid_lines
from basketrec.operators.suggestions import get_item_categories
from basketrec.sources.shop import Shop


def recs_time_decay(spark: SparkSession, folder: str) -> DataFrame:
    """Return time-decayed co-purchase recommendations with a 30-day half-life."""
    return temporal.build_time_decay_lists(dated_baskets(Shop(spark, folder).train))


def recs_bought_next(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, return the five products most often bought in the customer's next order."""
    baskets = order_baskets(Shop(spark, folder).train, "customer_id", "date_created")
    return temporal.build_next_order_lists(baskets)


def product_substitutes(spark: SparkSession, folder: str) -> DataFrame:
    """For each viewed product, return the five same-category products most often bought instead."""
    shop = Shop(spark, folder)
    categories = get_item_categories(shop.table("products"))
    return temporal.build_substitute_lists(
        shop.table("page_views"), get_paid_lines(shop.test), categories
    )


def significant_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs co-purchased significantly above chance, at a 5% false discovery rate."""
    return significance.find_significant_pairs(order_stats(Shop(spark, folder).train))


def trending_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each pair's co-purchases in the last four weeks with the previous four."""
    return temporal.compute_pair_trends(dated_baskets(Shop(spark, folder).train))


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute co-purchase counts and lift between product categories."""
    shop = Shop(spark, folder)
    return itemsets.compute_category_affinity(
        order_baskets(shop.train), get_item_categories(shop.table("products"))
    )


def frequent_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Return itemsets of two or more products that appear in at least ten orders."""
    return itemsets.find_frequent_itemsets(
        order_baskets(Shop(spark, folder).train)
    ).where("n_items > 1")


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return single-consequent association rules with their confidence and lift."""
    frequent_itemsets = itemsets.find_frequent_itemsets(
        order_baskets(Shop(spark, folder).train)
    )
    return itemsets.generate_association_rules(frequent_itemsets)
