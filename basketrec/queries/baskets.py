"""Queries for order lines, baskets and basket statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketrec.operators import audits, counts, orders
from basketrec.operators.baskets import order_baskets, size_profile, sliced_baskets
from basketrec.operators.groups import order_by_score_desc, with_row_number
from basketrec.operators.pairs import symmetrize_pairs
from basketrec.settings import LIST_LENGTH
from basketrec.sources.shop import Shop


def valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return training lines with an order ID, a product ID and a positive quantity, paid or not."""
    return orders.filter_valid_lines(Shop(spark, folder).table("train_lines"))


def lines_with_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid paid training lines with the status and customer from the order header."""
    return orders.get_paid_lines(Shop(spark, folder).train)


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated paid training lines used as input to every model."""
    return orders.order_lines(Shop(spark, folder).train)


def lines_since(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holdout set: deduplicated paid test lines created on or after the cutoff."""
    return orders.get_lines_since(Shop(spark, folder).test)


def basket_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (order, item) pairs of paid orders."""
    paid_df = orders.get_paid_lines(Shop(spark, folder).train)
    return paid_df.selectExpr("order_id", "product_id AS item_id").distinct()


def pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the co-occurrence count of each product pair, in both directions."""
    return symmetrize_pairs(
        counts.count_pairs(order_baskets(Shop(spark, folder).train))
    )


def item_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's basket count, support and popularity relative to the best seller."""
    return counts.item_frequency(
        counts.compute_basket_counts(order_baskets(Shop(spark, folder).train))
    )


def item_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's popularity and 1-based sales rank."""
    popularity_df = item_frequency(spark, folder).select("item_id", "popularity")
    return with_row_number(
        popularity_df, [], order_by_score_desc("popularity", "item_id"), "sales_rank"
    )


def basket_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count baskets by size, with the share of all pairs from baskets of that size or larger."""
    return size_profile(order_baskets(Shop(spark, folder).train))


def attached_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attach rate and attached revenue of each product's top co-purchased items."""
    train = Shop(spark, folder).train
    return audits.attached_revenue(
        counts.order_stats(train), orders.get_paid_lines(train), LIST_LENGTH
    )


def train_test_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders shared with the training set and the unseen items in each test slice."""
    shop = Shop(spark, folder)
    return audits.holdout_overlap(order_baskets(shop.train), sliced_baskets(shop.test))
