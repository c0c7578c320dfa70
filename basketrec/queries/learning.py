"""Recommendations from learned parameters rather than fixed scoring formulas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketrec.plans import learning
from basketrec.sources.model_store import ModelStore
from basketrec.sources.scratch import new_output_path
from basketrec.sources.shop import Shop


def learned_item_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each co-purchased product's five nearest neighbours by learned embedding."""
    store = ModelStore(spark, new_output_path(spark, "models"))
    return learning.learn_item_neighbours(Shop(spark, folder).train, store)


def learned_customer_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five new products per customer using latent customer and product factors."""
    shop = Shop(spark, folder)
    store = ModelStore(spark, new_output_path(spark, "models"))
    return learning.learn_customer_lists(shop.train, shop.test, store).rows


def learned_score_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Rerank the six models' candidates using a score blend learned from later orders."""
    shop = Shop(spark, folder)
    store = ModelStore(spark, new_output_path(spark, "models"))
    return learning.learn_score_blend(shop.train, shop.test, store).rows
