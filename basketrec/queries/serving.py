"""Queries for stored scores and for post-processing ranked lists for serving."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from basketrec.functions.scores import (
    Model,
    builtin_models,
    cooccurrence,
    cosine,
    generalized_cosine,
)
from basketrec.operators import serving
from basketrec.operators.baskets import order_baskets
from basketrec.operators.counts import order_stats
from basketrec.operators.orders import get_customer_histories, get_paid_lines
from basketrec.operators.ranking import explode_lists, rank_lists
from basketrec.operators.scoring import (
    get_co_purchase_scores,
    fill_order,
    look_up_scores,
    build_score_catalog,
)
from basketrec.operators.suggestions import (
    recommend_category_best_sellers,
    recommend_by_voting,
)
from basketrec.plans.training import fit
from basketrec.settings import CART_STATUSES
from basketrec.sources.model_store import ModelStore, StoredModels
from basketrec.sources.scratch import new_output_path
from basketrec.sources.shop import Shop


def stored_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's 32-bit score for every co-purchased pair, read from the model store."""
    return get_co_purchase_scores(
        _train_and_store_models(Shop(spark, folder), builtin_models()).scores
    )


def lookup_stored_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each model's stored score for every curated link; null for unknown products."""
    shop = Shop(spark, folder)
    stored_models = _train_and_store_models(shop, builtin_models())
    links = shop.table("curated_links").select("item_id", "rec_id").dropna().distinct()
    lookup_keys = links.select(
        explode(lit(list(stored_models.names))).alias("model"), "*"
    )
    scored_links = look_up_scores(lookup_keys, stored_models.scores)
    return scored_links.withColumnRenamed("stored_score", "score")


def score_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each product's stored scores over all seed items and derive the backfill order."""
    return fill_order(
        build_score_catalog(order_stats(Shop(spark, folder).train), builtin_models())
    )


def strong_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cosine recommendations that score above the serving threshold."""
    lists = rank_lists(order_stats(Shop(spark, folder).train), [cosine()])
    return serving.filter_entries_by_score(lists).drop("model")


def backfilled_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the gc lists to five entries by score mass, flagging the backfilled rows."""
    stats = order_stats(Shop(spark, folder).train).stored()
    models = [generalized_cosine()]
    return serving.backfill(
        rank_lists(stats, models), build_score_catalog(stats, models)
    ).drop("model")


def global_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's cold-start list."""
    catalog = build_score_catalog(
        order_stats(Shop(spark, folder).train), builtin_models()
    )
    return serving.round_scores(serving.build_cold_start_list(catalog)).drop("is_fill")


def serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the serving rows for all six models."""
    stats = order_stats(Shop(spark, folder).train)
    return serving.serve_models(stats, builtin_models()).drop("is_fill")


def serving_by_ranking_score(spark: SparkSession, folder: str) -> DataFrame:
    """Serve gc and hybrid by ranking score, which filters out far fewer entries."""
    models = [
        model.served_by_ranking_score() for model in builtin_models(["gc", "hybrid"])
    ]
    return serving.serve_models(order_stats(Shop(spark, folder).train), models)


def serve_curated_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the cosine serving rules to curated links: drop low-scoring ones, then backfill."""
    shop, model = Shop(spark, folder), cosine()
    stored_models = _train_and_store_models(shop, [model])
    entries = serving.get_curated_entries(shop.table("curated_links"))
    entries = entries.withColumn("model", lit(model.name))
    return serving.serve_external_lists(entries, stored_models.scores).drop("model")


def cart_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five products per unpaid cart by aggregating its items' co-occurrence lists."""
    shop = Shop(spark, folder)
    cart_lines = get_paid_lines(replace(shop.test, statuses=CART_STATUSES))
    cart_items = cart_lines.selectExpr("order_id", "product_id AS item_id").distinct()
    entries = explode_lists(
        rank_lists(order_stats(shop.train), [cooccurrence()])
    ).where("score > 0")
    return recommend_by_voting(cart_items, "order_id", entries)


def customer_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five new products per customer from the thresholded lists of their purchases."""
    entries = strong_recs(spark, folder).withColumnRenamed("recommended_id", "rec_id")
    return recommend_by_voting(
        get_customer_histories(Shop(spark, folder).train), "customer_id", entries
    )


def category_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend same-category best sellers for products with no co-purchases."""
    shop = Shop(spark, folder)
    return recommend_category_best_sellers(
        order_baskets(shop.train), shop.table("products")
    )


def _train_and_store_models(shop: Shop, models: Sequence[Model]) -> StoredModels:
    return fit(
        shop.train,
        ModelStore(shop.spark, new_output_path(shop.spark, "models")),
        models,
    )
