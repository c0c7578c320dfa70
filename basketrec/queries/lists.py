"""Top-k product recommendations for each model, with filtered and segmented variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from basketrec.functions import scores
from basketrec.operators.baskets import order_baskets
from basketrec.operators.counts import compute_basket_counts, order_stats
from basketrec.operators.ranking import explode_lists, rank_lists
from basketrec.operators.temporal import build_session_baskets
from basketrec.settings import LIST_LENGTH, MIN_SCORE
from basketrec.sources.shop import Shop


def recs_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five recommendations per product by co-occurrence count."""
    return _lists(spark, folder, scores.cooccurrence())


def recs_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five recommendations per product by cosine similarity."""
    return _lists(spark, folder, scores.cosine())


def recs_generalized_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five per product by generalized cosine, weighted towards confidence."""
    return _lists(spark, folder, scores.generalized_cosine())


def recs_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five recommendations per product by lift."""
    return _lists(spark, folder, scores.lift())


def recs_pmi(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five recommendations per product by pointwise mutual information."""
    return _lists(spark, folder, scores.pmi())


def recs_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five per product by a blend of generalized cosine and popularity."""
    return _lists(spark, folder, scores.hybrid())


def confident_top_three(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three by confidence for products whose highest confidence exceeds 0.5."""
    return _lists(spark, folder, scores.generalized_cosine(alpha=1), k=3, min_score=0.5)


def top_k_custom_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten per product using Jaccard similarity as a custom scoring formula."""
    jaccard = scores.custom_model(
        "jaccard", "co_count / (seed_freq + rec_freq - co_count)"
    )
    return _lists(spark, folder, jaccard, k=10)


def in_stock_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Return cosine recommendations, filtering to in-stock candidates before taking the top k."""
    shop = Shop(spark, folder)
    in_stock = shop.table("products").where("stock_status = 'instock'")
    eligible = in_stock.selectExpr("product_id AS rec_id")
    lists = rank_lists(order_stats(shop.train), [scores.cosine()], eligible=eligible)
    return explode_lists(lists)


def recs_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Train one cosine model per country in a single pass and return the recommendations."""
    baskets = order_baskets(Shop(spark, folder).train, "country")
    baskets = baskets.with_fact(
        "country", expr("IF(country != '', country, 'unknown')")
    )
    lists = rank_lists(
        compute_basket_counts(baskets, "country").stats(), [scores.cosine()]
    )
    return explode_lists(lists, "country")


def recs_viewed_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return cosine recommendations from browsing sessions, which also cover unsold products."""
    sessions = build_session_baskets(Shop(spark, folder).table("page_views"))
    return explode_lists(
        rank_lists(compute_basket_counts(sessions).stats(), [scores.cosine()])
    )


def _lists(
    spark: SparkSession,
    folder: str,
    model: scores.Model,
    k: int = LIST_LENGTH,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    stats = order_stats(Shop(spark, folder).train)
    return explode_lists(rank_lists(stats, [model], k, min_score))
