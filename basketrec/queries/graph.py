"""Queries on the co-purchase and recommendation graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketrec.functions.scores import pmi
from basketrec.operators import graph
from basketrec.operators.baskets import order_baskets
from basketrec.operators.counts import best_sellers, order_stats
from basketrec.operators.serving import serve_models
from basketrec.plans.learning import learn_communities
from basketrec.queries.serving import strong_recs
from basketrec.settings import COLD_START_ID
from basketrec.sources.shop import Shop


def product_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of products linked by repeated, high-similarity co-purchases."""
    return graph.find_product_groups(order_stats(Shop(spark, folder).train))


def product_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect product communities in the co-purchase graph, for use in merchandising."""
    shop = Shop(spark, folder)
    return learn_communities(shop.train, shop.table("products")).rows


def item_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return graph.pagerank(order_baskets(Shop(spark, folder).train))


def random_walk_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Return top-10 recommendations from random walks of up to three hops on high-scoring edges."""
    edges_df = strong_recs(spark, folder).withColumnRenamed("recommended_id", "rec_id")
    return graph.rank_by_random_walk(edges_df)


def click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's hop distance from the 20 best sellers via PMI recommendations.

    The depth is null for unreachable products.
    """
    stats = order_stats(Shop(spark, folder).train)
    recs_df = serve_models(stats, [pmi()]).where(col("item_id") != COLD_START_ID)
    edges_df = recs_df.withColumnRenamed("recommended_id", "rec_id")
    depths_df = graph.compute_link_depths(best_sellers(stats.items, 20), edges_df)
    return stats.items.select("item_id").join(depths_df, "item_id", "left")
