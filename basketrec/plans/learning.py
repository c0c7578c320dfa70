"""Jobs that fit model parameters, save them to the model store and report quality metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from basketrec.functions.scores import as_column, builtin_models, cosine
from basketrec.functions.times import TimestampLike
from basketrec.operators.baskets import holdout_baskets, order_baskets
from basketrec.operators.blend import fit_blend, with_model_scores
from basketrec.operators.communities import (
    build_cosine_edges,
    find_communities,
    modularity,
)
from basketrec.operators.counts import compute_basket_counts, order_stats
from basketrec.operators.embeddings import item_vectors, find_nearest_items
from basketrec.operators.evaluation import average_matches, match_cases, pack_lists
from basketrec.operators.factors import Factors, factorize, recommend_new_items
from basketrec.operators.groups import (
    order_by_score_desc,
    build_label_grid,
    top_k_per_group,
)
from basketrec.operators.orders import get_customer_histories, get_lines_since
from basketrec.operators.ranking import LIST_COLUMNS, explode_lists, rank_lists
from basketrec.operators.suggestions import recommend_unpurchased_best_sellers
from basketrec.settings import CUTOFF, DEFAULT_MODEL, LIST_LENGTH, MODEL_NAMES
from basketrec.sources.model_store import ModelStore
from basketrec.sources.scratch import materialize
from basketrec.sources.shop import OrderTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluatedResult:
    """A job's output ``rows``, their ``quality`` metric, and the same metric for a ``baseline``."""

    rows: DataFrame
    quality: float | None
    baseline: float | None


def learn_item_neighbours(
    orders: OrderTables, store: ModelStore, size: int = 64, k: int = LIST_LENGTH
) -> DataFrame:
    """Save ``item_vectors`` for all co-purchased items and return their ``k`` nearest neighbours."""
    baskets = order_baskets(orders).stored()
    [vectors] = store.save_learned({"item_vectors": item_vectors(baskets, size)})
    # An item's top co-purchased items are likely neighbours, so include them as search candidates.
    weight = as_column(cosine().ranking.together).alias("weight")
    edges = (
        compute_basket_counts(baskets)
        .stats()
        .listed_partners()
        .select("item_id", "rec_id", weight)
    )
    candidates = top_k_per_group(
        edges, ["item_id"], order_by_score_desc("weight"), 2 * k
    )
    return find_nearest_items(vectors, size, candidates, k)


def learn_customer_lists(
    train_orders: OrderTables,
    test_orders: OrderTables,
    store: ModelStore,
    size: int = 32,
    k: int = LIST_LENGTH,
    since: TimestampLike = CUTOFF,
) -> EvaluatedResult:
    """Save ``customer_factors`` and ``item_factors``, and recommend ``k`` new items per customer.

    Quality is the number of recommendations purchased since the cutoff. The baseline recommends
    best sellers that the customer has not purchased. Test orders never leak into the lists.
    """
    histories = materialize(get_customer_histories(train_orders))
    fitted = factorize(histories, size)
    tables = {"customer_factors": fitted.customers, "item_factors": fitted.items}
    factors = Factors(*store.save_learned(tables))
    recommendations = materialize(recommend_new_items(factors, histories, k))

    holdout = materialize(
        get_lines_since(test_orders, since).selectExpr(
            "customer_id", "product_id AS rec_id"
        )
    )
    hits, baseline_hits = (
        df.join(holdout, holdout.columns, "left_semi").count()
        for df in (
            recommendations,
            recommend_unpurchased_best_sellers(histories, holdout, k),
        )
    )
    log.info(
        "suggestions bought later: %d by factors, %d by best sellers",
        hits,
        baseline_hits,
    )
    return EvaluatedResult(recommendations, hits, baseline_hits)


def learn_score_blend(
    train_orders: OrderTables,
    test_orders: OrderTables,
    store: ModelStore,
    k: int = LIST_LENGTH,
    since: TimestampLike = CUTOFF,
) -> EvaluatedResult:
    """Fit and save a ``score_blend`` of the six models, then re-rank the union of their lists.

    The blend is fitted on even order ids since the cutoff. Quality is the MAP on odd order ids.
    The baseline is the MAP of the co-occurrence lists, which cover the same seeds.
    """
    models = builtin_models()
    stats = order_stats(train_orders).stored()
    lists = materialize(explode_lists(rank_lists(stats, models, k), "model"))
    baseline_lists = lists.where(col("model") == DEFAULT_MODEL)
    pairs = (
        lists.join(baseline_lists, "item_id", "left_semi")
        .select("item_id", "rec_id")
        .distinct()
    )
    candidates = materialize(with_model_scores(pairs, stats, models))

    holdout = holdout_baskets(test_orders, since).stored()
    is_even = col("order_id") % 2 == 0
    blend = fit_blend(candidates, MODEL_NAMES, holdout.where(is_even))
    store.save_learned({"score_blend": blend.as_table(store.spark)})
    scored = candidates.withColumn("score", blend.chance())
    blended = top_k_per_group(scored, ["item_id"], order_by_score_desc(), k).select(
        *LIST_COLUMNS
    )

    eval_lists = pack_lists(
        baseline_lists.unionByName(blended.withColumn("model", lit("blend"))), "model"
    )
    grid = build_label_grid(store.spark, model=["blend", DEFAULT_MODEL])
    metrics = average_matches(
        match_cases(holdout.where(~is_even), eval_lists), grid, ["model"], k
    )
    map_by_model = dict(metrics.select("model", "map_at_k").collect())
    log.info("held-out MAP: %s", map_by_model)
    return EvaluatedResult(blended, map_by_model["blend"], map_by_model[DEFAULT_MODEL])


def learn_communities(orders: OrderTables, products: DataFrame) -> EvaluatedResult:
    """Detect item communities using only the co-purchase graph.

    Quality is their modularity. The baseline is the modularity of the shop's categories.
    """
    stats = order_stats(orders)
    edges = build_cosine_edges(stats)
    communities = find_communities(stats.items, edges)
    categories = products.selectExpr("product_id AS item_id", "category AS community")
    community_modularity = modularity(
        edges, communities.withColumnRenamed("community_id", "community")
    )
    category_modularity = modularity(
        edges, stats.items.join(categories, "item_id", "left")
    )
    log.info(
        "modularity: %s by communities, %s by categories",
        community_modularity,
        category_modularity,
    )
    return EvaluatedResult(communities, community_modularity, category_modularity)
