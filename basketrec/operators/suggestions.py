"""Recommendations for product pages, item sets and products without sales."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from basketrec.operators.baskets import Baskets
from basketrec.operators.counts import best_sellers
from basketrec.operators.evaluation import pack_lists
from basketrec.operators.groups import (
    order_by_score_desc,
    with_row_number,
    skewed_join,
    top_k_per_group,
    with_summary,
)
from basketrec.settings import COLD_START_ID, LIST_LENGTH
from basketrec.sources.scratch import materialize


def make_request_handler(
    serving_table: DataFrame,
    product_col: str = "product_id",
    group_cols: Sequence[str] = (),
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins requests to their product's list, with a cold-start fallback.

    The function adds ``rec_ids`` and ``is_fallback``. If ``serving_table`` combines several tables,
    ``group_cols`` names the additional join keys, such as the model.
    """
    lists = materialize(
        pack_lists(serving_table, *group_cols, rank="rank_item", item="recommended_id")
    )
    is_cold_start = col("item_id") == COLD_START_ID
    product_lists = lists.where(~is_cold_start).selectExpr(
        *group_cols, f"item_id AS {product_col}", "rec_ids AS _own"
    )
    fallback = lists.where(is_cold_start).selectExpr(*group_cols, "rec_ids AS _cold")

    def handle_requests(requests: DataFrame) -> DataFrame:
        matched = requests.join(product_lists, [*group_cols, product_col], "left")
        matched = (
            matched.join(fallback, list(group_cols), "left")
            if group_cols
            else with_summary(matched, fallback)
        )
        return matched.select(
            *requests.columns,
            expr("coalesce(_own, _cold, array()) AS rec_ids"),
            expr("_own IS NULL AS is_fallback"),
        )

    return handle_requests


def recommend_by_voting(
    owner_items: DataFrame, owner_col: str, entries: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend ``k`` new items per owner, such as a cart, by summing scores from its items' lists.

    Args:
        owner_items: Distinct rows of ``owner_col`` and ``item_id``.
        entries: ``(item_id, rec_id, score)``. Each row is one vote, weighted by its score.
    """
    owner_items = materialize(owner_items)
    votes = (
        owner_items.join(entries, "item_id")
        .groupBy(owner_col, "rec_id")
        .agg(F.sum("score").alias("score"), count("*").alias("n_votes"))
        .join(
            owner_items.withColumnRenamed("item_id", "rec_id"),
            [owner_col, "rec_id"],
            "left_anti",
        )
    )
    top_recs = top_k_per_group(votes, [owner_col], order_by_score_desc(), k)
    return top_recs.select(owner_col, "rank", "rec_id", "score", "n_votes")


def cart_completion(
    baskets: Baskets, entries: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute leave-one-out metrics for :func:`recommend_by_voting` per ``cart_size``.

    Votes are summed once per basket, and each case subtracts the held-out item's votes. That lowers
    the scores of at most ``k`` competitors, so the top ``2 * k`` candidates outside the basket
    determine the held-out item's rank, and the cost is linear in basket size.

    Args:
        entries: ``(item_id, rec_id, score)``, at most ``k`` for each item, with positive scores.
    """
    baskets, key = baskets.where("basket_size > 1").stored(), list(baskets.key)
    basket_items = baskets.items(*key, "basket_size")
    in_basket = basket_items.selectExpr(*key, "item_id AS rec_id", "true AS is_inside")
    votes = skewed_join(basket_items, entries, ["item_id"]).join(
        in_basket, [*key, "rec_id"], "left"
    )
    votes = materialize(votes)
    totals = votes.groupBy(*key, "rec_id", "is_inside").agg(
        F.sum("score").alias("score")
    )

    support = totals.where("is_inside").selectExpr(
        *key, "rec_id AS item_id", "score AS support"
    )
    top_candidates = top_k_per_group(
        totals.where("is_inside IS NULL"), key, order_by_score_desc(), 2 * k
    )
    competitors = top_candidates.groupBy(*key).agg(
        expr("collect_list(struct(score, rec_id)) AS rivals")
    )
    held_out_votes = expr(
        "map_from_entries(collect_list(struct(rec_id, score))) AS own"
    )
    cases = basket_items.join(support, [*key, "item_id"], "left")
    cases = cases.join(
        votes.groupBy(*key, "item_id").agg(held_out_votes), [*key, "item_id"], "left"
    )

    net_score = "r.score - coalesce(own[r.rec_id], 0)"
    higher_ranked = f"filter(rivals, r -> {net_score} > support OR {net_score} = support AND r.rec_id > item_id)"
    return (
        skewed_join(cases, competitors, key, "left")
        .selectExpr(
            "basket_size - 1 AS cart_size",
            f"support > 0 OR exists(rivals, r -> {net_score} > 0) AS is_answered",
            f"IF(support > 0, 1 + coalesce(array_size({higher_ranked}), 0), NULL) AS rank",
        )
        .groupBy("cart_size")
        .agg(
            count("*").alias("n_cases"),
            count_if("is_answered").alias("n_answered"),
            expr(f"count_if(rank <= {k}) AS n_hits"),
            expr(f"count_if(rank <= {k}) / count(*) AS hit_rate_at_k"),
            expr(f"avg(IF(rank <= {k}, 1 / rank, 0)) AS mrr_at_k"),
        )
    )


def build_best_seller_lists(
    seeds: DataFrame, items: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Add ``rec_ids`` to ``seeds``: the top ``k`` best sellers, excluding the row's ``item_id``."""
    top_sellers = best_sellers(items, k + 1).agg(
        expr("sort_array(collect_list(struct(rank, item_id))).item_id AS _top")
    )
    rec_ids = expr(f"slice(array_remove(_top, item_id), 1, {k}) AS rec_ids")
    return with_summary(seeds, top_sellers).select(*seeds.columns, rec_ids)


def recommend_unpurchased_best_sellers(
    histories: DataFrame, customers: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` unpurchased items for each of ``customers``, ranked by buyer count.

    A history of n items excludes at most n candidates, so only the top ``n + k`` are considered.
    """
    buyer_counts = histories.groupBy("item_id").agg(count("*").alias("n_buyers"))
    ranked_items = with_row_number(
        buyer_counts, [], order_by_score_desc("n_buyers", "item_id"), "place"
    )
    histories = skewed_join(
        histories, customers.select("customer_id").distinct(), ["customer_id"]
    )
    unpurchased = (
        histories.groupBy("customer_id")
        .agg(count("*").alias("n_bought"))
        .selectExpr("customer_id", f"explode(sequence(1, n_bought + {k})) AS place")
        .join(ranked_items, "place")
        .join(histories, ["customer_id", "item_id"], "left_anti")
    )
    top_recs = top_k_per_group(unpurchased, ["customer_id"], ["place"], k)
    return top_recs.selectExpr("customer_id", "item_id AS rec_id")


def recommend_category_best_sellers(
    baskets: Baskets, products: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend same-category best sellers for each catalog product with no co-purchases."""
    sales = (
        baskets.items("basket_size")
        .groupBy("item_id")
        .agg(count("*").alias("freq"), expr("any(basket_size > 1) AS has_partner"))
    )
    catalog = materialize(get_item_categories(products).join(sales, "item_id", "left"))
    sold_items = catalog.where("freq IS NOT NULL").withColumnRenamed(
        "item_id", "rec_id"
    )
    top_by_category = (
        top_k_per_group(sold_items, ["category"], order_by_score_desc("freq"), k + 1)
        .groupBy("category")
        .agg(expr("sort_array(collect_list(struct(rank, rec_id, freq))) AS top"))
    )
    recs_expr = f"slice(filter(top, e -> e.rec_id != item_id), 1, {k})"
    return (
        catalog.where("has_partner IS NOT TRUE")
        .select("item_id", "category")
        .join(top_by_category, "category")
        .selectExpr("item_id", f"posexplode({recs_expr}) AS (_at, e)")
        .selectExpr("item_id", "_at + 1 AS rank", "e.rec_id", "e.freq")
    )


def get_item_categories(products: DataFrame) -> DataFrame:
    """Return ``(item_id, category)`` for products with a category. Names are not normalized."""
    return products.where("category != ''").selectExpr(
        "product_id AS item_id", "category"
    )
