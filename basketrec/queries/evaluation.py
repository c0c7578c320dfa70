"""Queries for model evaluation, metric breakdowns and hyperparameter tuning."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, array_size, avg, col, count

from basketrec.functions.metrics import case_metrics
from basketrec.functions.scores import builtin_models, cooccurrence
from basketrec.operators import audits
from basketrec.operators.baskets import (
    Baskets,
    dated_baskets,
    holdout_baskets,
    order_baskets,
    sliced_baskets,
)
from basketrec.operators.counts import PairStats, count_items, order_stats
from basketrec.operators.evaluation import (
    cases_with_truth,
    clustered_confidence_intervals,
    match_cases,
    find_uncovered_items,
)
from basketrec.operators.orders import get_paid_lines
from basketrec.operators.ranking import select_rec_ids, explode_lists, rank_lists
from basketrec.operators.serving import serve_models
from basketrec.operators.suggestions import cart_completion, make_request_handler
from basketrec.plans import experiments
from basketrec.session import run_concurrently
from basketrec.settings import COLD_START_ID, LIST_LENGTH, MODEL_NAMES
from basketrec.sources.scratch import materialize
from basketrec.sources.shop import OrderTables, Shop


def eval_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Build cases with each test order item as the seed and the other items as ground truth."""
    return cases_with_truth(order_baskets(Shop(spark, folder).test))


def eval_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-case hits and metrics for the co-occurrence model."""
    stats, test = _load_train_and_test(spark, folder, order_baskets)
    lists_df = materialize(select_rec_ids(rank_lists(stats, [cooccurrence()])))
    metrics = case_metrics(LIST_LENGTH)
    return match_cases(test, lists_df).select(
        "order_id",
        "item_id",
        "truth_size",
        array_size("hit_ranks").alias("n_hits"),
        array_min("hit_ranks").alias("first_hit_rank"),
        metrics["recall_at_k"].alias("recall_at_k"),
        metrics["precision_at_k"].alias("precision_at_k"),
        metrics["map_at_k"].alias("average_precision"),
    )


def hit_rate_by_truth_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holdout hit rate by model and ground truth size."""
    return _aggregate_by_truth_size(spark, folder, "hit_rate_at_k")


def recall_by_truth_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean holdout recall@k by model and ground truth size."""
    return _aggregate_by_truth_size(spark, folder, "recall_at_k")


def precision_by_truth_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean holdout precision@k by model and ground truth size."""
    return _aggregate_by_truth_size(spark, folder, "precision_at_k")


def map_by_truth_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holdout mean average precision by model and ground truth size."""
    return _aggregate_by_truth_size(spark, folder, "map_at_k")


def metric_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout metrics with 95% confidence intervals robust to within-order correlation."""
    return clustered_confidence_intervals(
        _match_holdout_cases(spark, folder), MODEL_NAMES, LIST_LENGTH
    )


def items_without_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training and test products that have no recommendations, per model."""
    shop = Shop(spark, folder)
    stats = order_stats(shop.train)
    test_items_df = get_paid_lines(shop.test).selectExpr(
        "'test' AS source", "product_id AS item_id"
    )
    items_df = stats.items.selectExpr("'train' AS source", "item_id").union(
        test_items_df.distinct()
    )
    return find_uncovered_items(
        items_df, rank_lists(stats, builtin_models(), k=1), MODEL_NAMES
    )


def metrics_by_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout metrics for k = 1, 3, 5, 10 and 20."""
    stats, test = _load_train_and_test(spark, folder, holdout_baskets)
    return experiments.sweep_list_length(
        stats, test, builtin_models(), [1, 3, 5, 10, 20]
    )


def metrics_by_seed_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics on all test orders, bucketed by the seed item's training frequency."""
    stats, test = _load_train_and_test(spark, folder, order_baskets)
    return experiments.evaluate_by_seed_frequency(stats, test, builtin_models())


def evaluate_served_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate with backfill and cold-start fallback, so all models cover the same cases."""
    stats, test = _load_train_and_test(spark, folder, sliced_baskets)
    return experiments.evaluate_served(
        serve_models(stats, builtin_models()), MODEL_NAMES, test
    )


def evaluate_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the best-seller and curated-link baselines."""
    shop = Shop(spark, folder)
    items_df = count_items(order_baskets(shop.train))
    links_df = shop.table("curated_links")
    return experiments.evaluate_baselines(items_df, links_df, sliced_baskets(shop.test))


def rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest on each quarter of the training orders, training on all preceding quarters."""
    return experiments.backtest(
        dated_baskets(Shop(spark, folder).train), builtin_models()
    )


def cross_validate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Run five-fold cross-validation on the training orders and return metrics per fold."""
    return experiments.cross_validate(
        order_baskets(Shop(spark, folder).train), builtin_models()
    )


def tune_alpha_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """Grid search the hybrid model's alpha and lambda on the holdout set, flagging the best."""
    stats, test = _load_train_and_test(spark, folder, holdout_baskets)
    return experiments.tune_hybrid(
        stats, test, alphas=[0.5, 0.75, 0.95, 1], lams=[0.7, 0.8, 1]
    )


def gate_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return coverage and holdout metrics for score thresholds from 0 to 2."""
    stats, test = _load_train_and_test(spark, folder, holdout_baskets)
    return experiments.sweep_score_threshold(
        stats, test, builtin_models(), [0, 0.05, 0.1, 0.2, 0.5, 2]
    )


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure recommendation overlap for each model pair, to gauge the impact of switching."""
    lists_df = rank_lists(order_stats(Shop(spark, folder).train), builtin_models())
    return audits.list_agreement(select_rec_ids(lists_df), MODEL_NAMES)


def catalog_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's catalog coverage and exposure concentration."""
    stats = order_stats(Shop(spark, folder).train)
    recs_df = serve_models(stats, builtin_models()).where(
        col("item_id") != COLD_START_ID
    )
    return audits.exposure_spread(recs_df, stats.items, MODEL_NAMES)


def evaluate_cart_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Run leave-one-out evaluation of the top five cart recommendations on holdout orders."""
    stats, test = _load_train_and_test(spark, folder, holdout_baskets)
    recs_df = explode_lists(rank_lists(stats, [cooccurrence()])).where("score > 0")
    return cart_completion(test, recs_df.drop("rank"))


def view_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Return conversion rates of product page recommendations in a 24-hour attribution window."""
    shop = Shop(spark, folder)
    views_df = shop.table("page_views").select(
        "view_id", "customer_id", "product_id", "viewed_at"
    )
    handle_requests = make_request_handler(
        serve_models(order_stats(shop.train), [cooccurrence()])
    )
    return audits.attribute_conversions(
        handle_requests(views_df.distinct()), get_paid_lines(shop.test)
    )


def _load_train_and_test(
    spark: SparkSession, folder: str, to_baskets: Callable[[OrderTables], Baskets]
) -> tuple[PairStats, Baskets]:
    shop = Shop(spark, folder)
    tasks = lambda: order_stats(shop.train), lambda: to_baskets(shop.test).stored()
    return run_concurrently(spark, *tasks)


def _match_holdout_cases(spark: SparkSession, folder: str) -> DataFrame:
    stats, test = _load_train_and_test(spark, folder, holdout_baskets)
    return match_cases(
        test, materialize(select_rec_ids(rank_lists(stats, builtin_models())))
    )


def _aggregate_by_truth_size(
    spark: SparkSession, folder: str, metric: str
) -> DataFrame:
    mean_expr = avg(case_metrics(LIST_LENGTH)[metric]).alias(metric)
    grouped_cases = _match_holdout_cases(spark, folder).groupBy("model", "truth_size")
    return grouped_cases.agg(count("*").alias("n_cases"), mean_expr)
