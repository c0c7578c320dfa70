"""Compare every exact query with its brute-force DuckDB reference SQL on several datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from basketrec.queries import (
    baskets,
    baskets_sql,
    evaluation,
    evaluation_sql,
    graph,
    graph_sql,
    intake,
    intake_sql,
    jobs,
    jobs_sql,
    lists,
    lists_sql,
    patterns,
    patterns_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, open_tables

SQL_BY_QUERY = {
    jobs.train_all_models: jobs_sql.ALL_LISTS,
    jobs.training_report: jobs_sql.TRAINING_REPORT,
    jobs.retrain_one_model: jobs_sql.LISTS_AFTER_RETRAINING,
    jobs.save_lists: jobs_sql.LIST_ARRAYS,
    jobs.save_scores: jobs_sql.CATALOGS,
    jobs.load_model: jobs_sql.VARIANT_LISTS,
    jobs.compare_models: jobs_sql.MODEL_METRICS,
    jobs.export_sql: jobs_sql.EXPORTED_ROWS,
    jobs.serving_from_mapped_source: jobs_sql.MAPPED_SOURCE_ROWS,
    jobs.publish_table: jobs_sql.PUBLISHED_COSINE_ROWS,
    jobs.guarded_publish: jobs_sql.PUBLISH_ATTEMPTS,
    jobs.refresh_best_model: jobs_sql.BEST_MODEL_ROWS,
    jobs.resume_stopped_refresh: jobs_sql.REFRESH_OUTPUT_COUNTS,
    intake.read_order_tables: intake_sql.TABLE_PROFILES,
    intake.rejected_lines: intake_sql.REJECTED_LINES,
    intake.ingest_line_dump: intake_sql.PARSED_DUMP,
    intake.merge_order_changes: intake_sql.MERGED_LINES,
    intake.update_pair_counts: intake_sql.CHANGED_PAIR_COUNTS,
    intake.sync_serving_table: intake_sql.SERVING_CHANGES,
    baskets.valid_lines: baskets_sql.VALID_LINES,
    baskets.lines_with_status: baskets_sql.PAID_LINES,
    baskets.order_lines: baskets_sql.ORDER_LINES,
    baskets.lines_since: baskets_sql.HOLDOUT_LINES,
    baskets.basket_items: baskets_sql.BASKET_ITEMS,
    baskets.pair_counts: baskets_sql.PAIR_COUNTS,
    baskets.item_frequency: baskets_sql.ITEM_FREQUENCY,
    baskets.item_popularity: baskets_sql.ITEM_POPULARITY,
    baskets.basket_size_profile: baskets_sql.SIZE_PROFILE,
    baskets.attached_revenue: baskets_sql.ATTACHED_REVENUE,
    baskets.train_test_overlap: baskets_sql.HOLDOUT_OVERLAP,
    lists.recs_cooccurrence: lists_sql.COOCCURRENCE_LISTS,
    lists.recs_cosine: lists_sql.COSINE_LISTS,
    lists.recs_generalized_cosine: lists_sql.GENERALIZED_COSINE_LISTS,
    lists.recs_lift: lists_sql.LIFT_LISTS,
    lists.recs_pmi: lists_sql.PMI_LISTS,
    lists.recs_hybrid: lists_sql.HYBRID_LISTS,
    lists.confident_top_three: lists_sql.CONFIDENT_LISTS,
    lists.top_k_custom_score: lists_sql.JACCARD_LISTS,
    lists.in_stock_recs: lists_sql.IN_STOCK_LISTS,
    lists.recs_by_country: lists_sql.COUNTRY_LISTS,
    lists.recs_viewed_together: lists_sql.SESSION_LISTS,
    serving.stored_scores: serving_sql.STORED_SCORES,
    serving.lookup_stored_scores: serving_sql.LINK_SCORES,
    serving.score_mass: serving_sql.SCORE_MASS,
    serving.strong_recs: serving_sql.ENTRIES_ABOVE_THRESHOLD,
    serving.backfilled_recs: serving_sql.BACKFILLED_LISTS,
    serving.global_fallback: serving_sql.COLD_START_LISTS,
    serving.serving_table: serving_sql.SERVING_ROWS,
    serving.serving_by_ranking_score: serving_sql.ROWS_BY_RANKING_SCORE,
    serving.serve_curated_lists: serving_sql.SERVED_LINKS,
    serving.cart_recs: serving_sql.CART_SUGGESTIONS,
    serving.customer_recs: serving_sql.CUSTOMER_SUGGESTIONS,
    serving.category_fallback: serving_sql.CATEGORY_BEST_SELLERS,
    evaluation.eval_cases: evaluation_sql.CASES,
    evaluation.eval_matches: evaluation_sql.MATCHES,
    evaluation.hit_rate_by_truth_size: evaluation_sql.HIT_RATE_BY_TRUTH_SIZE,
    evaluation.recall_by_truth_size: evaluation_sql.RECALL_BY_TRUTH_SIZE,
    evaluation.precision_by_truth_size: evaluation_sql.PRECISION_BY_TRUTH_SIZE,
    evaluation.map_by_truth_size: evaluation_sql.MAP_BY_TRUTH_SIZE,
    evaluation.metric_intervals: evaluation_sql.METRIC_INTERVALS,
    evaluation.items_without_recs: evaluation_sql.UNCOVERED_ITEMS,
    evaluation.metrics_by_k: evaluation_sql.METRICS_BY_LENGTH,
    evaluation.metrics_by_seed_frequency: evaluation_sql.METRICS_BY_BAND,
    evaluation.evaluate_served_lists: evaluation_sql.SERVED_METRICS,
    evaluation.evaluate_baselines: evaluation_sql.BASELINE_METRICS,
    evaluation.rolling_backtest: evaluation_sql.QUARTERLY_METRICS,
    evaluation.cross_validate_models: evaluation_sql.FOLD_METRICS,
    evaluation.tune_alpha_lambda: evaluation_sql.HYBRID_SETTINGS,
    evaluation.gate_threshold_sweep: evaluation_sql.METRICS_BY_THRESHOLD,
    evaluation.model_agreement: evaluation_sql.LIST_AGREEMENT,
    evaluation.catalog_exposure: evaluation_sql.EXPOSURE,
    evaluation.evaluate_cart_completion: evaluation_sql.CART_COMPLETION,
    evaluation.view_conversions: evaluation_sql.CONVERSIONS,
    patterns.recs_time_decay: patterns_sql.DECAYED_LISTS,
    patterns.recs_bought_next: patterns_sql.NEXT_ORDER_LISTS,
    patterns.product_substitutes: patterns_sql.SUBSTITUTES,
    patterns.significant_pairs: patterns_sql.SIGNIFICANT_PAIRS,
    patterns.trending_pairs: patterns_sql.PAIR_TRENDS,
    patterns.category_affinity: patterns_sql.CATEGORY_PAIRS,
    patterns.frequent_bundles: patterns_sql.BUNDLES,
    patterns.association_rules: patterns_sql.RULES,
    graph.product_groups: graph_sql.PRODUCT_GROUPS,
    graph.random_walk_recs: graph_sql.WALK_LISTS,
    graph.click_depth: graph_sql.CLICK_DEPTHS,
    streams.stream_order_lines: streams_sql.ORDER_LINES,
    streams.stream_pair_counts: streams_sql.PAIR_COUNTS,
    streams.stream_best_sellers: streams_sql.BEST_SELLERS,
    streams.stream_daily_metrics: streams_sql.DAILY_METRICS,
    streams.stream_serving_refresh: streams_sql.REFRESHED_ROWS,
    streams.stream_serve_views: streams_sql.VIEW_RESPONSES,
}

# Together, these queries cover every operator with special handling for split and bulk baskets.
SPLIT_BASKET_QUERIES = [
    jobs.training_report,
    jobs.refresh_best_model,
    intake.update_pair_counts,
    baskets.pair_counts,
    baskets.basket_size_profile,
    baskets.train_test_overlap,
    lists.top_k_custom_score,
    lists.in_stock_recs,
    lists.recs_by_country,
    lists.recs_viewed_together,
    serving.stored_scores,
    serving.lookup_stored_scores,
    serving.score_mass,
    serving.serving_table,
    evaluation.eval_cases,
    evaluation.eval_matches,
    evaluation.cross_validate_models,
    evaluation.evaluate_cart_completion,
    patterns.recs_time_decay,
    patterns.recs_bought_next,
    patterns.significant_pairs,
    patterns.trending_pairs,
    patterns.category_affinity,
    patterns.frequent_bundles,
    graph.product_groups,
    streams.stream_daily_metrics,
]

CASES = [(shop, query) for shop in ("odd", "sample", "empty") for query in SQL_BY_QUERY]
CASES += [("split", query) for query in SPLIT_BASKET_QUERIES]


@pytest.fixture(scope="module")
def results(request, spark, splitting_spark, odd_shop, sample_shop, empty_shop):
    """Yield an (actual, expected) future per selected case. Jobs are tiny, so run concurrently."""
    data_dirs = {
        "odd": odd_shop,
        "split": odd_shop,
        "sample": sample_shop,
        "empty": empty_shop,
    }

    def run_case(shop, query):
        actual = query(
            splitting_spark if shop == "split" else spark, data_dirs[shop]
        ).toArrow()
        with open_tables(data_dirs[shop]) as connection:
            return actual, connection.sql(SQL_BY_QUERY[query]).to_arrow_table()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["shop"], case["query"]): pool.submit(run_case, **case)
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("shop", "query"), CASES)
def test_query_matches_brute_force(results, shop, query):
    assert_same_rows(*results[shop, query].result())
