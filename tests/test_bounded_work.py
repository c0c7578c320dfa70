"""Test that shuffle volume, rows written and task sizes stay bounded without changing results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from basketrec.functions.bloom import bloom_semi_join, bloom_anti_join
from basketrec.functions.scores import builtin_models
from basketrec.operators.baskets import CHUNK_SIZE_SETTING, order_baskets
from basketrec.operators.counts import order_stats
from basketrec.operators.embeddings import item_vectors
from basketrec.operators.factors import factorize
from basketrec.operators.graph import pagerank
from basketrec.operators.groups import TASK_ROWS_SETTING
from basketrec.operators.pooling import BasketSums
from basketrec.plans import experiments
from basketrec.queries import (
    graph,
    graph_sql,
    jobs,
    jobs_sql,
    lists,
    lists_sql,
    serving,
    serving_sql,
)
from basketrec.session import prepare
from basketrec.sources import scratch
from basketrec.sources.table_store import Transaction
from tests.made_up_shop import make_dataframe, make_paid_orders
from tests.support import assert_matches_sql, collect_sorted_rows

# Synthetic orders that overlap heavily: 60 products, 480 purchases and 1,770 pairs.
WIDE_ORDERS = [
    [item for item in range(60) if item % 5 != order % 5] for order in range(10)
]


def make_small_task_session(spark, max_rows_per_task):
    """Create a session with the given per-task row limit and automatic broadcast joins disabled."""
    session = prepare(spark.newSession())
    session.conf.set(TASK_ROWS_SETTING, str(max_rows_per_task))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def table_sizes(monkeypatch):
    """Record the row count of each intermediate table."""
    row_counts, original_write = [], scratch._write

    def write_spy(*args):
        df = original_write(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(scratch, "_write", write_spy)
    return row_counts


def test_blockwise_basket_sums_match_dense_matrix_products(spark):
    session = make_small_task_session(spark, 5)
    session.conf.set(CHUNK_SIZE_SETTING, "4")
    baskets = [range(9), *([0, item, item + 1] for item in range(1, 6)), [2]]
    sums = BasketSums(
        order_baskets(make_paid_orders(session, baskets)), 2, "1 / basket_size"
    )
    items = session.range(9).selectExpr("id AS item_id", "id + 1D AS weight")
    vector_col = expr("array(1F, float(item_id))")
    input_vectors = np.c_[np.ones(9), np.arange(9)]
    weights = np.array(
        [[(item + 1) * (item in basket) for item in range(9)] for basket in baskets]
    )
    scaled = weights / np.array([[len(basket)] for basket in baskets])
    assert [
        row[1] for row in collect_sorted_rows(sums.per_basket(items, vector_col))
    ] == (weights @ input_vectors).tolist()
    actual = np.array(
        [row[1] for row in collect_sorted_rows(sums.per_item(items, vector_col, "3D"))]
    )
    assert actual == pytest.approx(
        scaled.T @ scaled @ input_vectors + 3 * input_vectors
    )


def test_item_vectors_do_not_materialize_per_purchase_rows(spark, table_sizes):
    vectors = item_vectors(
        order_baskets(
            make_paid_orders(make_small_task_session(spark, 200), WIDE_ORDERS)
        )
    )
    assert vectors.count() == max(table_sizes) == 60


def test_cross_validation_stores_one_row_per_pair_across_folds(spark, table_sizes):
    baskets = order_baskets(
        make_paid_orders(make_small_task_session(spark, 5000), WIDE_ORDERS)
    )
    metrics = experiments.cross_validate(baskets, builtin_models(["co", "pmi"]))
    assert collect_sorted_rows(metrics.where("model = 'co'"), "n_cases") == [(96,)] * 5
    assert max(table_sizes) == 1770


def count_shuffled_rows(df):
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(plan):
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(plan.plan())
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_backtest_stores_one_row_per_pair_across_quarters(spark, table_sizes):
    baskets = order_baskets(
        make_paid_orders(make_small_task_session(spark, 5000), WIDE_ORDERS)
    )
    dated_baskets = baskets.with_fact(
        "basket_time", expr("make_date(2025, int(order_id), 1)")
    )
    metrics = experiments.backtest(dated_baskets, builtin_models(["co", "pmi"])).where(
        "model = 'co'"
    )
    assert collect_sorted_rows(metrics, "n_train_baskets", "n_cases") == [
        (3, 144),
        (6, 144),
        (9, 48),
    ]
    assert max(table_sizes) == 1770


def test_tuning_shuffles_whole_lists_instead_of_individual_entries(spark):
    orders = make_paid_orders(make_small_task_session(spark, 10_000), WIDE_ORDERS)
    stats = order_stats(orders).stored()
    test_baskets = order_baskets(orders)
    small_grid_rows, large_grid_rows = (
        count_shuffled_rows(
            experiments.tune_hybrid(stats, test_baskets, alphas, [0.7, 1])
        )
        for alphas in ([1], [0.5, 0.6, 0.7, 0.8, 0.9, 1])
    )
    n_extra_entries = 10 * 60 * 5
    assert 0 < large_grid_rows - small_grid_rows < n_extra_entries


@pytest.mark.parametrize("chunk", [1000, 10])
def test_sharded_pagerank_does_not_materialize_pairs(spark, table_sizes, chunk):
    session = make_small_task_session(spark, 200)
    session.conf.set(CHUNK_SIZE_SETTING, str(chunk))
    baskets = [*WIDE_ORDERS, *([0, item] for item in range(50, 70))]
    stored_baskets = order_baskets(make_paid_orders(session, baskets)).stored()
    table_sizes.clear()
    actual = collect_sorted_rows(pagerank(stored_baskets))
    incidence = np.array(
        [[item in basket for item in range(70)] for basket in baskets], dtype=float
    )
    co_counts = incidence.T @ incidence - np.diag(incidence.sum(axis=0))
    expected = np.linalg.solve(
        np.eye(70) - 0.85 * co_counts / co_counts.sum(axis=0), np.ones(70)
    )
    assert [rank for _, rank in actual] == pytest.approx(
        expected / expected.sum(), rel=1e-3
    )
    assert max(table_sizes) <= 70


def test_bloom_joins_avoid_shuffling_most_unmatched_rows(spark):
    session = make_small_task_session(spark, 10**6)
    df = session.range(200_000).selectExpr("nullif(id, 7) AS id")
    keys_df = session.range(10_000)
    matched_df = bloom_semi_join(df, keys_df, ["id"])
    unmatched_df = bloom_anti_join(df, keys_df, ["id"])
    assert (matched_df.count(), unmatched_df.count()) == (9_999, 190_001)
    assert 0 < count_shuffled_rows(matched_df) < 25_000
    assert 0 < count_shuffled_rows(unmatched_df.agg(F.sum("id"))) < 25_000


def test_factorization_does_not_materialize_per_purchase_rows(spark, table_sizes):
    purchases = [
        (customer, item) for customer, items in enumerate(WIDE_ORDERS) for item in items
    ]
    histories = make_dataframe(
        make_small_task_session(spark, 200), purchases, "customer_id long, item_id long"
    )
    factors = factorize(histories, 8)
    customer_factors, item_factors = (
        dict(collect_sorted_rows(df)) for df in (factors.customers, factors.items)
    )
    assert [
        np.dot(customer_factors[c], item_factors[i]) for c, i in purchases
    ] == pytest.approx([1] * 480, abs=1e-3)
    assert max(table_sizes) == 60


def test_candidate_count_lookup_does_not_shuffle_all_pairs(spark):
    session = make_small_task_session(spark, 10**6)
    stats = order_stats(make_paid_orders(session, WIDE_ORDERS)).stored()
    result_df = stats.with_counts(
        make_dataframe(session, [(5, 0), (0, 1)], "item_id long, rec_id long")
    )
    assert collect_sorted_rows(result_df, "item_id", "rec_id", "co_count") == [
        (0, 1, 6),
        (5, 0, 8),
    ]
    assert 0 < count_shuffled_rows(result_df) < 200


@pytest.fixture
def list_files(monkeypatch):
    """Record the files written for recommendation lists, one per task that produced output."""
    files, original_replace = [], Transaction.replace

    def replace_spy(txn, name, df):
        original_replace(txn, name, df)
        if name.startswith("lists/"):
            files.extend(txn.read(name).inputFiles())

    monkeypatch.setattr(Transaction, "replace", replace_spy)
    return files


def test_resumed_refresh_ranks_in_bounded_tasks(spark, odd_shop, list_files):
    result_df = jobs.resume_stopped_refresh(
        make_small_task_session(spark, 128), odd_shop
    )
    assert_matches_sql(result_df, jobs_sql.REFRESH_OUTPUT_COUNTS, odd_shop)
    assert len(list_files) > 8


def assert_correct_and_distributed(spark, data_dir, query, expected_sql):
    """Assert that a low per-task row limit gives correct results using more tasks than the session default."""
    result_df = scratch.materialize(query(make_small_task_session(spark, 24), data_dir))
    assert_matches_sql(result_df, expected_sql, data_dir)
    assert len(result_df.inputFiles()) > 8


def test_hybrid_lists_are_ranked_in_bounded_tasks(spark, odd_shop):
    assert_correct_and_distributed(
        spark, odd_shop, lists.recs_hybrid, lists_sql.HYBRID_LISTS
    )


def test_lift_lists_are_ranked_in_bounded_tasks(spark, odd_shop):
    assert_correct_and_distributed(
        spark, odd_shop, lists.recs_lift, lists_sql.LIFT_LISTS
    )


def test_random_walk_scores_are_aggregated_in_bounded_tasks(spark, odd_shop):
    result_df = scratch.materialize(
        graph.random_walk_recs(make_small_task_session(spark, 128), odd_shop)
    )
    assert_matches_sql(result_df, graph_sql.WALK_LISTS, odd_shop)
    assert len(result_df.inputFiles()) > 8


def test_cosine_lists_are_ranked_in_bounded_tasks(spark, odd_shop):
    assert_correct_and_distributed(
        spark, odd_shop, lists.recs_cosine, lists_sql.COSINE_LISTS
    )


def test_generalized_cosine_lists_are_ranked_in_bounded_tasks(spark, odd_shop):
    query = lists.recs_generalized_cosine
    expected_sql = lists_sql.GENERALIZED_COSINE_LISTS
    assert_correct_and_distributed(spark, odd_shop, query, expected_sql)


def test_entries_above_threshold_are_ranked_in_bounded_tasks(spark, odd_shop):
    assert_correct_and_distributed(
        spark, odd_shop, serving.strong_recs, serving_sql.ENTRIES_ABOVE_THRESHOLD
    )


def test_confident_lists_are_ranked_in_bounded_tasks(spark, odd_shop):
    result_df = lists.confident_top_three(make_small_task_session(spark, 24), odd_shop)
    assert_matches_sql(result_df, lists_sql.CONFIDENT_LISTS, odd_shop)
    assert result_df.rdd.getNumPartitions() > 16


def test_best_model_selection_ranks_in_bounded_tasks(spark, odd_shop, list_files):
    result_df = jobs.refresh_best_model(make_small_task_session(spark, 128), odd_shop)
    assert_matches_sql(result_df, jobs_sql.BEST_MODEL_ROWS, odd_shop)
    assert len(list_files) > 8


def test_model_comparison_ranks_in_bounded_tasks(spark, odd_shop, list_files):
    result_df = jobs.compare_models(make_small_task_session(spark, 128), odd_shop)
    assert_matches_sql(result_df, jobs_sql.MODEL_METRICS, odd_shop)
    assert len(list_files) > 8


def test_tuning_ranks_lists_once_for_all_basket_sizes(spark, table_sizes):
    orders = make_paid_orders(spark, [*WIDE_ORDERS, range(70)])
    stats = order_stats(orders).stored()
    test_baskets = order_baskets(orders)
    table_sizes.clear()
    metrics = experiments.tune_hybrid(stats, test_baskets, [0.5, 1], [0.7, 1])
    assert table_sizes == [4 * 70]
    assert set(metrics.inputFiles()).isdisjoint(stats.pairs.inputFiles())
    assert collect_sorted_rows(metrics, "n_cases") == [(480 + 70,)] * 4
