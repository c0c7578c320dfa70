"""Pair sets too large for one task are counted, joined and stored across partitions."""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from basketrec.functions.scores import builtin_models
from basketrec.operators import counts
from basketrec.operators.baskets import CHUNK_SIZE_SETTING, order_baskets
from basketrec.operators.groups import TASK_ROWS_SETTING
from basketrec.operators.scoring import build_score_catalog
from basketrec.queries import jobs, jobs_sql, lists, lists_sql, serving, serving_sql
from tests.made_up_shop import make_paid_orders
from tests.support import assert_matches_sql, collect_sorted_rows, collect_shuffle_stats
from tests.test_bounded_work import WIDE_ORDERS, make_small_task_session


def check_pairs_and_count_per_task(session):
    """Check pair stats with two hot keys against brute force; return row counts per partition."""
    last_item = 10**6
    baskets = [
        [0, 1, 2, 3, last_item],
        [1, 2, 3],
        *([0, 1 + n % 3000, last_item] for n in range(10_000)),
    ]
    freq = Counter(item for basket in baskets for item in basket)
    co_counts = Counter(
        (a, b) for basket in baskets for a in basket for b in basket if a < b
    )

    pairs = counts.order_stats(make_paid_orders(session, baskets)).pairs
    columns = (
        "item_id",
        "rec_id",
        "co_count",
        "seed_freq",
        "rec_freq",
        "n_baskets",
        "max_freq",
    )
    actual = collect_sorted_rows(
        pairs.select(*columns, spark_partition_id().alias("task"))
    )
    assert [row[:-1] for row in actual] == sorted(
        (a, b, n, freq[a], freq[b], len(baskets), freq[0])
        for (a, b), n in co_counts.items()
    )
    return list(Counter(row[-1] for row in actual).values())


def test_frequency_join_balances_hot_keys_across_partitions(spark):
    partition_sizes = check_pairs_and_count_per_task(
        make_small_task_session(spark, 20_000)
    )
    assert len(partition_sizes) > 1
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / len(partition_sizes)


def test_partitioned_pair_counts_include_bulk_baskets(spark):
    session = make_small_task_session(spark, 20_000)
    session.conf.set(CHUNK_SIZE_SETTING, "4")
    assert sum(check_pairs_and_count_per_task(session)) == 2 * 3000 + 4


def test_pair_count_partitions_are_sized_for_two_copies_of_each_row(spark):
    baskets = order_baskets(
        make_paid_orders(make_small_task_session(spark, 1000), WIDE_ORDERS)
    )
    pairs = counts.count_pairs(baskets)
    n_cooccurrences = 10 * 48 * 47 // 2
    assert sum(n for (n,) in collect_sorted_rows(pairs, "co_count")) == n_cooccurrences
    assert 2 * n_cooccurrences / pairs.rdd.getNumPartitions() <= 1000


def test_pairs_with_equal_counts_are_stored_contiguously(spark):
    orders = make_paid_orders(
        make_small_task_session(spark, 5000), [*WIDE_ORDERS, range(7), range(30)]
    )
    count_cols = ["co_count", "seed_freq", "rec_freq"]
    files = counts.order_stats(orders).stored().pairs.inputFiles()
    file_rows = [
        list(zip(*pq.read_table(f, columns=count_cols).to_pydict().values()))
        for f in files
    ]
    assert sum(map(len, file_rows)) == 1770
    assert [len(list(groupby(rows))) for rows in file_rows] == [
        len(set(rows)) for rows in file_rows
    ]


@pytest.fixture
def check_in_shares(spark, odd_shop, monkeypatch):
    """Check a query against its reference SQL with a multi-partition pair join and hot keys."""
    partition_counts = []
    original_stats = counts.Counts.stats

    def stats_spy(basket_counts):
        stats = original_stats(basket_counts)
        partition_counts.append(stats.pairs.rdd.getNumPartitions())
        return stats

    def check_query(query, sql):
        assert_matches_sql(
            query(make_small_task_session(spark, 200), odd_shop), sql, odd_shop
        )
        assert min(partition_counts) > 1

    monkeypatch.setattr(counts.Counts, "stats", stats_spy)
    monkeypatch.setattr(counts, "_BEST_SELLER_FREQ", 15)
    return check_query


def test_cosine_lists_with_partitioned_pairs(check_in_shares):
    check_in_shares(lists.recs_cosine, lists_sql.COSINE_LISTS)


def test_generalized_cosine_lists_with_partitioned_pairs(check_in_shares):
    check_in_shares(lists.recs_generalized_cosine, lists_sql.GENERALIZED_COSINE_LISTS)


def test_entries_above_threshold_with_partitioned_pairs(check_in_shares):
    check_in_shares(serving.strong_recs, serving_sql.ENTRIES_ABOVE_THRESHOLD)


def test_confident_lists_with_partitioned_pairs(check_in_shares):
    check_in_shares(lists.confident_top_three, lists_sql.CONFIDENT_LISTS)


def test_best_model_with_partitioned_pairs(check_in_shares):
    check_in_shares(jobs.refresh_best_model, jobs_sql.BEST_MODEL_ROWS)


def test_model_metrics_with_partitioned_pairs(check_in_shares):
    check_in_shares(jobs.compare_models, jobs_sql.MODEL_METRICS)


def test_large_catalog_shuffles_score_sums_once_per_item_and_direction(spark):
    session = make_small_task_session(spark, 200)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    stats = counts.order_stats(make_paid_orders(session, WIDE_ORDERS)).stored()
    shuffle_stats = collect_shuffle_stats(build_score_catalog(stats, builtin_models()))
    assert (
        60
        <= sum(n_rows for columns, n_rows in shuffle_stats if "sum" in columns)
        <= 2 * 60
    )


@pytest.mark.parametrize("chunk", [1000, 50])
def test_score_mass_matches_across_aggregation_strategies(spark, monkeypatch, chunk):
    monkeypatch.setattr(counts, "_BEST_SELLER_FREQ", 10)
    session = make_small_task_session(spark, 10**6)
    session.conf.set(CHUNK_SIZE_SETTING, str(chunk))
    orders = make_paid_orders(session, [*WIDE_ORDERS, range(70), range(7), [99]])
    stats = counts.order_stats(orders).stored()
    models = builtin_models(["co", "hybrid"])
    expected = collect_sorted_rows(build_score_catalog(stats, models))
    session.conf.set(TASK_ROWS_SETTING, "140")
    assert len(expected) == 2 * 71
    assert collect_sorted_rows(build_score_catalog(stats, models)) == expected
