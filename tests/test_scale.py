"""Scalability tests for bounded row sizes, skew handling and efficient query plans."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit, spark_partition_id

from basketrec.functions.scores import cooccurrence
from basketrec.operators import itemsets
from basketrec.operators.baskets import order_baskets
from basketrec.operators.changes import compute_count_deltas
from basketrec.operators.counts import compute_basket_counts
from basketrec.operators.evaluation import match_cases
from basketrec.operators.groups import with_row_number, skewed_join
from basketrec.operators.pairs import generate_cross_basket_pairs, generate_basket_pairs
from basketrec.operators.sketches import estimate_score_quantiles, find_similar_items
from basketrec.operators.temporal import build_next_order_lists
from basketrec.queries import (
    baskets,
    evaluation,
    lists,
    patterns,
    patterns_sql,
    serving,
)
from basketrec.session import prepare, run_concurrently
from basketrec.settings import PAID_STATUS
from basketrec.sources.schemas import HEADERS
from basketrec.sources.scratch import materialize
from basketrec.sources.shop import OrderTables
from tests.made_up_shop import AT_CUTOFF, make_dataframe, make_paid_orders
from tests.support import assert_matches_sql, collect_sorted_rows

small_orders = st.dictionaries(
    st.integers(0, 3), st.sets(st.integers(0, 12), min_size=1)
)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def written_by_packing(monkeypatch):
    """Capture the DataFrames that basket packing materializes, since that truncates lineage."""
    captured_dfs = []

    def materialize_spy(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr("basketrec.operators.baskets.materialize", materialize_spy)
    return captured_dfs


def test_lines_are_scanned_once_and_limited_before_shuffle(
    spark, sample_shop, capsys, written_by_packing
):
    counts_df = baskets.pair_counts(spark, sample_shop)
    plans = "".join(
        get_query_plan(df, capsys) for df in (*written_by_packing, counts_df)
    )
    assert plans.count("ReadSchema: struct<order_id:bigint,product_id") == 1
    assert "row_number(), 1000, Partial" in plans


def test_cooccurrence_ranking_skips_frequency_join(spark, sample_shop, capsys):
    assert "seed_freq" in get_query_plan(lists.recs_cosine(spark, sample_shop), capsys)
    assert "_freq" not in get_query_plan(
        lists.recs_cooccurrence(spark, sample_shop), capsys
    )


def test_match_cases_is_consistent_across_basket_sizes(spark):
    orders = [range(size) for size in (2, 64, 65, 999, 1000, 1001)]
    recs = {0: [1000, 0, 64, 1], 64: [998, 999], 1: [5000]}
    recs_df = make_dataframe(
        spark, list(recs.items()), "item_id long, rec_ids array<long>"
    )
    matches = match_cases(
        order_baskets(make_paid_orders(spark, orders)), recs_df, keep_skipped=True
    )

    def get_hit_ranks(seed, items):
        return [
            rank
            for rank, rec in enumerate(recs[seed], 1)
            if rec in items and rec != seed
        ]

    assert collect_sorted_rows(
        matches, "order_id", "item_id", "truth_size", "hit_ranks"
    ) == [
        (
            order,
            seed,
            len(items) - 1,
            get_hit_ranks(seed, items) if seed in recs else None,
        )
        for order, items in enumerate(orders, 1)
        for seed in items
    ]


def test_basket_rows_do_not_exceed_chunk_size(splitting_spark):
    packed = order_baskets(
        make_paid_orders(splitting_spark, [range(10), [7] * 50, [1, 2]])
    )
    assert collect_sorted_rows(
        packed.chunks, "order_id", "chunk", "items", "basket_size", "n_chunks"
    ) == [
        (1, 0, [0, 1, 2, 3], 10, 3),
        (1, 1, [4, 5, 6, 7], 10, 3),
        (1, 2, [8, 9], 10, 3),
        (2, 0, [7], 1, 1),
        (3, 0, [1, 2], 2, 1),
    ]


def test_large_unpaid_order_does_not_trigger_basket_splitting(splitting_spark):
    orders = make_paid_orders(splitting_spark, [range(10), [1, 2]])
    packed = order_baskets(
        OrderTables(orders.lines, orders.headers.where("order_id = 2"))
    )
    assert not packed.is_split
    assert collect_sorted_rows(packed.chunks, "items") == [([1, 2],)]


def test_large_basket_pairs_are_complete_and_balanced_across_partitions(
    splitting_spark,
):
    pairs = generate_basket_pairs(
        order_baskets(make_paid_orders(splitting_spark, [range(101)]))
    )
    rows = collect_sorted_rows(pairs.withColumn("task", spark_partition_id()))
    assert [row[:2] for row in rows] == list(combinations(range(101), 2))
    rows_per_partition = len(rows) / splitting_spark.sparkContext.defaultParallelism
    assert max(Counter(row[2] for row in rows).values()) < 2 * rows_per_partition + 200


def test_pairs_across_split_baskets_are_complete(splitting_spark):
    left = order_baskets(make_paid_orders(splitting_spark, [range(9)]))
    right = order_baskets(make_paid_orders(splitting_spark, [range(5, 18), [99]]))
    assert collect_sorted_rows(
        generate_cross_basket_pairs(left, right, ["order_id"])
    ) == list(product(range(9), range(5, 18)))


def test_bulk_orders_avoid_quadratic_pair_explosion(spark):
    size = 100_000
    lines = spark.range(2 * size).selectExpr(
        f"id DIV {size} AS order_id", f"id % {size} AS product_id", "1 AS product_qty"
    )
    headers = make_dataframe(
        spark, [(order, 7, PAID_STATUS, AT_CUTOFF) for order in (0, 1)], HEADERS
    )
    orders = OrderTables(lines.withColumn("date_created", lit(AT_CUTOFF)), headers)
    packed = order_baskets(orders, "customer_id", "date_created").stored()

    rec_counts = (
        build_next_order_lists(packed, k=2).groupBy("rec_id", "n_transitions").count()
    )
    max_id = size - 1
    assert collect_sorted_rows(rec_counts) == [
        (max_id - 2, 1, 2),
        (max_id - 1, 1, max_id),
        (max_id, 1, max_id),
    ]
    stats = compute_basket_counts(packed).stats()
    assert collect_sorted_rows(stats.count_profiles(), "co_count", "n_pairs") == [
        (2, size * (size - 1))
    ]
    assert collect_sorted_rows(
        estimate_score_quantiles(stats, [cooccurrence()], [50])
    ) == [("co", 50, 2)]
    assert find_similar_items(packed, min_cosine=1.1).isEmpty()


def test_bundles_are_exact_when_filter_is_saturated(spark, odd_shop, monkeypatch):
    monkeypatch.setattr(itemsets, "_MAX_FILTER_WORDS", 1)
    assert_matches_sql(
        patterns.frequent_bundles(spark, odd_shop), patterns_sql.BUNDLES, odd_shop
    )


def test_row_numbering_splits_skewed_group_across_partitions(spark):
    session = prepare(spark.newSession())
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [("hot", i) for i in range(3000)] + [(str(i % 7), i) for i in range(70)]
    unsorted_df = make_dataframe(
        session, random.Random(1).sample(rows, len(rows)), "name string, value int"
    )
    numbered_df = with_row_number(unsorted_df, ["name"], [desc("value")], "position")
    assert (
        numbered_df.where("name = 'hot'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    assert collect_sorted_rows(numbered_df) == sorted(
        (name, value, 3000 - value if name == "hot" else 10 - value // 7)
        for name, value in rows
    )


def test_skewed_join_to_own_aggregate_splits_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    skewed_df = session.range(0, 80_000, 1, 8).selectExpr(
        "id", "IF(id % 10 = 0, id, -1) AS key"
    )
    joined_df = skewed_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    hot_key_rows = (
        joined_df.withColumn("task", spark_partition_id()).toPandas().query("key == -1")
    )
    assert set(hot_key_rows["count"]) == {len(hot_key_rows)} == {72_000}
    assert hot_key_rows["task"].nunique() >= 4


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(before=small_orders, after=small_orders)
def test_count_deltas_match_full_recount(splitting_spark, before, after):
    def to_dataframe(orders):
        rows = [(order, item) for order, items in orders.items() for item in items]
        return make_dataframe(splitting_spark, rows, "order_id long, item_id long")

    def compute_expected_deltas(size):
        expected = Counter()
        for orders, sign in ((after, 1), (before, -1)):
            for items in orders.values():
                expected.update(dict.fromkeys(combinations(sorted(items), size), sign))
        return sorted((*key, n) for key, n in expected.items() if n)

    deltas = compute_count_deltas(to_dataframe(before), to_dataframe(after))
    assert collect_sorted_rows(deltas.totals) == [(len(after) - len(before),)]
    assert collect_sorted_rows(deltas.items) == compute_expected_deltas(1)
    assert collect_sorted_rows(deltas.pairs) == compute_expected_deltas(2)


@pytest.mark.parametrize("query", [serving.serving_table, evaluation.metrics_by_k])
def test_ranking_runs_in_jvm_and_limits_before_shuffle(
    spark, sample_shop, capsys, query
):
    plan = get_query_plan(query(spark, sample_shop), capsys)
    assert "WindowGroupLimit" in plan
    assert ", Partial" in plan
    for forbidden_node in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "Python",
        "ExistingRDD",
    ):
        assert forbidden_node not in plan


def test_predicate_pushdown_and_column_pruning(
    spark, sample_shop, capsys, written_by_packing
):
    plan = get_query_plan(baskets.lines_since(spark, sample_shop), capsys)
    for predicate in (
        "GreaterThan(product_qty,0)",
        "EqualTo(status,",
        "GreaterThanOrEqual(date_c",
    ):
        assert predicate in plan
    baskets.pair_counts(spark, sample_shop)
    plan = get_query_plan(written_by_packing[0], capsys)
    assert (
        "ReadSchema: struct<order_id:bigint,product_id:bigint,product_qty:int>" in plan
    )


def test_prepare_preserves_caller_config(spark):
    session = spark.newSession()
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert prepare(session).conf.get(key) == "true"
    session.conf.set(key, "false")
    assert prepare(session).conf.get(key) == "false"


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == (3, 5)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
