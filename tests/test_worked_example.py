"""End-to-end tests, from raw order lines to metrics, on data small enough to verify by hand."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pytest import approx

from basketrec.functions.scores import (
    builtin_models,
    cooccurrence,
    cosine,
    custom_model,
)
from basketrec.operators.baskets import order_baskets, sliced_baskets
from basketrec.operators.counts import order_stats
from basketrec.operators.orders import order_lines
from basketrec.operators.ranking import select_rec_ids, explode_lists, rank_lists
from basketrec.operators.scoring import fill_order, build_score_catalog
from basketrec.operators.serving import serve_models, filter_entries_by_score
from basketrec.plans.evaluation import compare_lists
from basketrec.settings import MODEL_NAMES, PAID_STATUS
from basketrec.sources import schemas
from basketrec.sources.shop import OrderTables
from tests.made_up_shop import (
    AT_CUTOFF,
    SMALL_BASKETS,
    make_dataframe,
    make_paid_orders,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def stats(spark):
    return order_stats(make_paid_orders(spark, SMALL_BASKETS)).stored()


def test_extracts_only_valid_lines_of_paid_orders(spark):
    lines = [
        *[(1, 10, 1, 7), (1, 10, 1, 7), (1, 10, 2, 7), (1, 20, 1, 7), (2, 30, 1, 8)],
        *[(2, 40, 0, 8), (2, 50, -1, 8), (2, None, 1, 8), (None, 10, 1, 8)],
        *[(3, 10, 1, 9), (4, 10, 1, 9), (5, 10, 1, 9)],
    ]
    headers = [
        (1, 70, PAID_STATUS),
        (2, None, PAID_STATUS),
        (3, 90, "wc-completed"),
        (5, 90, None),
    ]
    orders = OrderTables(
        make_dataframe(
            spark, [(i, *line) for i, line in enumerate(lines)], schemas.LINES
        ),
        make_dataframe(spark, headers, schemas.HEADERS),
    )
    extracted = collect_sorted_rows(
        order_lines(orders), "order_id", "product_id", "prod_qty", "customer_id"
    )
    assert extracted == [(1, 10, 1, 70), (1, 10, 2, 70), (1, 20, 1, 70), (2, 30, 1, 8)]
    assert collect_sorted_rows(order_baskets(orders).items("order_id")) == [
        (1, 10),
        (1, 20),
        (2, 30),
    ]


def test_builtin_models_produce_expected_lists(stats):
    cosine_lists = [
        [20, 30, 40],
        [10, 30, 60],
        [40, 50, 20],
        [50, 30, 10],
        [40, 30, 60],
    ]
    expected = {
        "co": [[20, 40, 30], [10, 30, 60], [40, 50, 20], [50, 30, 10], [40, 30, 60]],
        "cos": cosine_lists,
        "gc": cosine_lists,
        "lift": [[20, 30, 40], [10, 30, 60], [50, 40, 20], [50, 30, 10], [40, 30, 60]],
        "pmi": [[20, 60, 50], [10, 30, 60], [50, 40, 20], [50, 30, 60], [40, 30, 60]],
        "hybrid": [
            [20, 40, 30],
            [10, 30, 40],
            [40, 10, 20],
            [30, 50, 10],
            [40, 30, 10],
        ],
    }
    expected["hybrid"].append([40, 10, 30])
    assert collect_sorted_rows(
        select_rec_ids(rank_lists(stats, builtin_models(), k=3))
    ) == sorted(
        (model, seed, rec_ids)
        for model, lists in expected.items()
        for seed, rec_ids in zip(range(10, 70, 10), lists)
    )


def test_ranking_and_stored_scores_differ_for_gc_and_hybrid(stats):
    lists = rank_lists(stats, builtin_models(), k=1).where("item_id = 20")
    assert {row.model: tuple(row.entries[0]) for row in lists.collect()} == {
        "co": (3, 10, 3),
        "cos": approx((0.774597, 10, 0.774597), abs=1e-6),
        "gc": approx((0.974782, 10, 0.229), abs=1e-6),
        "lift": approx((2, 10, 2), abs=1e-6),
        "pmi": approx((0.693147, 10, 0.693147), abs=1e-6),
        "hybrid": approx((0.979826, 10, 0.3832), abs=1e-6),
    }


def test_hybrid_score_mass_includes_unobserved_pairs(stats):
    backfill_df = fill_order(build_score_catalog(stats, builtin_models(["hybrid"])))
    _, items, masses = zip(
        *collect_sorted_rows(backfill_df, "fill_order", "rec_id", "mass")
    )
    assert items == (40, 10, 30, 20, 50, 60)
    assert masses == approx(
        (1.339244, 1.281854, 1.02824, 0.882411, 0.725353, 0.2), abs=1e-6
    )


def test_low_score_entries_are_replaced_but_remain_eligible_for_backfill(stats):
    served = {}
    for row in (
        serve_models(stats, builtin_models(["gc"]), k=3).orderBy("rank_item").collect()
    ):
        served.setdefault(row.item_id, []).append(
            (row.recommended_id, row.score, row.is_fill)
        )
    assert served == {
        10: [(20, 0.229, False), (30, 0.5353, True), (40, 0.424055, True)],
        20: [(10, 0.229, False), (30, 0.124014, False), (40, 0.424055, True)],
        30: [(40, 0.152666, False), (50, 0.182287, False), (20, 0.124014, False)],
        40: [(50, 0.224404, False), (30, 0.152666, False), (20, 0.353013, True)],
        50: [(40, 0.224404, False), (30, 0.182287, False), (20, 0.353013, True)],
        -1: [(30, 0.5353, True), (40, 0.424055, True), (50, 0.406691, True)],
    }


def test_metrics_with_order_spanning_cutoff(spark, stats):
    purchases = [
        (101, [10, 20], -1),
        (102, [10, 20, 30, 40, 50], 0),
        (103, [10, 60], 1),
        (104, [30], 1),
        (105, [20, 99], 1),
        (106, [40], -1),
        (106, [50], 1),
    ]
    lines = [
        (
            order * 100 + item,
            order,
            item,
            1,
            None,
            AT_CUTOFF + timedelta(seconds=offset),
        )
        for order, items, offset in purchases
        for item in items
    ]
    headers = [(order, None, PAID_STATUS) for order in range(101, 107)]
    test_orders = OrderTables(
        make_dataframe(spark, lines, schemas.LINES),
        make_dataframe(spark, headers, schemas.HEADERS),
    )
    lists = rank_lists(stats, builtin_models())
    metrics_df = compare_lists(lists, MODEL_NAMES, sliced_baskets(test_orders), k=3)
    metrics = {row[:2]: row[2:] for row in metrics_df.collect()}
    assert len(metrics) == 12
    assert metrics["co", "all"] == approx(
        (11, 0.659091, 0.818182, 0.515152, 0.659091), abs=1e-6
    )
    assert metrics["co", "since"] == approx(
        (7, 0.464286, 0.714286, 0.619048, 0.464286), abs=1e-6
    )
    assert metrics["pmi", "all"] == approx(
        (11, 0.704545, 0.909091, 0.484848, 0.651515), abs=1e-6
    )
    assert metrics["hybrid", "since"] == approx(
        (8, 0.59375, 0.75, 0.666667, 0.53125), abs=1e-6
    )


def test_list_is_dropped_when_top_score_equals_min_score(stats):
    lists = rank_lists(stats, [custom_model("tenths", "co_count / 20")])
    assert collect_sorted_rows(lists, "item_id") == [(10,), (20,)]


def test_boundary_cosine_fails_min_score_but_passes_serving_threshold(spark):
    baskets = [[1, 2], [1, 3], *[[1]] * 8, *[[2]] * 9]
    lists = rank_lists(order_stats(make_paid_orders(spark, baskets)), [cosine()])
    assert collect_sorted_rows(
        filter_entries_by_score(lists), "item_id", "recommended_id"
    ) == [(1, 2), (1, 3), (3, 1)]


def test_lists_exclude_seed_item_when_catalog_is_exhausted(spark):
    stats = order_stats(make_paid_orders(spark, [[1, 2]]))
    assert collect_sorted_rows(explode_lists(rank_lists(stats, [cooccurrence()]))) == [
        (1, 1, 2, 1),
        (2, 1, 1, 1),
    ]
    served = serve_models(stats, [cooccurrence()]).select(
        "item_id", "rank_item", "recommended_id"
    )
    assert collect_sorted_rows(served) == [(-1, 1, 2), (-1, 2, 1), (1, 1, 2), (2, 1, 1)]


@pytest.mark.parametrize("baskets", [[[1]], [[1], [2]]])
def test_single_item_baskets_produce_only_cold_start_list(spark, baskets):
    served = serve_models(
        order_stats(make_paid_orders(spark, baskets)), builtin_models(["co", "pmi"])
    )
    assert collect_sorted_rows(served, "item_id", "score") == [(-1, 0.0)] * 2 * len(
        baskets
    )
