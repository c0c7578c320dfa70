"""Test that approximate queries stay within their error bounds."""

from __future__ import annotations

import random

import numpy as np
import pytest

from basketrec import Shop
from basketrec.operators.baskets import order_baskets
from basketrec.operators.sketches import find_heavy_hitter_pairs, find_similar_items
from basketrec.queries import baskets_sql, estimates, shared_sql
from tests.dense import DenseShop, load_dense_shop, query
from tests.made_up_shop import make_paid_orders
from tests.support import collect_sorted_rows


def assert_heavy_hitter_estimates(df, shop, min_share):
    actual = {row[:2]: row[2] for row in collect_sorted_rows(df)}
    threshold = min_share * shop.counts.sum() / 2
    assert (
        shop.pairs(shop.counts >= threshold)
        <= set(actual)
        <= shop.pairs(shop.counts >= threshold / 2)
    )
    errors = [
        abs(n - shop.counts[shop.at[a], shop.at[b]]) for (a, b), n in actual.items()
    ]
    assert max(errors) <= threshold / 4


def assert_similarity_estimates(df, shop):
    actual = {row[:2]: row[2] for row in collect_sorted_rows(df)}
    similar_pairs = shop.pairs(shop.cosine >= 0.3)
    assert len(similar_pairs & set(actual)) >= 0.95 * len(similar_pairs)
    assert set(actual) <= shop.pairs(shop.cosine >= 0.1)
    errors = [
        abs(x - shop.cosine[shop.at[a], shop.at[b]]) for (a, b), x in actual.items()
    ]
    assert np.quantile(errors, 0.95) <= 0.1
    assert all(0 <= x <= 1 for x in actual.values())


def test_item_reach(any_shop):
    shop = load_dense_shop(any_shop[1])
    actual = np.array(collect_sorted_rows(estimates.approx_item_reach(*any_shop)))
    customer_counts = query(
        any_shop[1],
        f"""SELECT count(DISTINCT customer_id) FROM ({baskets_sql.ORDER_LINES})
            GROUP BY product_id ORDER BY product_id""",
    )
    exact = np.column_stack([shop.freq, customer_counts, (shop.counts > 0).sum(1)])
    assert list(actual[:, 0]) == shop.ids
    assert (abs(actual[:, 1:] - exact) <= 0.05 * exact).all()


def test_heavy_hitter_pairs(any_shop):
    assert_heavy_hitter_estimates(
        estimates.approx_heavy_pairs(*any_shop), load_dense_shop(any_shop[1]), 1e-4
    )


def test_heavy_hitters_with_far_more_pairs_than_counters(spark):
    rng = random.Random(5)
    baskets = (
        [rng.sample(range(40), 2) for _ in range(4000)] + [[1, 2]] * 200 + [[3, 4]] * 60
    )
    rng.shuffle(baskets)
    result_df = find_heavy_hitter_pairs(
        order_baskets(make_paid_orders(spark, baskets)), min_share=0.04
    )
    assert_heavy_hitter_estimates(result_df, DenseShop(baskets), 0.04)


def test_similar_items(any_shop):
    assert_similarity_estimates(
        estimates.approx_similar_items(*any_shop), load_dense_shop(any_shop[1])
    )


def test_similar_items_when_many_items_exceed_sketch_capacity(spark, larger_shop):
    result_df = find_similar_items(
        order_baskets(Shop(spark, larger_shop).train), tolerance=0.3
    )
    assert_similarity_estimates(result_df, load_dense_shop(larger_shop))


def test_score_quantiles(any_shop):
    ctes = f"WITH {shared_sql.TRAINED}, {shared_sql.lists(shared_sql.FORMULAS)}"
    sql = f"{ctes} SELECT model, list(score ORDER BY score) FROM scored WHERE c > 0 GROUP BY ALL"
    scores_by_model = dict(query(any_shop[1], sql))
    actual = collect_sorted_rows(estimates.approx_score_quantiles(*any_shop))
    assert len(actual) == 42
    for model, percentile, estimate in actual:
        scores = np.array(scores_by_model[model])
        ranks = 1 + np.flatnonzero(np.isclose(scores, estimate, rtol=1e-9, atol=0))
        assert (
            abs(ranks - len(scores) * percentile / 100).min() <= 0.001 * len(scores) + 1
        )


@pytest.mark.parametrize(
    "estimate",
    [
        estimates.approx_item_reach,
        estimates.approx_heavy_pairs,
        estimates.approx_similar_items,
        estimates.approx_score_quantiles,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_shop, estimate):
    assert estimate(spark, empty_shop).collect() == []
