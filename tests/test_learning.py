"""Test learned models for valid recommendation lists, persisted parameters and holdout accuracy."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from basketrec import ModelStore, Shop
from basketrec.operators.baskets import order_baskets
from basketrec.operators.blend import Blend
from basketrec.operators.embeddings import item_vectors
from basketrec.operators.factors import Factors, recommend_new_items
from basketrec.plans.learning import (
    learn_customer_lists,
    learn_item_neighbours,
    learn_score_blend,
)
from basketrec.queries import baskets_sql, jobs_sql, learning, lists_sql
from basketrec.settings import MODEL_NAMES
from tests.dense import load_dense_shop, query
from tests.made_up_shop import SMALL_BASKETS, make_dataframe, make_paid_orders
from tests.support import collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, tmp_path)


def collect_ranked_lists(df):
    """Return ranked ``{rec_id: score}`` per seed or customer, validating ranks, order and uniqueness."""
    recs = {}
    for key, rank, item, score in collect_sorted_rows(df):
        entries = recs.setdefault(key, {})
        entries[item] = score
        assert rank == len(entries)
        assert np.isfinite(score)
    for entries in recs.values():
        assert list(entries) == sorted(
            entries, key=lambda i: (entries[i], i), reverse=True
        )
    return recs


def load_item_sets(data_dir, key_col, item_col, sql):
    rows = query(
        data_dir, f"SELECT {key_col}, list({item_col}) FROM ({sql}) GROUP BY ALL"
    )
    return {key: set(items) for key, items in rows if key is not None}


def mean_average_precision(recs, baskets):
    precisions = []
    for basket in baskets:
        for seed in basket & set(recs) if len(basket) > 1 else ():
            hit_ranks = [
                rank for rank, item in enumerate(recs[seed], start=1) if item in basket
            ]
            precisions.append(
                sum(n / rank for n, rank in enumerate(hit_ranks, 1)) / (len(basket) - 1)
            )
    return np.mean(precisions)


def test_item_neighbours_meet_recall_and_similarity_thresholds(any_shop, store):
    shop = load_dense_shop(any_shop[1])
    recs = collect_ranked_lists(learn_item_neighbours(Shop(*any_shop).train, store))
    ids, vectors = map(
        np.array, zip(*collect_sorted_rows(store.load_learned("item_vectors")))
    )
    assert (
        list(ids)
        == list(recs)
        == [i for i in shop.ids if shop.counts[shop.at[i]].any()]
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_hits = 0
    for seed, cosines in zip(ids, unit_vectors @ unit_vectors.T):
        expected = {item: cosine for item, cosine in zip(ids, cosines) if item != seed}
        assert len(recs[seed]) == 5
        assert recs[seed] == pytest.approx(
            {item: expected[item] for item in recs[seed]}
        )
        n_hits += len(set(recs[seed]) & set(sorted(expected, key=expected.get)[-5:]))
    assert n_hits >= 0.9 * 5 * len(ids)

    true_cosines = [
        shop.cosine[shop.at[seed], shop.at[item]]
        for seed in recs
        for item in recs[seed]
    ]
    [(best_mean_cosine,)] = query(
        any_shop[1], f"SELECT avg(score) FROM ({lists_sql.COSINE_LISTS})"
    )
    assert np.mean(true_cosines) >= 0.6 * best_mean_cosine


def test_item_vectors_do_not_depend_on_how_baskets_are_split(
    spark, splitting_spark, odd_shop
):
    unsplit_vectors, split_vectors = (
        dict(
            collect_sorted_rows(
                item_vectors(order_baskets(Shop(session, odd_shop).train))
            )
        )
        for session in (spark, splitting_spark)
    )
    assert split_vectors == {
        item: pytest.approx(vector, abs=1e-5)
        for item, vector in unsplit_vectors.items()
    }


def test_items_only_in_bulk_orders_get_neighbours_from_same_order(spark, store):
    orders = make_paid_orders(spark, [range(start, 4004, 4) for start in range(4)])
    recs = collect_ranked_lists(learn_item_neighbours(orders, store))
    assert len(recs) == 4004
    assert all(
        item % 4 == seed % 4 for seed, entries in recs.items() for item in entries
    )


def test_item_neighbours_include_all_candidates_when_fewer_than_k(spark, store):
    recs = collect_ranked_lists(
        learn_item_neighbours(make_paid_orders(spark, [[1, 2], [3, 4], [5]]), store)
    )
    assert {
        seed: set(entries) | {seed} for seed, entries in recs.items()
    } == dict.fromkeys([1, 2, 3, 4], {1, 2, 3, 4})


@pytest.mark.parametrize("folder", ["odd_shop", "larger_shop"])
def test_customer_recs_exclude_purchases_and_are_comparable_to_popularity_baseline(
    request, spark, store, folder
):
    folder = request.getfixturevalue(folder)
    shop = Shop(spark, folder)
    result = learn_customer_lists(shop.train, shop.test, store)
    recs = collect_ranked_lists(result.rows)
    histories = load_item_sets(
        folder, "customer_id", "product_id", baskets_sql.ORDER_LINES
    )
    assert set(recs) == set(histories)

    customer_factors = dict(collect_sorted_rows(store.load_learned("customer_factors")))
    item_factors = dict(collect_sorted_rows(store.load_learned("item_factors")))
    for customer, entries in recs.items():
        assert not set(entries) & histories[customer]
        assert len(entries) == min(5, len(item_factors) - len(histories[customer]))
        assert entries == pytest.approx(
            {i: np.dot(customer_factors[customer], item_factors[i]) for i in entries}
        )

    holdout_items = load_item_sets(
        folder, "customer_id", "product_id", baskets_sql.HOLDOUT_LINES
    )
    buyer_counts = Counter(item for history in histories.values() for item in history)
    best_sellers = sorted(
        buyer_counts, key=lambda item: (buyer_counts[item], item), reverse=True
    )
    returning_customers = set(holdout_items) & set(histories)
    assert result.quality == sum(
        len(holdout_items[c] & set(recs[c])) for c in returning_customers
    )
    assert result.baseline == sum(
        len(
            holdout_items[c].intersection(
                [i for i in best_sellers if i not in histories[c]][:5]
            )
        )
        for c in returning_customers
    )
    assert result.quality >= 0.5 * result.baseline


def test_customer_who_bought_most_of_catalog_gets_remaining_items(spark, store):
    orders = make_paid_orders(
        spark, [range(20), *[range(10)] * 3, range(20, 23), range(23)]
    )
    recs = collect_ranked_lists(
        learn_customer_lists(orders, orders, store, size=2).rows
    )
    assert set(recs[1]) == {20, 21, 22}
    assert [len(recs.get(customer, ())) for customer in range(2, 7)] == [5, 5, 5, 5, 0]


def test_recommendations_match_brute_force_top_five_on_large_catalog(spark):
    rng = np.random.default_rng(0)
    item_factors = rng.normal(size=(3000, 8)) * rng.lognormal(0, 0.5, (3000, 1))
    item_factors = item_factors.astype(np.float32)
    customer_factors = rng.normal(size=(40, 8)).astype(np.float32)
    customer_factors[2] = 0
    purchased_mask = (
        rng.random((40, 3000)) < np.array([0.997, 0.9] + [0.01] * 38)[:, None]
    )
    factors = Factors(
        make_dataframe(
            spark, enumerate(customer_factors), "customer_id long, vector array<float>"
        ),
        make_dataframe(
            spark, enumerate(item_factors), "item_id long, vector array<float>"
        ),
    )
    histories = make_dataframe(
        spark, np.argwhere(purchased_mask).tolist(), "customer_id long, item_id long"
    )
    recs = collect_ranked_lists(
        recommend_new_items(factors, histories, 5, block_size=100)
    )
    scores = np.where(
        purchased_mask, -np.inf, customer_factors.astype(float) @ item_factors.T
    )
    expected = np.argsort(scores, kind="stable")[:, :-6:-1]
    assert [list(entries) for entries in recs.values()] == expected.tolist()


def test_blend_generalizes_to_holdout_orders(spark, larger_shop, store):
    shop = Shop(spark, larger_shop)
    result = learn_score_blend(shop.train, shop.test, store)
    recs = collect_ranked_lists(result.rows)
    candidates = load_item_sets(larger_shop, "item_id", "rec_id", jobs_sql.ALL_LISTS)
    assert set(recs) == {
        row[0] for row in query(larger_shop, lists_sql.COOCCURRENCE_LISTS)
    }
    for seed, entries in recs.items():
        assert len(set(entries) & candidates[seed]) == 5
        assert all(0 <= probability <= 1 for probability in entries.values())

    holdout_baskets = load_item_sets(
        larger_shop, "order_id", "product_id", baskets_sql.HOLDOUT_LINES
    )
    eval_baskets = [
        basket for order_id, basket in holdout_baskets.items() if order_id % 2
    ]
    assert result.quality == pytest.approx(mean_average_precision(recs, eval_baskets))
    assert result.quality >= 0.95 * result.baseline
    assert set(Blend.from_table(store.load_learned("score_blend")).weights) == set(
        MODEL_NAMES
    )


def test_holdout_orders_with_odd_ids_do_not_affect_blend_weights(
    spark, splitting_spark, odd_shop, store
):
    shop = Shop(spark, odd_shop)
    split_shop = Shop(splitting_spark, odd_shop)
    even_orders = replace(shop.test, lines=shop.test.lines.where("order_id % 2 = 0"))
    weights = []
    for train, test in ((split_shop.train, split_shop.test), (shop.train, even_orders)):
        learn_score_blend(train, test, store)
        weights.append(Blend.from_table(store.load_learned("score_blend")).weights)
    assert weights[0] == pytest.approx(weights[1], abs=1e-3)


def test_blend_falls_back_to_cooccurrence_without_holdout_orders(spark, store):
    result = learn_score_blend(
        make_paid_orders(spark, SMALL_BASKETS), make_paid_orders(spark, []), store, k=3
    )
    assert list(collect_ranked_lists(result.rows)[10]) == [20, 40, 30]
    assert result.quality is None


@pytest.mark.parametrize(
    "job",
    [
        learning.learned_item_neighbours,
        learning.learned_customer_recs,
        learning.learned_score_blend,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_shop, job):
    assert job(spark, empty_shop).collect() == []
