"""Compare sparse ranking with a dense-matrix reference on many random shops at once."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from basketrec import Shop
from basketrec.functions.scores import (
    builtin_models,
    cosine,
    custom_model,
    generalized_cosine,
    hybrid,
    pmi,
)
from basketrec.operators.baskets import pack_baskets
from basketrec.operators.counts import compute_basket_counts, order_stats
from basketrec.operators.ranking import select_rec_ids, explode_lists, rank_lists
from tests.made_up_shop import SMALL_BASKETS, make_dataframe, make_paid_orders
from tests.support import collect_sorted_rows


def compute_dense_scores(baskets):
    ids = sorted(set().union(*baskets))
    incidence = np.array(
        [[item in basket for item in ids] for basket in baskets], dtype=float
    )
    c = incidence.T @ incidence
    n = len(baskets)
    eps = 1e-9
    fi = incidence.sum(0)[:, None]
    fj = incidence.sum(0)[None, :]
    gc_scores = c / (fi + eps) ** 0.95 / (fj + eps) ** (1 - 0.95)
    return ids, {
        "co": c,
        "cos": c / np.sqrt(fi + eps) / np.sqrt(fj + eps),
        "gc": gc_scores,
        "lift": c * n / (fi * fj + eps),
        "pmi": np.where(c > 0, np.log((c / n + eps) / (fi / n * (fj / n) + eps)), 0),
        "hybrid": 0.8 * gc_scores + (1 - 0.8) * (fj / fj.max()),
        "surplus": np.where(c > 0, c * n - fi * fj, -fj),
    }


def compute_dense_lists(baskets, k, min_score):
    ids, scores = compute_dense_scores(baskets)
    for model, matrix in scores.items():
        for seed, row in zip(ids, matrix):
            top_k = sorted(
                (entry for entry in zip(row, ids) if entry[1] != seed), reverse=True
            )[:k]
            if top_k and top_k[0][0] > min_score:
                yield model, seed, [item for _, item in top_k]


def generate_random_baskets(rng):
    items = rng.sample(range(40), rng.randint(1, 20))
    weights = [rng.paretovariate(1) for _ in items]
    sizes = rng.choices([1, 1, 1, 2, 2, 3, 25], k=rng.randint(1, 40))
    return [set(rng.choices(items, weights, k=size)) for size in sizes]


@pytest.mark.parametrize(
    ("session", "k", "min_score"),
    [
        ("spark", 1, -1),
        ("spark", 3, 0.1),
        ("splitting_spark", 3, 0.1),
        ("splitting_spark", 9, 0),
    ],
)
def test_sparse_ranking_matches_dense_reference(request, session, k, min_score):
    spark = request.getfixturevalue(session)
    rng = random.Random(k)
    shops = [generate_random_baskets(rng) for _ in range(150)]
    rows = [
        (shop, order, item)
        for shop, baskets in enumerate(shops)
        for order, basket in enumerate(baskets)
        for item in basket
    ]
    duplicated_df = make_dataframe(
        spark, rows + rows[::3], "shop int, order_id long, item_id long"
    )
    stats = compute_basket_counts(
        pack_baskets(duplicated_df, ["shop", "order_id"]), "shop"
    ).stats()
    surplus = custom_model(
        "surplus", "co_count * n_baskets - seed_freq * rec_freq", "-rec_freq"
    )
    lists = rank_lists(stats, [*builtin_models(), surplus], k, min_score)
    assert collect_sorted_rows(select_rec_ids(lists)) == sorted(
        (shop, *entry)
        for shop, baskets in enumerate(shops)
        for entry in compute_dense_lists(baskets, k, min_score)
    )


def test_parameterized_models_reduce_to_base_models(spark, sample_shop):
    stats = order_stats(Shop(spark, sample_shop).train).stored()

    def get_scores(model):
        return [
            row[-1]
            for row in collect_sorted_rows(explode_lists(rank_lists(stats, [model])))
        ]

    assert get_scores(generalized_cosine(alpha=0.5)) == pytest.approx(
        get_scores(cosine()), rel=1e-12
    )
    assert get_scores(hybrid(lam=1)) == get_scores(generalized_cosine())


def test_pmi_ranks_unobserved_pairs_above_many_negative_pairs(spark):
    popular = range(50, 70)
    baskets = [[1, *popular], [1, 2], [3], [4], [5], *[[1]] * 9, *[popular] * 9]
    lists = select_rec_ids(
        rank_lists(order_stats(make_paid_orders(spark, baskets)), [pmi()], k=3)
    )
    assert lists.where("item_id = 1").first().rec_ids == [2, 5, 4]


def test_ranks_bulk_order_without_enumerating_pairs(spark):
    size = 30_000
    stats = order_stats(
        make_paid_orders(spark, [range(size), [0, 1], [0, 1], [size - 1]])
    )
    assert stats.pairs.count() == 1
    assert stats.implied.count() < 10
    lists = dict(
        collect_sorted_rows(
            select_rec_ids(rank_lists(stats, [cosine()], k=2)), "item_id", "rec_ids"
        )
    )
    assert len(lists) == size
    assert lists[0] == [1, size - 2]
    assert lists[size - 2] == [size - 3, size - 4]


def test_null_and_nan_custom_scores_default_to_zero(spark):
    formula = when(col("co_count") == 1, float("nan")).when(col("co_count") == 3, 1)
    stats = order_stats(make_paid_orders(spark, SMALL_BASKETS))
    lists = select_rec_ids(rank_lists(stats, [custom_model("patchy", formula)], k=2))
    assert collect_sorted_rows(lists, "item_id", "rec_ids") == [
        (10, [20, 60]),
        (20, [10, 60]),
    ]


def test_invalid_models_are_rejected(spark):
    with pytest.raises(ValueError, match="jaccard"):
        builtin_models(["co", "jaccard"])
    with pytest.raises(ValueError, match="name"):
        custom_model("two words", "co_count")
    with pytest.raises(ValueError, match="twice"):
        rank_lists(
            order_stats(make_paid_orders(spark, SMALL_BASKETS)), [cosine(), cosine()]
        )
