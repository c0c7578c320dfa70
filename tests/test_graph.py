"""Test iterative graph algorithms against exact solutions and on edge-case topologies."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest

from basketrec import Shop
from basketrec.operators.baskets import order_baskets
from basketrec.operators.graph import (
    connected_components,
    compute_link_depths,
    pagerank,
)
from basketrec.plans.learning import learn_communities
from basketrec.queries import graph
from basketrec.sources import schemas
from tests.dense import DenseShop, load_dense_shop, query
from tests.made_up_shop import make_dataframe, make_paid_orders
from tests.support import collect_sorted_rows

LINKS_SCHEMA = "item_id long, rec_id long"


def assert_matches_pagerank(df, shop):
    n = len(shop.ids)
    degree = shop.counts.sum(1, keepdims=True)
    transition_matrix = np.where(degree > 0, shop.counts / np.maximum(degree, 1), 1 / n)
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
    )
    assert dict(collect_sorted_rows(df)) == pytest.approx(
        dict(zip(shop.ids, expected)), rel=1e-3
    )


def modularity(weights, labels):
    same_community = np.equal.outer(labels, labels)
    degree = weights.sum(1)
    return (
        (weights - np.outer(degree, degree) / degree.sum()) * same_community
    ).sum() / degree.sum()


def test_pagerank_matches_exact_solution(any_shop):
    assert_matches_pagerank(
        graph.item_pagerank(*any_shop), load_dense_shop(any_shop[1])
    )


def test_pagerank_converges_on_periodic_star_graph(spark):
    baskets = [*([0, leaf] for leaf in range(1, 60)), [99]]
    assert_matches_pagerank(
        pagerank(order_baskets(make_paid_orders(spark, baskets))), DenseShop(baskets)
    )


def test_connected_components_on_long_chains_in_any_id_order(spark):
    chains = [range(300), random.Random(3).sample(range(1000, 1300), 300)]
    edges = [sorted(pair) for chain in chains for pair in pairwise(chain)]
    assert collect_sorted_rows(
        connected_components(make_dataframe(spark, edges, LINKS_SCHEMA))
    ) == sorted(
        (item, min(chain)) for chain in chains for item in chain if item != min(chain)
    )


def test_link_depth_is_unbounded_and_respects_edge_direction(spark):
    edges = [*pairwise(range(16)), (15, 0), (3, 2), (1, 3), (50, 0)]
    depths = compute_link_depths(
        make_dataframe(spark, [(0,)], "item_id long"),
        make_dataframe(spark, edges, LINKS_SCHEMA),
    )
    assert dict(collect_sorted_rows(depths)) == {
        item: item - (item > 2) for item in range(16)
    }


def test_communities_are_connected_and_exceed_category_modularity(any_shop):
    shop = Shop(*any_shop)
    dense_shop = load_dense_shop(any_shop[1])
    result = learn_communities(shop.train, shop.table("products"))
    items, labels = map(np.array, zip(*collect_sorted_rows(result.rows)))
    assert list(items) == dense_shop.ids

    weights = dense_shop.cosine * (dense_shop.counts >= 2)
    intra_community_weights = weights * np.equal.outer(labels, labels)
    reachable = items == labels
    for _ in items:
        reachable = reachable | (intra_community_weights @ reachable > 0)
    assert reachable.all()
    assert (labels <= items).all()

    category_by_item = dict(
        query(any_shop[1], "SELECT product_id, category FROM products")
    )
    category_labels = np.array([repr(category_by_item.get(item)) for item in items])
    assert result.quality == pytest.approx(modularity(weights, labels))
    assert result.baseline == pytest.approx(modularity(weights, category_labels))
    assert result.quality > result.baseline


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    cliques = [range(start, start + 5) for start in range(0, 30, 5)]
    bridges = [[clique[-1], (clique[-1] + 1) % 30] for clique in cliques]
    orders = make_paid_orders(spark, cliques * 4 + bridges * 2)
    result = learn_communities(orders, make_dataframe(spark, [], schemas.PRODUCTS))
    assert collect_sorted_rows(result.rows) == [
        (item, item - item % 5) for item in range(30)
    ]


@pytest.mark.parametrize("job", [graph.item_pagerank, graph.product_communities])
def test_empty_input_returns_no_rows(spark, empty_shop, job):
    assert job(spark, empty_shop).collect() == []
