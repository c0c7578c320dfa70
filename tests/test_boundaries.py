"""Boundary tests that check queries against hand-computed results on small synthetic datasets."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from basketrec.operators.significance import log_hypergeometric_tail
from basketrec.queries import evaluation, graph, intake, lists, patterns, serving
from basketrec.settings import PAID_STATUS
from tests import made_up_shop
from tests.made_up_shop import AT_CUTOFF, TICK
from tests.support import collect_sorted_rows

DAY = timedelta(days=1)
HALF_HOUR = timedelta(minutes=30)


class ShopBuilder:
    """Build a synthetic shop dataset and run queries against it."""

    def __init__(self, spark, data_dir):
        self.tables = defaultdict(list)
        self._spark = spark
        self._folder = data_dir

    def order(
        self,
        items,
        timestamp=AT_CUTOFF,
        source="train",
        customer=None,
        status=PAID_STATUS,
    ):
        """Add an order. IDs start at 0 for each source."""
        lines = self.tables[f"{source}_lines"]
        headers = self.tables[f"{source}_headers"]
        for item in items:
            lines.append((len(lines), len(headers), item, 1, customer, timestamp))
        headers.append((len(headers), customer, status, timestamp))

    def orders(self, *baskets):
        for items in baskets:
            self.order(items)

    def view(self, item, timestamp, customer=1):
        views = self.tables["page_views"]
        views.append((len(views), str(customer), customer, item, timestamp))

    def categorize(self, **items_by_category):
        self.tables["products"] = [
            (i, "", name) for name, items in items_by_category.items() for i in items
        ]

    def run(self, query, *columns, where="true"):
        data_dir = made_up_shop.write(self._folder, self.tables)
        return collect_sorted_rows(query(self._spark, data_dir).where(where), *columns)


@pytest.fixture
def shop(spark, tmp_path):
    return ShopBuilder(spark, tmp_path)


def test_gap_of_exactly_30_minutes_does_not_end_session(shop):
    for item, offset in [(1, 0 * TICK), (2, HALF_HOUR), (3, 2 * HALF_HOUR + TICK)]:
        shop.view(item, AT_CUTOFF + offset)
    actual = shop.run(
        lists.recs_viewed_together, "item_id", "rec_id", where="score > 0"
    )
    assert actual == [(1, 2), (2, 1)]


def test_24_hour_attribution_window_excludes_start_and_includes_end(shop):
    shop.orders([1, 2])
    shop.categorize(tea=[1, 2], cups=[3])
    delays = [0 * TICK, *[TICK] * 2, *[DAY] * 4, *[DAY + TICK] * 8]
    for customer, delay in enumerate(delays):
        shop.view(1, AT_CUTOFF, customer)
        shop.order([2, 3], AT_CUTOFF + delay, "test", customer)
    assert shop.run(evaluation.view_conversions) == [(False, 1, 15, 6, 0.4)]
    shop.order([1], AT_CUTOFF + DAY, "test", customer=1)
    assert shop.run(patterns.product_substitutes) == [(1, 1, 2, 5)]


def test_trend_window_includes_start_and_excludes_end(shop):
    ages = [
        0 * TICK,
        TICK,
        *[28 * DAY] * 2,
        *[28 * DAY + TICK] * 4,
        56 * DAY,
        56 * DAY + TICK,
    ]
    for age in ages:
        shop.order([1, 2], AT_CUTOFF - age)
    for _ in range(2):
        shop.order([3, 4], AT_CUTOFF - DAY)
    assert shop.run(patterns.trending_pairs) == [(1, 2, 3, 5, (4 / 6) / (6 / 6))]


def test_decay_weight_halves_at_exactly_30_days(shop):
    ages = {2: -DAY, 3: 30 * DAY - TICK, 4: 30 * DAY, 5: 120 * DAY - TICK, 6: 120 * DAY}
    for item, age in ages.items():
        shop.order([1, item], AT_CUTOFF - age)
    actual = shop.run(
        patterns.recs_time_decay, "rank", "rec_id", "score", where="item_id = 1"
    )
    assert actual == [(1, 3, 1), (2, 2, 1), (3, 4, 0.5), (4, 5, 0.125)]


def test_association_rules_require_support_of_10_and_confidence_above_10_percent(shop):
    shop.orders(*[[1, 2, 3]] * 10, *[[1]] * 90, *[[2]] * 80, *[[2, 4]] * 9)
    actual = shop.run(patterns.association_rules, "given_ids", "rec_id", "confidence")
    assert actual == [
        *(([1, 2], 3, 1), ([1, 3], 2, 1), ([2], 1, 10 / 99), ([2], 3, 10 / 99)),
        *(([2, 3], 1, 1), ([3], 1, 1), ([3], 2, 1)),
    ]


def test_order_sequence_breaks_timestamp_ties_by_id(shop):
    for items, timestamp in [
        ([1, 2], AT_CUTOFF),
        ([2, 3], AT_CUTOFF),
        ([4], AT_CUTOFF - TICK),
    ]:
        shop.order(items, timestamp, customer=7)
    shop.orders([1], [5])
    assert shop.run(patterns.recs_bought_next, "item_id", "rank", "rec_id") == [
        *((1, 1, 3), (1, 2, 2), (2, 1, 3), (4, 1, 2), (4, 2, 1))
    ]


def test_cross_validation_excludes_held_out_fold_from_training(shop):
    shop.orders([1, 2], [1, 3], [4, 5])
    columns = "fold", "n_cases", "hit_rate_at_k"
    assert shop.run(
        evaluation.cross_validate_models, *columns, where="model = 'co'"
    ) == [*((0, 1, 0), (1, 1, 0), (2, 0, None), (3, 0, None), (4, 0, None))]


def test_backtest_trains_only_on_orders_before_quarter_start(shop):
    april = datetime(2025, 4, 1)
    july = datetime(2025, 7, 1)
    for items, timestamp in [([1, 2], april - TICK), ([1, 3], april), ([1, 3], july)]:
        shop.order(items, timestamp)
    columns = "quarter_start", "n_train_baskets", "n_cases", "hit_rate_at_k"
    assert shop.run(evaluation.rolling_backtest, *columns, where="model = 'co'") == [
        *((date(2025, 4, 1), 1, 1, 0), (date(2025, 7, 1), 2, 2, 1))
    ]


def test_cart_completion_aggregates_scores_across_cart_items(shop):
    shop.orders([1, 2], [1, 3], [1, 3], [2, 3], [2, 4], [5])
    shop.order([1, 2, 9], source="test", status="wc-pending")
    shop.order([1, 4], source="test")
    shop.order([2, 4, 9], source="test")
    assert shop.run(serving.cart_recs) == [(0, 1, 3, 3, 2), (0, 2, 4, 1, 1)]
    assert shop.run(evaluation.evaluate_cart_completion) == [
        *((1, 2, 2, 0, 0, 0), (2, 3, 3, 2, 2 / 3, 2 / 3))
    ]


def test_customer_random_walk_and_curated_recs_on_three_item_chain(shop):
    shop.order([1, 2], customer=7)
    shop.order([2, 3])
    assert shop.run(serving.customer_recs) == [(7, 1, 3, pytest.approx(0.5**0.5), 1)]
    walk_recs = shop.run(graph.random_walk_recs, "rec_id", "score", where="item_id = 1")
    assert walk_recs == [(2, 1 + 0.25), (3, 0.5 * 0.5)]
    shop.tables["curated_links"] = [
        (0, 1, 3, 1),
        (1, 1, 1, 2),
        (2, 1, 2, None),
        (3, 8, 2, 1),
    ]
    curated_recs = shop.run(
        serving.serve_curated_lists, "rank_item", "recommended_id", "is_fill"
    )
    assert curated_recs == [(1, 2, False), (2, 3, True)]


def test_category_matching_is_case_sensitive(shop):
    shop.orders([1, 2, 5], [1], [3])
    shop.categorize(tea=[1, 2, 3], Tea=[4, 5])
    assert shop.run(serving.category_fallback) == [
        (3, 1, 1, 2),
        (3, 2, 2, 1),
        (4, 1, 5, 1),
    ]
    lift = pytest.approx(1)
    actual = shop.run(patterns.category_affinity)
    assert actual == [("Tea", "tea", 1, lift), ("tea", "Tea", 1, lift)]


def test_line_dump_validates_integer_and_date_bounds(shop):
    fields = [(2**31 - 1, "2024-02-29"), (2**31, "2024-02-29"), (1, "2025-02-29")]
    raw_lines = [f"1\t\\N\t{quantity}\t4\t{day} 23:59:59" for quantity, day in fields]
    shop.tables["line_dump"] = [
        (row_id, "made_up.tsv", line) for row_id, line in enumerate(raw_lines)
    ]
    assert shop.run(
        intake.ingest_line_dump, "row_id", "product_id", where="error IS NULL"
    ) == [(0, None)]


def test_significant_pairs_use_benjamini_hochberg_step_up(shop):
    # With 10 pairs tested, one p-value of 1/150 exceeds 0.05 / 10, but two pass at 0.05 * 2 / 10.
    shop.orders([1, 2], [3, 4], *[[5]] * 148)
    log_p_value = pytest.approx(-math.log(150))
    actual = shop.run(patterns.significant_pairs)
    assert actual == [(1, 2, 1, 1 / 150, log_p_value), (3, 4, 1, 1 / 150, log_p_value)]
    shop.orders([3])
    assert shop.run(patterns.significant_pairs) == []


@pytest.mark.parametrize(
    "counts",
    [(1, 1, 1, 2), (3, 5, 9, 40), (40, 300, 900, 10**4), (900, 900, 2000, 10**12)],
)
def test_log_hypergeometric_tail_is_accurate_even_for_tiny_probabilities(counts):
    co_count, count_a, count_b, n = counts
    tail = range(co_count, count_a + 1)
    terms = (math.comb(count_b, x) * math.comb(n - count_b, count_a - x) for x in tail)
    expected = math.log(sum(terms)) - math.log(math.comb(n, count_a))
    assert log_hypergeometric_tail(*np.array(counts, float)[:, None])[
        0
    ] == pytest.approx(expected, rel=1e-11)
