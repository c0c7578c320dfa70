"""Test that holdout slice sizes are exact and cost little beyond grouping orders into baskets."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lit

from basketrec.plans.evaluation import Holdout, SliceSize
from tests.made_up_shop import AT_CUTOFF, make_paid_orders
from tests.support import collect_shuffle_stats
from tests.test_bounded_work import make_small_task_session


def make_orders_spanning_cutoff(session, baskets):
    """Create paid orders with lines for product 1 dated before the cutoff and all others at it."""
    orders = make_paid_orders(session, baskets)
    created_at = lit(AT_CUTOFF.isoformat()).cast("timestamp_ntz")
    created_at -= expr("make_dt_interval(int(product_id = 1))")
    return replace(orders, lines=orders.lines.withColumn("date_created", created_at))


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_duplicate_lines_and_split_orders_are_counted_once(request, session):
    orders = make_orders_spanning_cutoff(
        request.getfixturevalue(session), [range(10), [1], [1, 2, 2]]
    )
    assert Holdout.of(orders).sizes == {
        "all": SliceSize(13, 3, 10),
        "since": SliceSize(10, 2, 9),
    }


def test_computing_slice_sizes_does_not_reshuffle_orders(spark, monkeypatch):
    orders = make_orders_spanning_cutoff(
        make_small_task_session(spark, 10**6), [[1, 2]] * 1000
    )
    collected_dfs = []
    original_collect = type(orders.lines).collect
    with monkeypatch.context() as patch:
        patch.setattr(
            type(orders.lines),
            "collect",
            lambda df: collected_dfs.append(df) or original_collect(df),
        )
        sizes = Holdout.of(orders).sizes
    assert sizes == {"all": SliceSize(2000, 1000, 2), "since": SliceSize(1000, 1000, 1)}
    slice_shuffle_counts = [
        n
        for df in collected_dfs
        for columns, n in collect_shuffle_stats(df)
        if "slice" in columns
    ]
    assert 0 < sum(slice_shuffle_counts) < 200
