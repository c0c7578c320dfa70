"""Test that incremental jobs scale with batch size and create their tables before the first batch."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from basketrec import OrderTables, Shop, TableStore
from basketrec.plans import mirror
from basketrec.plans.live_lists import apply_pair_changes
from basketrec.queries import jobs_sql, streams, streams_sql
from basketrec.settings import PAID_STATUS
from basketrec.sources import schemas
from basketrec.sources.table_store import IDS_PER_PARTITION, Snapshot
from basketrec.streaming.baskets import track_daily_metrics, track_pair_counts
from tests.made_up_shop import (
    AT_CUTOFF,
    make_arrow_table,
    make_dataframe,
    make_paid_orders,
)
from tests.support import assert_matches_sql, collect_sorted_rows

# Space the synthetic IDs so that each partition holds 32 orders.
ID_SPACING = IDS_PER_PARTITION // 32


def history(n_orders):
    """Generate lines and headers for orders that each contain two of seven products."""
    order_ids = range(0, n_orders * ID_SPACING, ID_SPACING)
    lines = [
        (i + n, i, (i + n) % 7, 1, None, AT_CUTOFF) for i in order_ids for n in range(2)
    ]
    return lines, [(i, None, PAID_STATUS) for i in order_ids]


@pytest.fixture
def rows_read(monkeypatch):
    """Return a function that runs a callable and counts the rows in its snapshot reads."""

    def count_rows_read(operation):
        row_counts, original_read = [], Snapshot._read

        def read_spy(*args):
            row_counts.append(original_read(*args).count())
            return original_read(*args)

        with monkeypatch.context() as patch:
            patch.setattr(Snapshot, "_read", read_spy)
            operation()
        return sum(row_counts)

    return count_rows_read


def test_rows_read_by_merge_are_independent_of_history_size(spark, tmp_path, rows_read):
    def measure_rows_read(n_orders):
        lines, headers = history(n_orders)
        source_dfs = make_dataframe(spark, lines, schemas.LINES), make_dataframe(
            spark, headers, schemas.HEADERS
        )
        product_update = (1, "update", None, None, *lines[-1][:2], 99, 1)
        line_changes = make_dataframe(spark, [product_update], schemas.LINE_CHANGES)
        empty_header_changes = make_dataframe(spark, [], schemas.HEADER_CHANGES)
        with TableStore(spark, tmp_path / str(n_orders)).transaction() as txn:
            mirror.initialize_mirror(txn, OrderTables(*source_dfs))
            mirror.initialize_counts(txn)
            return rows_read(
                lambda: mirror.merge_changes(txn, line_changes, empty_header_changes)
            )

    assert 0 < measure_rows_read(64) == measure_rows_read(640)


@pytest.mark.parametrize("job", ["pair counts", "daily metrics"])
def test_rows_read_for_late_line_are_independent_of_history_size(
    spark, tmp_path, rows_read, job
):
    recs_df = make_dataframe(
        spark, [(1, [(2,)])], "item_id long, entries array<struct<rec_id: long>>"
    )

    def measure_rows_read(n_orders):
        (lines, headers), shop = history(n_orders), Shop(
            spark, tmp_path / str(n_orders)
        )
        input_dir = Path(shop.path("test_lines"))
        store = TableStore(spark, shop.path("job"))
        input_dir.mkdir(parents=True)

        def ingest_batch(filename, rows):
            pq.write_table(
                make_arrow_table("test_lines", rows), input_dir / f".{filename}"
            )
            (input_dir / f".{filename}").rename(input_dir / filename)
            query.processAllAvailable()

        orders = OrderTables(
            shop.stream("test_lines"), make_dataframe(spark, headers, schemas.HEADERS)
        )
        if job == "pair counts":
            query = track_pair_counts(orders, store, every="100 milliseconds")
        else:
            query = track_daily_metrics(
                orders, recs_df, store, every="100 milliseconds"
            )
        try:
            ingest_batch("history.parquet", lines)
            late_lines = [(lines[-1][0] + 1, lines[-1][1], 99, 1)]
            return rows_read(lambda: ingest_batch("late.parquet", late_lines))
        finally:
            query.stop()

    assert 0 < measure_rows_read(64) == measure_rows_read(640)


def test_refreshes_only_affected_seeds_and_short_lists_with_changed_fallbacks(
    spark, tmp_path
):
    orders = make_paid_orders(spark, [*[range(6)] * 3, range(10, 17), [20, 21]])
    empty_header_changes = make_dataframe(spark, [], schemas.HEADER_CHANGES)
    with TableStore(spark, tmp_path).transaction() as txn:
        mirror.initialize_mirror(txn, orders)
        mirror.initialize_counts(txn)
        pairs = mirror.read_counts(txn).pairs.withColumnRenamed("co_count", "new_count")
        apply_pair_changes(txn, pairs.withColumn("old_count", lit(0)), 5)

        def delete_line_and_get_refreshed_seeds(line_id):
            line_changes = make_dataframe(
                spark, [(1, "delete", None, None, line_id)], schemas.LINE_CHANGES
            )
            seeds = apply_pair_changes(
                txn, mirror.merge_changes(txn, line_changes, empty_header_changes), 5
            )
            return [seed for (seed,) in collect_sorted_rows(seeds)]

        assert delete_line_and_get_refreshed_seeds(18) == [-1, *range(10, 17)]
        assert delete_line_and_get_refreshed_seeds(0) == [-1, *range(6), 20, 21]


@pytest.mark.parametrize(
    "query, waiting, sql",
    [
        (
            streams.stream_order_lines,
            ["train_lines", "train_headers"],
            streams_sql.ORDER_LINES,
        ),
        (streams.stream_pair_counts, ["train_lines"], streams_sql.PAIR_COUNTS),
        (streams.stream_best_sellers, ["train_lines"], streams_sql.BEST_SELLERS),
        (streams.stream_daily_metrics, ["test_lines"], streams_sql.DAILY_METRICS),
        (streams.stream_serve_views, ["page_views"], streams_sql.VIEW_RESPONSES),
        (streams.stream_serving_refresh, ["line_changes", "header_changes"], None),
    ],
    ids=["lines", "pairs", "sellers", "metrics", "views", "serving"],
)
def test_stream_creates_output_table_before_any_file_arrives(
    spark, odd_shop, empty_shop, tmp_path, query, waiting, sql
):
    for source_path in Path(odd_shop).glob("*.parquet"):
        target_path = tmp_path / source_path.name
        (
            target_path.mkdir()
            if source_path.stem in waiting
            else target_path.write_bytes(source_path.read_bytes())
        )
    expected = (sql, empty_shop) if sql else (jobs_sql.EXPORTED_ROWS, odd_shop)
    assert_matches_sql(query(spark, str(tmp_path)), *expected)
