"""Streaming results match batch results despite out-of-order input, crashes and replays."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from basketrec import OrderTables, Shop, TableStore, order_stats, rank_lists
from basketrec.functions.scores import cooccurrence
from basketrec.operators.baskets import order_baskets
from basketrec.operators.changes import apply_changes
from basketrec.operators.counts import compute_basket_counts
from basketrec.operators.orders import paid_headers
from basketrec.plans import mirror
from basketrec.plans.tallies import read_tally
from basketrec.queries import streams_sql
from basketrec.settings import SERVING_TABLE
from basketrec.sources import files
from basketrec.streaming.baskets import track_daily_metrics, track_pair_counts
from basketrec.streaming.best_sellers import track_best_sellers
from basketrec.streaming.extraction import extract_order_lines
from basketrec.streaming.serving import refresh_serving_table
from tests.support import assert_matches_sql, collect_sorted_rows


class StreamFeeder:
    """Write a shop's tables to a streaming input directory in three randomly ordered batches."""

    def __init__(self, spark, source, work_dir, monkeypatch):
        self.source = Shop(spark, source)
        self.inbox = Shop(spark, work_dir / "inbox")
        self.store = TableStore(spark, str(work_dir / "job"))
        self._monkeypatch = monkeypatch

    def feed(self, tables, start_query):
        """Restart the query for each batch, crashing once just before and once after a commit."""
        for batch_index, crash_point in enumerate([None, "before", "after"]):
            for table_name in tables:
                self._deliver(table_name, batch_index)
            if crash_point and self.store.snapshot().version:
                self._die(start_query, crash_point)
            start_query().awaitTermination()

    def _deliver(self, table_name, batch_index):
        table = pq.read_table(self.source.path(table_name))
        row_indices = random.Random(table_name).sample(range(len(table)), len(table))
        input_dir = Path(self.inbox.path(table_name))
        input_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(row_indices[batch_index::3]),
            input_dir / f"{batch_index}.parquet",
        )

    def _die(self, start_query, crash_point):
        def inject_crash(*args):
            if crash_point == "after":
                commit(*args)
            raise OSError("made-up crash")

        commit = files.create_text
        with self._monkeypatch.context() as patch:
            patch.setattr(files, "create_text", inject_crash)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                start_query().awaitTermination()

    def streamed_lines(self, source):
        """Return order tables with lines streamed from the inbox and all headers static."""
        lines_table = f"{source}_lines"
        headers_table = f"{source}_headers"
        return OrderTables(
            self.inbox.stream(lines_table), self.source.table(headers_table)
        )


@pytest.fixture
def job(spark, odd_shop, tmp_path, monkeypatch):
    return StreamFeeder(spark, odd_shop, tmp_path, monkeypatch)


def test_order_lines(job, odd_shop):
    tables = ["train_lines", "train_headers"]

    def start_query():
        return extract_order_lines(
            OrderTables(*map(job.inbox.stream, tables)), job.store
        )

    job.feed(tables, start_query)
    assert_matches_sql(job.store.read("order_lines"), streams_sql.ORDER_LINES, odd_shop)
    paid_df = job.store.read("paid_headers")
    assert collect_sorted_rows(paid_df, "order_id") == collect_sorted_rows(
        paid_headers(job.source.train), "order_id"
    )
    assert job.store.read("waiting_lines").join(paid_df, "order_id").isEmpty()


def test_pair_counts(job, odd_shop):
    job.feed(
        ["train_lines"],
        lambda: track_pair_counts(job.streamed_lines("train"), job.store),
    )
    counts = read_tally(job.store.snapshot(), "pair_counts")
    assert_matches_sql(counts, streams_sql.PAIR_COUNTS, odd_shop)


def test_best_sellers(job, odd_shop):
    job.feed(
        ["train_lines"],
        lambda: track_best_sellers(job.streamed_lines("train"), job.store),
    )
    assert_matches_sql(
        job.store.read("best_sellers"), streams_sql.BEST_SELLERS, odd_shop
    )


def test_daily_metrics(job, odd_shop):
    lists = rank_lists(order_stats(job.source.train), [cooccurrence()])

    def start_query():
        return track_daily_metrics(job.streamed_lines("test"), lists, job.store)

    job.feed(["test_lines"], start_query)
    assert_matches_sql(
        job.store.read("daily_metrics"), streams_sql.DAILY_METRICS, odd_shop
    )


def test_serving_refresh(job, odd_shop):
    change_logs = ["line_changes", "header_changes"]
    orders = job.source.train

    def start_query():
        streams = map(job.inbox.stream, change_logs)
        return refresh_serving_table(orders, *streams, job.store, cooccurrence())

    job.feed(change_logs, start_query)
    assert_matches_sql(
        job.store.read(SERVING_TABLE), streams_sql.REFRESHED_ROWS, odd_shop
    )
    actual = mirror.read_counts(job.store.snapshot())
    expected = compute_basket_counts(
        order_baskets(apply_changes(orders, *map(job.source.table, change_logs)))
    )
    for table in ("totals", "items", "pairs"):
        assert collect_sorted_rows(getattr(actual, table)) == collect_sorted_rows(
            getattr(expected, table)
        )
