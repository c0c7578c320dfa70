"""Streaming queries that run until all currently available source files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketrec.functions.scores import cooccurrence
from basketrec.operators.counts import order_stats
from basketrec.operators.ranking import rank_lists
from basketrec.plans.publishing import fresh_serving_rows
from basketrec.plans.tallies import read_tally
from basketrec.settings import SERVING_TABLE
from basketrec.sources.scratch import new_output_path
from basketrec.sources.shop import OrderTables, Shop
from basketrec.sources.table_store import TableStore
from basketrec.streaming.baskets import track_daily_metrics, track_pair_counts
from basketrec.streaming.best_sellers import track_best_sellers
from basketrec.streaming.extraction import extract_order_lines
from basketrec.streaming.serving import serve_recommendations, refresh_serving_table


def stream_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Extract deduplicated paid order lines from separate line and header streams."""
    shop = Shop(spark, folder)
    store = TableStore(spark, new_output_path(spark, "order-lines"))
    streams = OrderTables(shop.stream("train_lines"), shop.stream("train_headers"))
    extract_order_lines(streams, store).awaitTermination()
    return store.read("order_lines")


def stream_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute co-purchase counts from a stream of order lines."""
    shop = Shop(spark, folder)
    store = TableStore(spark, new_output_path(spark, "pair-counts"))
    orders = OrderTables(shop.stream("train_lines"), shop.table("train_headers"))
    track_pair_counts(orders, store).awaitTermination()
    return read_tally(store.snapshot(), "pair_counts")


def stream_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five best sellers per seven-day window from a stream of order lines."""
    shop = Shop(spark, folder)
    store = TableStore(spark, new_output_path(spark, "best-sellers"))
    orders = OrderTables(shop.stream("train_lines"), shop.table("train_headers"))
    track_best_sellers(orders, store).awaitTermination()
    return store.read("best_sellers")


def stream_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily metrics for the co-occurrence model from a stream of test order lines."""
    shop = Shop(spark, folder)
    store = TableStore(spark, new_output_path(spark, "daily-metrics"))
    rec_lists = rank_lists(order_stats(shop.train), [cooccurrence()])
    orders = OrderTables(shop.stream("test_lines"), shop.table("test_headers"))
    track_daily_metrics(orders, rec_lists, store).awaitTermination()
    return store.read("daily_metrics")


def stream_serving_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the co-occurrence serving table from the line and header change logs."""
    shop = Shop(spark, folder)
    store = TableStore(spark, new_output_path(spark, "live-serving"))
    change_logs = shop.stream("line_changes"), shop.stream("header_changes")
    refresh_serving_table(
        shop.train, *change_logs, store, cooccurrence()
    ).awaitTermination()
    return store.read(SERVING_TABLE)


def stream_serve_views(spark: SparkSession, folder: str) -> DataFrame:
    """Serve each streamed page view its product's recommendations or the cold-start list."""
    shop = Shop(spark, folder)
    store = TableStore(spark, new_output_path(spark, "answers"))
    serving_df = fresh_serving_rows(order_stats(shop.train), cooccurrence())
    serve_recommendations(
        shop.stream("page_views"), serving_df, store
    ).awaitTermination()
    return store.read("answers")
