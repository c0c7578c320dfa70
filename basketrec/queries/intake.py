"""Queries for data ingestion and incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketrec.functions.scores import cooccurrence
from basketrec.operators.changes import apply_changes
from basketrec.operators.counts import order_stats
from basketrec.plans import mirror
from basketrec.plans.intake import ingest_dump, load_order_tables, quarantine_lines
from basketrec.plans.publishing import fresh_serving_rows, sync
from basketrec.settings import SERVING_TABLE
from basketrec.sources.scratch import new_output_path
from basketrec.sources.shop import Shop
from basketrec.sources.table_store import TableStore


def read_order_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the four order tables and profile their row counts, completeness and date ranges."""
    shop = Shop(spark, folder)
    store = TableStore(spark, new_output_path(spark, "snapshot"))
    return load_order_tables(shop.train, shop.test, store)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated rejected training lines with their reason and occurrence count."""
    store = TableStore(spark, new_output_path(spark, "quarantine"))
    rejected_df = quarantine_lines(Shop(spark, folder).train, store)
    return rejected_df.select(
        "order_item_id", "order_id", "product_id", "product_qty", "reason", "n_copies"
    )


def ingest_line_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the text export, returning typed values or a parse error for each row."""
    store = TableStore(spark, new_output_path(spark, "dump"))
    return ingest_dump(Shop(spark, folder).table("line_dump"), store)


def merge_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change logs into a mirror of the orders and return its lines with order status."""
    shop = Shop(spark, folder)
    store = TableStore(spark, new_output_path(spark, "mirror"))
    with store.transaction() as txn:
        mirror.initialize_mirror(txn, shop.train)
    with store.transaction() as txn:
        mirror.merge_changes(
            txn, shop.table("line_changes"), shop.table("header_changes")
        )

    merged_orders = mirror.read_mirrored_orders(store.snapshot())
    lines_df = merged_orders.lines.drop("product_net_revenue")
    headers_df = merged_orders.headers.selectExpr("order_id", "true AS found", "status")
    return lines_df.join(headers_df, "order_id", "left").selectExpr(
        *lines_df.columns, "found IS NOT NULL AS has_header", "status"
    )


def update_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change logs to the stored counts and return the pairs whose count changed."""
    shop = Shop(spark, folder)
    store = TableStore(spark, new_output_path(spark, "mirror"))
    with store.transaction() as txn:
        mirror.initialize_mirror(txn, shop.train)
        mirror.initialize_counts(txn)
    with store.transaction() as txn:
        change_logs = shop.table("line_changes"), shop.table("header_changes")
        return mirror.merge_changes(txn, *change_logs)


def sync_serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the serving table, retrain on the updated orders and return the sync actions."""
    shop = Shop(spark, folder)
    store = TableStore(spark, new_output_path(spark, "tables"))
    store.replace(
        SERVING_TABLE, fresh_serving_rows(order_stats(shop.train), cooccurrence())
    )
    updated_orders = apply_changes(
        shop.train, shop.table("line_changes"), shop.table("header_changes")
    )
    with store.transaction() as txn:
        return sync(
            txn, fresh_serving_rows(order_stats(updated_orders), cooccurrence())
        )
