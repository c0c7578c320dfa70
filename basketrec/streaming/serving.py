"""Streaming jobs that refresh the serving table from change logs and serve recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from basketrec.functions.scores import Model, cooccurrence
from basketrec.operators.suggestions import make_request_handler
from basketrec.plans import mirror
from basketrec.plans.live_lists import apply_pair_changes
from basketrec.plans.publishing import fresh_serving_rows, sync
from basketrec.settings import LIST_LENGTH
from basketrec.sources.shop import OrderTables
from basketrec.sources.table_store import TableStore, Transaction, id_range_partitioning
from basketrec.streaming.runner import maintain_tables


def refresh_serving_table(
    snapshot: OrderTables,
    line_changes: DataFrame,
    header_changes: DataFrame,
    store: TableStore,
    model: Model,
    k: int = LIST_LENGTH,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the serving table from an initial ``snapshot`` and its line and header CDC streams.

    The table is published before the first change arrives. Each micro-batch then merges its changes
    into a mirror of the order tables, recounts the affected orders and writes the changed rows, all
    in one commit. The co-occurrence model re-ranks only the affected seed items. Other models
    re-rank every seed because their scores depend on global totals. ``model`` and ``k`` must stay
    the same for the lifetime of a store.
    """
    changes = line_changes.select(struct("*").alias("line")).unionByName(
        header_changes.select(struct("*").alias("header")), allowMissingColumns=True
    )

    def publish(txn: Transaction, changed_pairs: DataFrame) -> None:
        if model is cooccurrence():
            apply_pair_changes(txn, changed_pairs, k)
        else:
            sync(txn, fresh_serving_rows(mirror.read_counts(txn).stats(), model, k))

    def initialize(txn: Transaction) -> None:
        mirror.initialize_mirror(txn, snapshot)
        mirror.initialize_counts(txn)
        pairs = mirror.read_counts(txn).pairs.withColumnRenamed("co_count", "new_count")
        publish(txn, pairs.withColumn("old_count", lit(0)))

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        lines, headers = (
            batch.dropna(subset=column).select(f"{column}.*")
            for column in batch.columns
        )
        publish(txn, mirror.merge_changes(txn, lines, headers))

    return maintain_tables(changes, store, initialize, process_batch, trigger_interval)


def serve_recommendations(
    views: DataFrame,
    serving_table: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert one row into ``answers`` per ``view_id``, deduplicating redelivered page views.

    The serving table lookup runs per micro-batch, where Spark can handle skew from hot products.
    """
    handle_requests = make_request_handler(serving_table)
    unique_views = views.select("view_id", "product_id").dropDuplicates(["view_id"])

    def initialize(txn: Transaction) -> None:
        txn.create(
            "answers",
            handle_requests(unique_views).schema,
            id_range_partitioning("view_id"),
        )

    def process_batch(txn: Transaction, requests: DataFrame) -> None:
        txn.upsert("answers", handle_requests(requests), ["view_id"])

    return maintain_tables(
        unique_views, store, initialize, process_batch, trigger_interval
    )
