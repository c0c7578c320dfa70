"""Extract paid order lines from separate streams of lines and headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull
from pyspark.sql.streaming import StreamingQuery

from basketrec.operators.changes import LINE_KEY
from basketrec.operators.groups import skewed_join
from basketrec.operators.orders import as_order_lines, paid_headers, filter_valid_lines
from basketrec.sources.shop import OrderTables
from basketrec.sources.table_store import TableStore, Transaction, id_range_partitioning
from basketrec.streaming.runner import maintain_tables


def extract_order_lines(
    streams: OrderTables, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated paid lines to ``order_lines`` once both line and header have arrived.

    They can arrive in either order, with unbounded delay. Spark cannot split a skewed key in a
    stream-stream join, so each micro-batch is instead joined with tables of paid headers and
    pending lines. These are range-partitioned by ``order_id``, and a batch reads only the
    partitions it affects.
    """
    lines = filter_valid_lines(streams.lines).select(
        "order_id", LINE_KEY, "product_id", "product_qty", "customer_id", "date_created"
    )
    headers = paid_headers(streams).selectExpr(
        "order_id", "customer_id AS buyer", "status"
    )
    events = lines.unionByName(headers, True)
    has_header = isnotnull("status")

    def initialize(txn: Transaction) -> None:
        txn.create("paid_headers", headers.schema, id_range_partitioning("order_id"))
        txn.create("waiting_lines", events.schema, id_range_partitioning("order_id"))
        txn.create(
            "order_lines",
            as_order_lines(events).schema,
            id_range_partitioning("order_id"),
        )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        def append_new_rows(table_name: str, df: DataFrame) -> None:
            txn.append(table_name, df.subtract(txn.read_near(table_name, df)))

        batch_headers = batch.where(has_header).select(*headers.columns)
        append_new_rows("paid_headers", batch_headers)
        pending_lines = txn.read_near("waiting_lines", batch_headers)
        matched_lines = skewed_join(
            pending_lines, batch_headers, ["order_id"], "left_semi"
        )
        candidates = (
            batch.where(~has_header).unionByName(matched_lines).select(*lines.columns)
        )
        candidates = skewed_join(
            candidates, txn.read_near("paid_headers", batch), ["order_id"], "left"
        )
        candidates = txn.upsert(
            "waiting_lines", candidates, ["order_id", LINE_KEY], deleted=has_header
        )
        paid_lines = candidates.where(has_header).withColumn(
            "customer_id", coalesce("buyer", "customer_id")
        )
        append_new_rows("order_lines", as_order_lines(paid_lines))

    return maintain_tables(events, store, initialize, process_batch, trigger_interval)
