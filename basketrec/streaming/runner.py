"""Start streaming queries. Each job stores its output and checkpoint under one root directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketrec.sources.scratch import materialize, scratch_scope
from basketrec.sources.table_store import TableStore, Transaction


def maintain_tables(
    stream: DataFrame,
    store: TableStore,
    initialize: Callable[[Transaction], None],
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, with one transaction on ``store`` per batch.

    With a ``trigger_interval`` such as ``"5 minutes"``, batches run periodically. Otherwise the
    query processes all available data and stops. On the first run, ``initialize`` creates the
    tables so they can be read before any data arrives.

    After a restart, Spark replays the last batch. Commits are atomic, so no rows are lost or
    duplicated as long as ``process_batch`` is idempotent.
    """

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(), store.transaction() as txn:
            process_batch(txn, materialize(batch, store.spark))

    with scratch_scope(), store.transaction() as txn:
        if not txn.notes.get("begun"):
            initialize(txn)
            txn.notes["begun"] = True
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{store.root}/checkpoint").start()
