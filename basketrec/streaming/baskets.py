"""Incremental basket-level aggregates that handle late and out-of-order lines.

Previously seen lines and paid headers are partitioned by order id range. Each micro-batch reads
only the affected partitions and applies its deltas to running totals.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from basketrec.functions.metrics import METRICS, case_metrics
from basketrec.operators.baskets import pack_baskets
from basketrec.operators.changes import compute_count_deltas
from basketrec.operators.evaluation import match_cases
from basketrec.operators.orders import paid_headers, get_paid_lines
from basketrec.plans.tallies import apply_tally_deltas
from basketrec.settings import LIST_LENGTH
from basketrec.sources.scratch import materialize
from basketrec.sources.shop import OrderTables
from basketrec.sources.table_store import TableStore, Transaction, id_range_partitioning
from basketrec.streaming.runner import maintain_tables

_CASE_COUNTS = ("n_skipped", "n_cases")
# Sum as decimals so that contributions can be retracted exactly, in any order.
_SUM_TYPES = dict.fromkeys(_CASE_COUNTS, "long") | dict.fromkeys(
    METRICS, "decimal(38, 20)"
)


def track_pair_counts(
    orders: OrderTables, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain ``pair_counts`` from streaming lines and static headers."""
    state = _PaidLineState(orders)

    def init_tables(txn: Transaction) -> None:
        txn.create(
            "pair_counts",
            StructType.fromDDL("item_id long, rec_id long, co_count long"),
        )

    def process_batch(txn: Transaction, lines: DataFrame) -> None:
        apply_tally_deltas(
            txn, "pair_counts", compute_count_deltas(*state.reopen(txn, lines)).pairs
        )

    return maintain_tables(orders.lines, store, init_tables, process_batch, every)


def track_daily_metrics(
    orders: OrderTables,
    rec_lists: DataFrame,
    store: TableStore,
    k: int = LIST_LENGTH,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one model's ``daily_metrics`` from streaming lines and static headers.

    An order is assigned to the day of its earliest dated line. A late line changes the order's
    evaluation cases and can move the order to an earlier day; both days are then corrected.
    """
    top_k = materialize(
        rec_lists.selectExpr("item_id", f"slice(entries.rec_id, 1, {k}) AS rec_ids")
    )
    state = _PaidLineState(orders, "date(date_created) AS order_day")

    def init_tables(txn: Transaction) -> None:
        sums_ddl = ", ".join(["order_day date", *map(" ".join, _SUM_TYPES.items())])
        order_schema = StructType.fromDDL(f"order_id long, {sums_ddl}")
        txn.create("order_results", order_schema, id_range_partitioning("order_id"))
        txn.create("daily_sums", StructType.fromDDL(sums_ddl))
        txn.create(
            "daily_metrics", _compute_metric_means(txn.read("daily_sums")).schema
        )

    def process_batch(txn: Transaction, lines: DataFrame) -> None:
        _, updated_lines = state.reopen(txn, lines)
        stored_results = txn.read_near("order_results", updated_lines)
        new = txn.upsert(
            "order_results",
            _compute_order_metrics(updated_lines, top_k, k),
            ["order_id"],
        )
        old = stored_results.join(new, "order_id", "left_semi")
        deltas = new.unionByName(
            old.withColumns({name: -col(name) for name in _SUM_TYPES})
        )
        by_day = (
            txn.read("daily_sums")
            .unionByName(deltas.drop("order_id"))
            .groupBy("order_day")
        )
        sums = by_day.agg(*(F.sum(name).alias(name) for name in _SUM_TYPES))
        txn.replace("daily_sums", sums.where("n_skipped + n_cases > 0"))
        txn.replace("daily_metrics", _compute_metric_means(txn.read("daily_sums")))

    return maintain_tables(orders.lines, store, init_tables, process_batch, every)


class _PaidLineState:
    """Persisted state of the paid lines seen so far. Paid headers are refreshed once per run."""

    def __init__(self, orders: OrderTables, *extra_columns: str) -> None:
        self._orders, self._has_headers = orders, False
        self._columns = ["order_id", "product_id AS item_id", *extra_columns]

    def reopen(self, txn: Transaction, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Upsert a batch's paid lines; return all lines of the affected orders before and after."""
        if not self._has_headers:
            paid_df = paid_headers(self._orders).select(
                "order_id", "customer_id", "status"
            )
            txn.create(
                "paid_headers", paid_df.schema, id_range_partitioning("order_id")
            )
            txn.append("paid_headers", paid_df)
            self._has_headers = True
        headers = txn.read_near("paid_headers", lines)
        batch_orders = replace(self._orders, lines=lines, headers=headers)
        new_lines = materialize(
            get_paid_lines(batch_orders).selectExpr(*self._columns).distinct()
        )
        if "seen_lines" not in txn:
            txn.create(
                "seen_lines", new_lines.schema, id_range_partitioning("order_id")
            )
        affected_ids = new_lines.select("order_id").distinct()
        before = txn.read_near("seen_lines", new_lines).join(
            affected_ids, "order_id", "left_semi"
        )
        before = materialize(before)
        return before, txn.upsert(
            "seen_lines", before.union(new_lines).distinct(), ["order_id"]
        )


def _compute_metric_means(sums: DataFrame) -> DataFrame:
    return sums.withColumns(
        {name: try_divide(col(name).cast("double"), "n_cases") for name in METRICS}
    )


def _compute_order_metrics(lines: DataFrame, rec_lists: DataFrame, k: int) -> DataFrame:
    """Count skipped and scored cases and sum each metric, per dated order that has cases."""
    baskets = pack_baskets(lines, ["order_id"], [F.min("order_day").alias("order_day")])
    return (
        match_cases(
            baskets.where("order_day IS NOT NULL"), rec_lists, keep_skipped=True
        )
        .withColumns(case_metrics(k))
        .groupBy("order_id", "order_day")
        .agg(
            expr("count_if(hit_ranks IS NULL) AS n_skipped"),
            expr("count(hit_ranks) AS n_cases"),
            *(F.sum(col(name).cast(_SUM_TYPES[name])).alias(name) for name in METRICS),
        )
    )
