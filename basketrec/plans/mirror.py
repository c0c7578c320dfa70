"""A change data capture (CDC) mirror of the order tables, with incrementally maintained counts.

Each mirrored row stores its last applied change id, and deleted rows remain as tombstones, so stale
out-of-order changes are ignored and replays are idempotent. All functions run inside the caller's
transaction, so the mirror and its counts are updated atomically.

The mirrored tables are range-partitioned by key, and valid lines are also stored range-partitioned
by order id, so a batch reads only the partitions that cover its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit

from basketrec.functions.bloom import bloom_prefilter, bloom_semi_join
from basketrec.operators.baskets import order_baskets
from basketrec.operators.changes import (
    HEADER_KEY,
    LINE_KEY,
    compute_count_deltas,
    get_latest_changes,
    apply_count_deltas,
)
from basketrec.operators.counts import (
    Counts,
    count_total_baskets,
    count_items,
    count_pairs,
)
from basketrec.operators.groups import skewed_join
from basketrec.operators.orders import paid_headers, filter_valid_lines
from basketrec.plans.tallies import apply_tally_deltas, read_tally
from basketrec.session import run_concurrently
from basketrec.sources.scratch import materialize
from basketrec.sources.shop import OrderTables
from basketrec.sources.table_store import Snapshot, Transaction, id_range_partitioning


def initialize_mirror(txn: Transaction, orders: OrderTables) -> None:
    """Copy the source tables, deduplicating the lines. No-op if the mirror already exists."""
    if "lines" in txn:
        return
    cdc_defaults = {"change_id": lit(None).cast("long"), "is_deleted": lit(False)}
    run_concurrently(
        txn.spark,
        lambda: _start(
            txn,
            "lines",
            _deduplicate_lines(orders.lines).withColumns(cdc_defaults),
            LINE_KEY,
        ),
        lambda: _start(
            txn, "headers", orders.headers.withColumns(cdc_defaults), HEADER_KEY
        ),
    )
    txn.notes["statuses"] = list(orders.statuses)


def read_mirrored_orders(snapshot: Snapshot) -> OrderTables:
    """Read the current order tables, excluding tombstones and CDC columns."""
    lines, headers = (
        snapshot.read(name).where("NOT is_deleted").drop("change_id", "is_deleted")
        for name in ("lines", "headers")
    )
    return OrderTables(lines, headers, tuple(snapshot.notes["statuses"]))


def initialize_counts(txn: Transaction) -> None:
    """Compute basket, item and pair counts over the full mirror. No-op if they already exist."""
    if "pair_counts" in txn:
        return
    orders = read_mirrored_orders(txn)
    baskets = order_baskets(orders).stored()
    run_concurrently(
        txn.spark,
        lambda: _start(
            txn, "order_items", _select_order_items(orders.lines), "order_id"
        ),
        lambda: txn.replace("basket_count", count_total_baskets(baskets)),
        lambda: apply_tally_deltas(txn, "item_counts", count_items(baskets)),
        lambda: apply_tally_deltas(txn, "pair_counts", count_pairs(baskets)),
    )


def read_counts(snapshot: Snapshot) -> Counts:
    """Read the current basket, item and pair counts."""
    items = read_tally(snapshot, "item_counts")
    pairs = read_tally(snapshot, "pair_counts")
    return Counts(snapshot.read("basket_count"), items, pairs)


def merge_changes(
    txn: Transaction, line_changes: DataFrame, header_changes: DataFrame
) -> DataFrame | None:
    """Apply inserts, updates and deletes to the mirror, keeping the highest ``change_id`` per key.

    If the mirror has counts, they are updated too. Only affected orders are recounted, and pairs
    and items whose count drops to 0 are removed.

    Returns:
        The changed pairs with ``old_count`` and ``new_count``, or None if the mirror has no counts.
    """
    (old_lines, new_lines), (old_headers, new_headers) = run_concurrently(
        txn.spark,
        lambda: _merge_table(txn, "lines", line_changes, LINE_KEY),
        lambda: _merge_table(txn, "headers", header_changes, HEADER_KEY),
    )
    if "pair_counts" not in txn:
        return None

    # A moved or deleted line also affects its previous order.
    affected_orders = (
        old_lines.union(new_lines)
        .select("order_id")
        .union(new_headers.select("order_id"))
    )
    affected_orders = materialize(affected_orders.dropna().distinct())
    items_before, headers_after = (
        materialize(
            bloom_semi_join(
                txn.read_near(name, affected_orders), affected_orders, ["order_id"]
            )
        )
        for name in ("order_items", "headers")
    )
    items_after = items_before.join(new_lines, LINE_KEY, "left_anti")
    items_after = _select_order_items(new_lines.where("NOT is_deleted")).unionByName(
        items_after
    )
    headers_before = headers_after.join(
        new_headers, HEADER_KEY, "left_anti"
    ).unionByName(old_headers)

    def filter_paid(items: DataFrame, headers: DataFrame) -> DataFrame:
        orders = OrderTables(items, headers, tuple(txn.notes["statuses"]))
        paid_orders = paid_headers(orders).where("NOT is_deleted")
        return skewed_join(items, paid_orders, ["order_id"], "left_semi")

    deltas = compute_count_deltas(
        filter_paid(items_before, headers_before),
        filter_paid(items_after, headers_after),
    )
    basket_count = (
        txn.read("basket_count")
        .union(deltas.totals)
        .selectExpr("sum(n_baskets) n_baskets")
    )
    pair_keys = ["item_id", "rec_id"]
    changed_pairs = materialize(
        apply_count_deltas(txn.read("pair_counts"), deltas.pairs, pair_keys, "co_count")
    )
    pair_deltas = changed_pairs.selectExpr(
        *pair_keys, "new_count - old_count AS co_count"
    )
    orders_after = affected_orders.join(items_after, "order_id", "left")
    run_concurrently(
        txn.spark,
        lambda: txn.upsert(
            "order_items", orders_after, ["order_id"], isnull("item_id")
        ),
        lambda: txn.replace("basket_count", basket_count),
        lambda: apply_tally_deltas(txn, "item_counts", deltas.items),
        lambda: apply_tally_deltas(txn, "pair_counts", pair_deltas),
    )
    return changed_pairs


def _start(
    txn: Transaction, table_name: str, df: DataFrame, partition_key: str
) -> None:
    txn.create(table_name, df.schema, id_range_partitioning(partition_key))
    txn.append(table_name, df)


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate lines. Only rows whose id may be duplicated are shuffled for comparison."""
    duplicate_keys = materialize(lines.groupBy(LINE_KEY).count().where("count > 1"))
    maybe_duplicate = bloom_prefilter(lines, duplicate_keys, [LINE_KEY])
    return lines.where(~maybe_duplicate).union(lines.where(maybe_duplicate).distinct())


def _select_order_items(lines: DataFrame) -> DataFrame:
    return filter_valid_lines(lines).selectExpr(
        "order_id", LINE_KEY, "product_id AS item_id"
    )


def _merge_table(
    txn: Transaction, table_name: str, changes: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Upsert changes newer than the stored rows. Return the replaced rows and the upserted rows."""
    current = materialize(
        bloom_semi_join(txn.read_near(table_name, changes), changes, [key])
    )
    latest = get_latest_changes(changes, key).select(*current.columns)
    applied = current.selectExpr(f"{key} AS _key", "change_id AS _applied")
    new_changes = latest.join(
        applied, expr(f"{key} = _key AND change_id <= _applied"), "left_anti"
    )
    new_changes = txn.upsert(table_name, new_changes, [key])
    return current.join(new_changes, key, "left_semi"), new_changes
