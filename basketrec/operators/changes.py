"""Apply row-level change data capture (CDC) logs and update counts incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from basketrec.functions.bloom import bloom_semi_join
from basketrec.operators.baskets import pack_baskets
from basketrec.operators.counts import Counts
from basketrec.operators.groups import skewed_join, top_k_per_group
from basketrec.operators.pairs import generate_cross_basket_pairs, generate_basket_pairs
from basketrec.sources.scratch import materialize
from basketrec.sources.shop import OrderTables

LINE_KEY = "order_item_id"
HEADER_KEY = "order_id"


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the change with the highest ``change_id`` per key, with an ``is_deleted`` flag."""
    latest = top_k_per_group(changes, [key], [desc("change_id")], 1).drop("rank")
    return latest.withColumn("is_deleted", expr("op <=> 'delete'"))


def apply_changes(
    orders: OrderTables, line_changes: DataFrame, header_changes: DataFrame
) -> OrderTables:
    """Return a view of the order tables with both change logs applied. Nothing is written."""

    def merge_changes(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
        upserts = (
            get_latest_changes(changes, key).where("NOT is_deleted").select(*df.columns)
        )
        unchanged = skewed_join(df, changes.select(key).distinct(), [key], "left_anti")
        return upserts.unionByName(unchanged)

    return replace(
        orders,
        lines=merge_changes(orders.lines, line_changes, LINE_KEY),
        headers=merge_changes(orders.headers, header_changes, HEADER_KEY),
    )


def compute_count_deltas(before: DataFrame, after: DataFrame) -> Counts:
    """Compute the signed count deltas between two snapshots of the changed baskets.

    ``before`` and ``after`` contain ``(order_id, item_id)`` for the affected orders only. Pairs of
    two unchanged items are never generated, so adding one line to a very large order is cheap.
    """
    snapshots = before.selectExpr(
        "order_id", "item_id", "1 AS was", "0 AS now"
    ).unionByName(after.selectExpr("order_id", "item_id", "0 AS was", "1 AS now"))
    presence_flags = [F.max("was").alias("was"), F.max("now").alias("now")]
    order_items = materialize(
        snapshots.groupBy("order_id", "item_id").agg(*presence_flags)
    )
    order_items = order_items.withColumn("step", expr("now - was"))

    totals = order_items.groupBy("order_id").agg(*presence_flags)
    totals = totals.agg(expr("coalesce(sum(now - was), 0) AS n_baskets"))
    items = (
        order_items.groupBy("item_id")
        .agg(F.sum("step").alias("freq"))
        .where("freq != 0")
    )

    # Split each order into up to three groups of items: added (+1), removed (-1), unchanged (0).
    sub_baskets = pack_baskets(order_items, ["order_id", "step"]).stored()
    changed = sub_baskets.where("step != 0")
    unchanged = sub_baskets.where("step = 0")
    pairs = (
        generate_cross_basket_pairs(changed, unchanged, ["order_id"], "step")
        .selectExpr(
            "step", "least(item_id, rec_id) item_id", "greatest(item_id, rec_id) rec_id"
        )
        .unionByName(generate_basket_pairs(changed, "step"))
        .groupBy("item_id", "rec_id")
        .agg(F.sum("step").alias("co_count"))
        .where("co_count != 0")
    )
    return Counts(totals, items, pairs)


def apply_count_deltas(
    current: DataFrame, deltas: DataFrame, key_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Return ``old_count`` and ``new_count`` per key in ``deltas``, treating missing rows as 0."""
    deltas = materialize(deltas.withColumnRenamed(count_col, "_difference"))
    return (
        bloom_semi_join(current, deltas, key_cols)
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            expr(f"coalesce(sum({count_col}), 0) AS old_count"),
            expr(f"coalesce(sum({count_col}), 0) + sum(_difference) AS new_count"),
        )
    )
