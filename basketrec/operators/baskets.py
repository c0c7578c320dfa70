"""Baskets: item sets stored as sorted arrays of bounded length.

Most baskets fit in one array, so their item pairs can be generated without a join. Larger baskets
are split into chunks distributed across rows and tasks, and are never truncated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    try_divide,
    when,
)

from basketrec.functions.times import TimestampLike, timestamp_ntz_literal
from basketrec.operators.groups import with_row_number, skewed_join
from basketrec.operators.orders import paid_headers, filter_valid_lines
from basketrec.settings import CUTOFF
from basketrec.sources.scratch import materialize
from basketrec.sources.shop import OrderTables

CHUNK_SIZE_SETTING = "spark.basketrec.chunkSize"
DEFAULT_CHUNK_SIZE = 1000

# Test orders are evaluated twice: on all lines, and on only the lines at or after the cutoff.
SLICES = ("all", "since")


@dataclass(frozen=True)
class Baskets:
    """A table of baskets.

    Attributes:
        chunks: One row per chunk: the key, any basket-level attributes, ``basket_size``,
            ``n_chunks``, ``chunk`` (0-based) and ``items``. Items are sorted in ascending order
            within and across chunks.
        key: The non-null columns that identify a basket.
        is_split: False if every basket is known to be a single chunk.
        is_stored: Whether ``chunks`` is materialized, and therefore cheap to reuse.
    """

    chunks: DataFrame
    key: tuple[str, ...]
    is_split: bool
    is_stored: bool = False

    def items(self, *columns: str) -> DataFrame:
        """Explode to one row per basket and ``item_id``, keeping the given basket columns."""
        return self.chunks.select(*columns, explode("items").alias("item_id"))

    def heads(self) -> DataFrame:
        """Return one row per basket, without its items."""
        return self.chunks.where("chunk = 0").drop("chunk", "items")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Baskets:
        """Add attributes or filter baskets. ``func`` must treat a basket's chunks identically."""
        return replace(self, chunks=func(self.chunks), is_stored=False)

    def where(self, condition: Column | str) -> Baskets:
        """Filter baskets by a condition on their key, attributes or size."""
        return replace(self, chunks=self.chunks.where(condition))

    def whole(self) -> Baskets:
        """Return only the single-chunk baskets."""
        return replace(self.where("n_chunks = 1"), is_split=False)

    def with_fact(self, name: str, value: Column) -> Baskets:
        """Add a basket-level column derived from the key and other attributes."""
        return replace(self, chunks=self.chunks.withColumn(name, value))

    def stored(self) -> Baskets:
        """Materialize the baskets for reuse, unless they are already materialized."""
        if self.is_stored:
            return self
        return replace(self, chunks=materialize(self.chunks), is_stored=True)

    def repack(self, df: DataFrame, key: Sequence[str]) -> Baskets:
        """Pack ``df`` into baskets that are known to be no larger than the current ones."""
        if self.is_split:
            return pack_baskets(materialize(df), key)
        return Baskets(_pack_unchunked(df, key, []), tuple(key), is_split=False)


def chunk_size(spark: SparkSession) -> int:
    """Return the configured maximum number of items per chunk."""
    return int(spark.conf.get(CHUNK_SIZE_SETTING, str(DEFAULT_CHUNK_SIZE)))


def pack_baskets(
    df: DataFrame,
    key: Sequence[str],
    agg_exprs: Sequence[Column] = (),
    wanted: DataFrame | None = None,
) -> Baskets:
    """Group ``df`` by ``key`` into baskets of distinct ``item_id``.

    ``agg_exprs`` are aliased aggregates over a basket's rows. ``df`` is scanned once, and again
    only if some basket's row count reaches the chunk size.

    ``wanted`` has one row per basket to keep, keyed by a subset of the key columns, and may add
    attributes. It is joined after aggregation, when each order has been reduced to one row.
    """
    key = list(key)
    unchunked, oversized_keys = _pack_small(df, key, agg_exprs, wanted)
    if oversized_keys is None:
        return Baskets(unchunked, tuple(key), is_split=False, is_stored=True)
    chunked = _pack_chunked(
        skewed_join(df, oversized_keys, key, "left_semi"), key, agg_exprs, wanted
    )
    return Baskets(unchunked.unionByName(chunked), tuple(key), is_split=True)


def order_baskets(orders: OrderTables, *header_columns: str) -> Baskets:
    """Build one basket per paid order, including the given order header columns."""
    return pack_baskets(
        _select_item_rows(orders),
        ["order_id"],
        wanted=_select_paid_headers(orders, *header_columns),
    )


def dated_baskets(orders: OrderTables) -> Baskets:
    """Build baskets for paid orders with a non-null ``basket_time`` (earliest line timestamp)."""
    basket_time = F.min("date_created").alias("basket_time")
    baskets = pack_baskets(
        _select_item_rows(orders),
        ["order_id"],
        [basket_time],
        _select_paid_headers(orders),
    )
    return baskets.where("basket_time IS NOT NULL")


def sliced_baskets(orders: OrderTables, since: TimestampLike = CUTOFF) -> Baskets:
    """Build one basket per ``slice`` and paid order.

    The cutoff applies to individual lines, so it can split an order.
    """
    item_rows = _select_item_rows(orders)
    key = ("slice", "order_id")
    recent_item = when(
        col("date_created") >= timestamp_ntz_literal(since), col("item_id")
    )
    recent_items = sort_array(collect_set(recent_item)).alias("recent")
    packed, oversized_keys = _pack_small(
        item_rows, ["order_id"], [recent_items], _select_paid_headers(orders)
    )
    stacked = packed.selectExpr(
        "stack(2, 'all', items, 'since', recent) (slice, items)", "order_id"
    )
    unchunked = _as_single_chunks(stacked.where("size(items) > 0"))
    if oversized_keys is None:
        return Baskets(unchunked, key, is_split=False, is_stored=True)
    oversized_rows = skewed_join(item_rows, oversized_keys, ["order_id"], "left_semi")
    chunked = _pack_chunked(
        with_slices(oversized_rows, "date_created", since), list(key)
    )
    return Baskets(unchunked.unionByName(chunked), key, is_split=True)


def holdout_baskets(orders: OrderTables, since: TimestampLike = CUTOFF) -> Baskets:
    """Build baskets for the ``since`` slice only."""
    recent_lines = orders.lines.where(
        col("date_created") >= timestamp_ntz_literal(since)
    )
    return order_baskets(replace(orders, lines=recent_lines))


def with_slices(df: DataFrame, time_column: str, since: TimestampLike) -> DataFrame:
    """Explode each row into one row per ``slice`` that its timestamp falls in."""
    slices = when(
        col(time_column) >= timestamp_ntz_literal(since), lit(list(SLICES))
    ).otherwise(lit(["all"]))
    return df.withColumn("slice", explode(slices))


def size_profile(baskets: Baskets) -> DataFrame:
    """Count baskets and ordered pairs by size, with the share of pairs at that size or larger."""
    histogram = (
        baskets.heads()
        .groupBy("basket_size")
        .agg(count("*").alias("n_baskets"))
        .withColumn("n_pairs", expr("n_baskets * basket_size * (basket_size - 1)"))
    )
    # n lines yield fewer than sqrt(2n) distinct sizes, so this unpartitioned window stays small.
    cumulative_window = Window.orderBy(desc("basket_size"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = try_divide(
        F.sum("n_pairs").over(cumulative_window), F.sum("n_pairs").over(total_window)
    )
    return histogram.withColumn("pair_share_at_least", share)


def _select_item_rows(orders: OrderTables) -> DataFrame:
    return filter_valid_lines(orders.lines).selectExpr(
        "order_id", "product_id AS item_id", "date_created"
    )


def _select_paid_headers(orders: OrderTables, *columns: str) -> DataFrame:
    return paid_headers(orders).select("order_id", *columns)


def _chosen(
    baskets: DataFrame, key: Sequence[str], wanted: DataFrame | None
) -> DataFrame:
    if wanted is None:
        return baskets
    join_keys = [name for name in key if name in wanted.columns]
    return baskets.join(
        wanted,
        join_keys,
        "inner" if len(wanted.columns) > len(join_keys) else "left_semi",
    )


def _as_single_chunks(packed: DataFrame) -> DataFrame:
    return packed.selectExpr(
        "*", "size(items) AS basket_size", "1 AS n_chunks", "0 AS chunk"
    )


def _pack_unchunked(
    df: DataFrame, key: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    items = expr("sort_array(collect_set(item_id)) AS items")
    return _as_single_chunks(df.groupBy(*key).agg(items, *agg_exprs))


def _pack_small(
    df: DataFrame, key: list[str], agg_exprs: Sequence[Column], wanted: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return materialized baskets with fewer rows than the chunk size, and any oversized keys.

    Each task shuffles at most one chunk of rows per basket. A single pass therefore packs the small
    baskets and identifies those that :func:`_pack_chunked` must read in full, without hot keys.
    """
    limit = chunk_size(df.sparkSession)
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    capped_rows = df.withColumn("_row", row_number).where(col("_row") <= limit)
    packed = _pack_unchunked(capped_rows, key, [*agg_exprs, count("*").alias("_rows")])
    packed = materialize(_chosen(packed, key, wanted))
    unchunked = packed.where(col("_rows") < limit).drop("_rows")
    oversized_keys = packed.where(col("_rows") == limit).select(*key)
    return unchunked, None if oversized_keys.isEmpty() else materialize(oversized_keys)


def _pack_chunked(
    df: DataFrame,
    key: list[str],
    agg_exprs: Sequence[Column] = (),
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Split baskets of any size into chunks, using range-partitioned row numbers."""
    df, limit = materialize(df), chunk_size(df.sparkSession)
    numbered_items = with_row_number(
        df.select(*key, "item_id").distinct(), key, ["item_id"], "_position"
    )
    basket_size = expr("int(count(DISTINCT item_id)) AS basket_size")
    headers = df.groupBy(*key).agg(basket_size, *agg_exprs)
    headers = headers.withColumn("n_chunks", expr(f"int(ceil(basket_size / {limit}))"))
    chunks = (
        numbered_items.withColumn("chunk", expr(f"int((_position - 1) div {limit})"))
        .groupBy(*key, "chunk")
        .agg(expr("sort_array(collect_list(item_id)) AS items"))
    )
    return skewed_join(chunks, _chosen(headers, key, wanted), key)
