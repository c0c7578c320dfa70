"""Best-selling items over sliding windows of whole days.

Order lines can arrive arbitrarily late, so no window can be finalized, and a windowed aggregation
would keep every sale in state once per window. Instead, this job stores each sale once, partitioned
by day, and recomputes the windows affected by each micro-batch, reading only the days they cover.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    lag,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from basketrec.operators.groups import (
    order_by_score_desc,
    build_label_grid,
    top_k_per_group,
)
from basketrec.operators.orders import get_paid_lines
from basketrec.settings import LIST_LENGTH
from basketrec.sources.shop import OrderTables
from basketrec.sources.table_store import TableStore, Transaction, id_range_partitioning
from basketrec.streaming.runner import maintain_tables

_DAY_EXPR = "unix_date(date(date_created)) AS day"
_DAYS_PER_PARTITION = 14


def track_best_sellers(
    orders: OrderTables,
    store: TableStore,
    window_days: int = 7,
    k: int = LIST_LENGTH,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``best_sellers``, the top ``k`` items by order count in each sliding window.

    A window starts at each midnight and spans ``window_days`` days. The order lines must be a
    stream and the headers a static table.
    """

    def initialize(txn: Transaction) -> None:
        sales_schema = StructType.fromDDL("day int, item_id long, order_id long")
        txn.create(
            "sales", sales_schema, id_range_partitioning("day", _DAYS_PER_PARTITION)
        )
        top_items = _top_items_per_window(
            _count_orders_per_window(txn.read("sales"), window_days), k
        )
        txn.create("best_sellers", top_items.schema)

    def process_batch(txn: Transaction, lines: DataFrame) -> None:
        lines = lines.where("date_created IS NOT NULL")
        paid_lines = get_paid_lines(replace(orders, lines=lines))
        sales = paid_lines.selectExpr(
            _DAY_EXPR, "product_id AS item_id", "order_id"
        ).distinct()
        txn.upsert("sales", sales, sales.columns)

        batch_days = [
            row.day for row in lines.selectExpr(_DAY_EXPR).distinct().collect()
        ]
        window_starts = {
            day - offset for day in batch_days for offset in range(window_days)
        }
        covered_days = {
            start + offset for start in window_starts for offset in range(window_days)
        }
        stored_sales = txn.read_near(
            "sales", build_label_grid(txn.spark, day=covered_days or [0])
        )
        counts = _count_orders_per_window(
            stored_sales.where(_isin_with_bounds("day", covered_days)), window_days
        )
        top_items = _top_items_per_window(
            counts.where(_isin_with_bounds("start", window_starts)), k
        )
        txn.upsert("best_sellers", top_items, ["window_start", "rank"])

    return maintain_tables(
        orders.lines, store, initialize, process_batch, trigger_interval
    )


def _isin_with_bounds(column: str, days: set[int]) -> Column:
    """Build an IN predicate with explicit min/max bounds to enable data skipping."""
    in_range = col(column).between(min(days, default=1), max(days, default=0))
    return in_range & expr(f"{column} IN ({', '.join(map(str, days or [0]))})")


def _count_orders_per_window(sales: DataFrame, window_days: int) -> DataFrame:
    """Count distinct orders per window and item.

    A sale is skipped in windows that already contain an earlier sale of the same order and item.
    """
    previous_day = lag("day").over(
        Window.partitionBy("order_id", "item_id").orderBy("day")
    )
    window_starts = sequence(greatest(col("day") - window_days, "earlier") + 1, "day")
    exploded = sales.withColumn("earlier", previous_day).withColumn(
        "start", explode(window_starts)
    )
    return exploded.groupBy("start", "item_id").agg(count("*").alias("freq"))


def _top_items_per_window(counts: DataFrame, k: int) -> DataFrame:
    popularity = col("freq") / F.max("freq").over(Window.partitionBy("start"))
    return top_k_per_group(
        counts, ["start"], order_by_score_desc("freq", "item_id"), k
    ).select(
        date_from_unix_date("start").alias("window_start"),
        "rank",
        "item_id",
        "freq",
        popularity.alias("popularity"),
    )
