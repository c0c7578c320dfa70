"""Clean raw order tables into the paid order lines used as input to every model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from basketrec.functions.times import TimestampLike, timestamp_ntz_literal
from basketrec.settings import CUTOFF
from basketrec.sources.shop import OrderTables


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep lines that have order and product ids and are neither refunded nor voided."""
    return lines.where(
        "order_id IS NOT NULL AND product_id IS NOT NULL AND product_qty > 0"
    )


def paid_headers(orders: OrderTables) -> DataFrame:
    """Return the order headers whose status is in ``orders.statuses``."""
    return orders.headers.where(col("status").isin(*orders.statuses))


def get_paid_lines(orders: OrderTables) -> DataFrame:
    """Return the valid lines of paid orders with their ``status``, keeping duplicates.

    Uses the header's ``customer_id``, falling back to the line's when it is null.
    """
    headers = paid_headers(orders).selectExpr(
        "order_id", "customer_id AS _buyer", "status"
    )
    return (
        filter_valid_lines(orders.lines)
        .join(headers, "order_id")
        .withColumn("customer_id", coalesce("_buyer", "customer_id"))
        .select(*orders.lines.columns, "status")
    )


def order_lines(orders: OrderTables) -> DataFrame:
    """Return distinct paid lines. A product can repeat in an order with a different quantity."""
    return as_order_lines(get_paid_lines(orders))


def as_order_lines(paid_lines: DataFrame) -> DataFrame:
    """Select the six extract columns from batch or streaming paid lines and deduplicate."""
    return paid_lines.selectExpr(
        "order_id",
        "product_id",
        "product_qty AS prod_qty",
        "customer_id",
        "date_created AS dt",
        "status",
    ).distinct()


def get_lines_since(orders: OrderTables, since: TimestampLike = CUTOFF) -> DataFrame:
    """Return order lines created at or after ``since``. Orders may be partially included."""
    return order_lines(orders).where(col("dt") >= timestamp_ntz_literal(since))


def get_customer_histories(orders: OrderTables) -> DataFrame:
    """Return all distinct ``(customer_id, item_id)`` purchases, excluding guest orders."""
    customer_lines = get_paid_lines(orders).where("customer_id IS NOT NULL")
    return customer_lines.selectExpr("customer_id", "product_id AS item_id").distinct()
