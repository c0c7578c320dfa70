"""Helpers for timezone-naive shop timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, lit

TimestampLike = str | datetime


def timestamp_ntz_literal(timestamp: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime or ISO 8601 string."""
    parsed = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    if parsed.tzinfo is not None:
        raise ValueError(f"shop time has no zone, got {timestamp!r}")
    return lit(parsed.isoformat()).cast("timestamp_ntz")


def count_full_intervals(start: Column, end: Column, interval: timedelta) -> Column:
    """Count the full intervals from ``start`` to ``end``, or return 0 if ``end`` is earlier."""
    return greatest(call_function("div", end - start, lit(interval)), lit(0))
