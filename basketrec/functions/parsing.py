"""Strict parsers for the fields of a tab-separated database export.

Spark's casts trim whitespace, accept other formats and raise in ANSI mode. These parsers return
null for any value that does not exactly match the export format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

# Sentinels the export uses for null values and missing timestamps.
NULL_FIELD = "\\N"
ZERO_TIME = "0000-00-00 00:00:00"

_INTEGER = r"\A-?[0-9]+\z"
_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def parse_integer(field: Column, sql_type: str) -> Column:
    """Parse an optional minus sign and ASCII digits as ``sql_type``. Overflow returns null."""
    return when(field.rlike(_INTEGER), field.try_cast(sql_type))


def parse_time(field: Column) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM:SS`` timestamp. Invalid dates and times return null."""
    return when(field.rlike(_TIME), field.try_cast("timestamp_ntz"))
