"""Schema definitions and validation for the shop's source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_REAL = DoubleType()
_TIME = TimestampNTZType()


class SourceError(Exception):
    """A source table is missing, unreadable or does not match its expected schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LINES = _build_schema(
    order_item_id=_ID,
    order_id=_ID,
    product_id=_ID,
    product_qty=_INT,
    customer_id=_ID,
    date_created=_TIME,
    product_net_revenue=_REAL,
)
HEADERS = _build_schema(
    order_id=_ID, customer_id=_ID, status=_TEXT, date_created=_TIME, country=_TEXT
)

_CHANGE_METADATA = _build_schema(
    change_id=_ID, op=_TEXT, changed_at=_TIME, arrived_at=_TIME
)
LINE_CHANGES = StructType(_CHANGE_METADATA.fields + LINES.fields)
HEADER_CHANGES = StructType(_CHANGE_METADATA.fields + HEADERS.fields)

LINE_DUMP = _build_schema(row_id=_ID, file_name=_TEXT, raw_text=_TEXT)
PRODUCTS = _build_schema(
    product_id=_ID,
    name=_TEXT,
    category=_TEXT,
    price=_REAL,
    stock_status=_TEXT,
    description=_TEXT,
)
CURATED_LINKS = _build_schema(link_id=_ID, item_id=_ID, rec_id=_ID, slot=_INT)
PAGE_VIEWS = _build_schema(
    view_id=_ID,
    visitor=_TEXT,
    customer_id=_ID,
    product_id=_ID,
    viewed_at=_TIME,
    arrived_at=_TIME,
)
SERVING = _build_schema(item_id=_ID, recommended_id=_ID, rank_item=_INT, score=_REAL)

SCHEMAS_BY_TABLE = {
    "train_lines": LINES,
    "train_headers": HEADERS,
    "test_lines": LINES,
    "test_headers": HEADERS,
    "line_changes": LINE_CHANGES,
    "header_changes": HEADER_CHANGES,
    "line_dump": LINE_DUMP,
    "products": PRODUCTS,
    "curated_links": CURATED_LINKS,
    "page_views": PAGE_VIEWS,
}

# Source types that convert losslessly to each expected type. A timestamp is read as UTC time.
_COMPATIBLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}


def check_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise :class:`SourceError` listing every missing column and type mismatch.

    Reading with an explicit schema alone would silently fill missing columns with nulls.
    """
    dtypes = {field.name.lower(): field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in dtypes:
            errors.append(f"column {field.name} is missing")
        elif dtypes[field.name] not in {
            expected_type,
            *_COMPATIBLE_TYPES.get(expected_type, ()),
        }:
            errors.append(
                f"column {field.name} is {dtypes[field.name]}, not {expected_type}"
            )
    if errors:
        raise SourceError(f"table {table}: {'; '.join(errors)}")
