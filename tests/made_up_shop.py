"""Small shop datasets for tests. All rows are synthetic, and malformed rows are intentional."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from basketrec.settings import CART_STATUSES, CUTOFF, PAID_STATUS
from basketrec.sources import schemas
from basketrec.sources.shop import OrderTables

AT_CUTOFF = datetime.fromisoformat(CUTOFF)
TICK = timedelta(microseconds=1)

SMALL_BASKETS = [
    *([10, 20, 30], [10, 20], [10, 20], [10, 40], [30, 40]),
    *([40, 50], [40], [60], [10], [30, 40, 50]),
]

# The hot product has nearly the largest ID, so items that backfill lists are often co-purchased too.
HOT, HUGE_ID, LONER, NEWCOMER = 90, 2**40, 77, 88
_PRODUCTS = [*range(28), HUGE_ID]

_TPCH_SCHEMAS = {
    "lineitem": pa.schema(
        {"l_orderkey": "int64", "l_partkey": "int64", "l_quantity": "double"}
    ),
    "orders": pa.schema({"o_orderkey": "int64", "o_orderstatus": "string"}),
}
_SCHEMAS = {
    name: to_arrow_schema(s) for name, s in schemas.SCHEMAS_BY_TABLE.items()
} | _TPCH_SCHEMAS

_VALID_FIELDS = ["1", "2", "3", "4", "2025-02-01 10:00:00"]
_EDGE_CASE_NUMBERS = [
    "\\N",
    "-0",
    "0" * 30 + "7",
    "+1",
    " 1",
    "1\n",
    "1.0",
    "1e3",
    "３",
    "",
    "-",
    str(2**31),
]
_EDGE_CASE_TIMESTAMPS = [
    *("\\N", "0000-00-00 00:00:00", "0001-01-01 00:00:00", "0000-01-01 00:00:00"),
    *(
        "1582-10-10 12:00:00",
        "2024-02-29 23:59:59",
        "2025-02-29 10:00:00",
        "2025-03-09 02:30:00",
    ),
    *(
        "2025-02-01 24:00:00",
        "2025-02-01 10:00:60",
        "2025-2-1 10:00:00",
        "2025-02-01T10:00:00",
    ),
    *(
        "2025-02-01",
        "2025-02-01 10:00:00\n",
        "2025-13-01 10:00:00",
        "9999-12-31 23:59:59",
    ),
]


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table using the schema of the named shop table."""
    schema = _SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it requires no Python worker."""
    arrow_schema = to_arrow_schema(
        DataType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write all shop tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in _SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_paid_orders(
    spark: SparkSession, baskets: Iterable[Iterable[int]]
) -> OrderTables:
    """Create one paid order per basket, each with a distinct customer."""
    baskets_by_order = dict(enumerate(baskets, start=1))
    order_items = [
        (order_id, item)
        for order_id, items in baskets_by_order.items()
        for item in items
    ]
    lines = [
        (i, order_id, item, 1, None, AT_CUTOFF, 1.0)
        for i, (order_id, item) in enumerate(order_items)
    ]
    headers = [
        (order_id, order_id, PAID_STATUS, AT_CUTOFF, "XA")
        for order_id in baskets_by_order
    ]
    return OrderTables(
        make_dataframe(spark, lines, schemas.LINES),
        make_dataframe(spark, headers, schemas.HEADERS),
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate shop tables that cover edge cases.

    These include nulls, duplicates, orphaned foreign keys, a hot product, large orders and
    boundary timestamps.
    """
    rng = random.Random(seed)
    train_day_offsets = [-400, -300, -150, -56, -30, -28, -9, 0]
    train_lines, train_headers = _orders(rng, range(1, 241), train_day_offsets)
    test_lines, test_headers = _orders(rng, range(231, 321), [-3, 0, 1, 29, 30])
    test_lines += [line for line in train_lines if line[1] in (228, 229, 230)]
    test_headers += [header for header in train_headers if header[0] in (228, 229, 230)]
    categories = ["tea", "Tea", "tea ", "café", "café", "tea", "", None]
    stock_statuses = ["instock", "instock", "instock", "InStock", "outofstock", None]
    link_product_ids = [*_PRODUCTS[:9], HOT, LONER, 999, None]
    return {
        "train_lines": train_lines,
        "train_headers": train_headers,
        "test_lines": test_lines,
        "test_headers": test_headers,
        "line_changes": _generate_changes(rng, train_lines),
        "header_changes": _generate_changes(rng, train_headers),
        "line_dump": [
            (i, "made_up.tsv", text) for i, text in enumerate(_generate_dump_lines())
        ],
        "products": [
            (
                item,
                "thing",
                rng.choice(categories),
                1.0,
                rng.choice(stock_statuses),
                None,
            )
            for item in [*_PRODUCTS[2:], HOT, LONER, NEWCOMER, *range(500, 508)]
        ],
        "curated_links": [
            (
                i,
                rng.choice(link_product_ids),
                rng.choice(link_product_ids),
                rng.choice([1, 1, 2, 3, None]),
            )
            for i in range(120)
        ],
        "page_views": _generate_page_views(rng, test_lines),
        "lineitem": [
            (
                line[1] or 0,
                rng.choice([line[2]] * 9 + [-1]),
                rng.choice([0.5, 2, 2, float("nan")]),
            )
            for line in train_lines
        ],
        "orders": [
            (order_id, rng.choice(["P", "P", "P", "p", None]))
            for order_id in range(1, 200)
        ],
    }


def _orders(
    rng: random.Random, order_ids: range, day_offsets: list[int]
) -> tuple[list, list]:
    def sample_value(default, *alternatives):
        return default if rng.random() < 0.9 else rng.choice(alternatives)

    lines, headers = [], []
    for order_id in order_ids:
        order_time = (
            AT_CUTOFF
            + timedelta(days=rng.choice(day_offsets))
            + rng.choice([-1, 0, 0, 1]) * TICK
        )
        customer_id = rng.choice([1, rng.randrange(2, 40), rng.randrange(2, 40)])
        items = rng.sample(
            _PRODUCTS, 14 if order_id % 40 == 0 else rng.choice([1, 1, 1, 2, 2, 3])
        )
        items += rng.choice([[], [], [], [], [HOT], [1, 2, 3, HOT], items[:1]])
        items = rng.choice([items] * 7 + [[HOT], [HOT], [LONER]]) + [NEWCOMER] * (
            order_id > 310
        )
        for line_index, item in enumerate(items):
            line = (
                order_ids.start * 10**6 + order_id * 100 + line_index,
                sample_value(order_id, order_id, order_id, None),
                sample_value(item, item, item, None),
                sample_value(1, 2, 2, 0, -1, None),
                sample_value(customer_id, None, 99),
                (
                    None
                    if order_id % 31 == 0
                    else sample_value(order_time, None, order_time + timedelta(days=4))
                ),
                sample_value(
                    rng.randrange(400) / 8, None, float("nan"), float("-inf"), -2.5
                ),
            )
            lines += [line] * sample_value(1, 2, 6)
        status = sample_value(
            PAID_STATUS, PAID_STATUS.upper(), PAID_STATUS + " ", "", None
        )
        status = rng.choice(CART_STATUSES) if order_id % 9 == 0 else status
        if order_id % 37:
            country = rng.choice(["XA", "XA", "XA", "xa", "XB", "", "unknown", None])
            headers.append(
                (
                    order_id,
                    sample_value(customer_id, None),
                    status,
                    sample_value(order_time, None),
                    country,
                )
            )
    rng.shuffle(lines)
    return lines, headers


def _generate_changes(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Generate out-of-order CDC events, several per key, including unknown keys and duplicates."""
    keys = [row[0] for row in rng.sample(rows, 40)] + [10**12 + i for i in range(8)]
    changes = []
    for change_id in range(90):
        key = rng.choice(keys)
        op = rng.choice(["insert", "update", "delete", "DELETE"])
        values = () if op == "delete" else rng.choice(rows)[1:]
        changes += [(change_id, op, AT_CUTOFF, None, key, *values)] * rng.choice(
            [1, 1, 1, 2]
        )
    rng.shuffle(changes)
    return changes


def _generate_dump_lines() -> list[str | None]:
    def replace_field(index: int, text: str) -> str:
        return "\t".join([*_VALID_FIELDS[:index], text, *_VALID_FIELDS[index + 1 :]])

    valid_line = "\t".join(_VALID_FIELDS)
    return [
        *(
            valid_line,
            valid_line,
            None,
            "",
            "\t" * 4,
            valid_line + "\t",
            valid_line.replace("\t", ","),
            valid_line * 500,
        ),
        *(
            replace_field(index, text)
            for index in (0, 2)
            for text in _EDGE_CASE_NUMBERS
        ),
        *(
            replace_field(3, str(number))
            for number in (2**63 - 1, 2**63, -(2**63), -(2**63) - 1)
        ),
        *(replace_field(4, text) for text in _EDGE_CASE_TIMESTAMPS),
    ]


def _generate_page_views(rng: random.Random, test_lines: list[tuple]) -> list[tuple]:
    """Generate views at, just inside and just outside the session gap and 24-hour purchase lookback."""
    purchase_times = sorted({line[5] for line in test_lines if line[5]})
    lead_times = [
        timedelta(minutes=minutes) for minutes in (0, 0, 30, 60, 800, 1410, 1440)
    ]
    views = []
    for view_id in range(400):
        view_time = rng.choice(purchase_times) - rng.choice(lead_times)
        visitor_id = rng.choice(["a", "a", "A", "b", "c", "", None])
        product_id = rng.choice([*_PRODUCTS, LONER, 999, None])
        customer_id = rng.choice([1, 1, 5, None])
        view = (
            view_id,
            visitor_id,
            customer_id,
            product_id,
            view_time if view_id % 23 else None,
        )
        views += [view] * rng.choice([1, 1, 1, 2])
    rng.shuffle(views)
    return views
