"""Helpers for comparing Spark results with expected rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def open_tables(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, df.select(*(columns or df.columns)).collect()), key=_sort_key
    )


def collect_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute ``df`` and return the column names and number of records written per shuffle."""

    def walk_plan(plan):
        if plan.nodeName().endswith("QueryStage"):
            plan = plan.plan()
        records_written = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        if records_written.isDefined():
            yield list(plan.schema().fieldNames()), records_written.get().value()
        for i in range(children.size()):
            yield from walk_plan(children.apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` matches the result of a DuckDB query over the tables in ``data_dir``."""
    with open_tables(data_dir) as connection:
        assert_same_rows(df.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype),
        )
        for field, dtype in zip(table.schema, table.schema.types)
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (1,) if value is None else (2,) if value != value else (0, value)
        for value in row
    ]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
