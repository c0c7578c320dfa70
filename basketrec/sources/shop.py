"""Parquet readers for a shop's tables, and column mapping for shops with other schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnan, lit, nullif, when
from pyspark.sql.types import StructType

from basketrec.session import prepare
from basketrec.settings import COLD_START_ID, PAID_STATUS
from basketrec.sources import files, schemas
from basketrec.sources.schemas import SourceError

BYTES_PER_BATCH = 256 * 2**30


@dataclass(frozen=True)
class OrderTables:
    """Order lines and headers from one source.

    Attributes:
        lines: One row per order line, with schema ``schemas.LINES``. May contain duplicates.
        headers: One row per order, with schema ``schemas.HEADERS``.
        statuses: Header statuses of the orders to include, matched exactly.
    """

    lines: DataFrame
    headers: DataFrame
    statuses: tuple[str, ...] = (PAID_STATUS,)


class Shop:
    """A folder with a ``<table>.parquet`` file or directory per ``SCHEMAS_BY_TABLE`` entry."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = prepare(spark)
        self.folder = str(folder).rstrip("/")

    @cached_property
    def train(self) -> OrderTables:
        """The orders used for training."""
        return OrderTables(self.table("train_lines"), self.table("train_headers"))

    @cached_property
    def test(self) -> OrderTables:
        """The orders used for evaluation."""
        return OrderTables(self.table("test_lines"), self.table("test_headers"))

    def path(self, name: str) -> str:
        """Return a table's Parquet path."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table and validate its schema."""
        return read_table(self.spark, self.path(name), schemas.SCHEMAS_BY_TABLE[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly added files."""
        return read_stream(
            self.spark, self.path(name), schemas.SCHEMAS_BY_TABLE[name], files_per_batch
        )


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet, raising :class:`SourceError` on a read failure or a ``schema`` mismatch."""
    try:
        df = spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        raise SourceError(f"table {path} is missing or unreadable") from error
    if schema is None:
        return df
    schemas.check_schema(path, df.schema, schema)
    return df if df.schema == schema else spark.read.schema(schema).parquet(path)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files in bounded micro-batches, after validating any existing schema."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    is_folder = files.is_folder(spark, path)
    if not is_folder or files.find_last_matching_path(spark, f"{path}/[^_.]*"):
        read_table(spark, path, schema)
    if is_folder:
        return reader.parquet(path)
    # The file stream source requires a folder or a glob, so pass a single file as a glob.
    folder, _, name = path.rpartition("/")
    return reader.parquet(f"{folder or '.'}/{{{name}}}")


def map_order_tables(
    lines: DataFrame,
    headers: DataFrame,
    line_columns: Mapping[str, str],
    header_columns: Mapping[str, str],
    paid_status: str,
) -> OrderTables:
    """Map another shop's tables to the :class:`OrderTables` schemas.

    Each mapping goes from target column name to source column name. Lines require ``order_id``,
    ``product_id`` and ``product_qty``; headers require ``order_id`` and ``status``. Unmapped
    columns are null. Quantities may be fractional. NaN quantities and the product id reserved for
    the cold-start list are converted to null.
    """
    _check_mapping(
        "lines", lines, line_columns, schemas.LINES, "product_id", "product_qty"
    )
    _check_mapping("headers", headers, header_columns, schemas.HEADERS, "status")
    line_exprs = _build_mapped_columns(lines, line_columns, schemas.LINES)
    quantity = _source_column(lines, line_columns["product_qty"]).cast("double")
    line_exprs["product_qty"] = when(~isnan(quantity), quantity)
    line_exprs["product_id"] = nullif(line_exprs["product_id"], lit(COLD_START_ID))
    header_exprs = _build_mapped_columns(headers, header_columns, schemas.HEADERS)
    return OrderTables(
        lines.select(*(expr.alias(name) for name, expr in line_exprs.items())),
        headers.select(*(expr.alias(name) for name, expr in header_exprs.items())),
        (paid_status,),
    )


def _check_mapping(
    table: str,
    source: DataFrame,
    mapping: Mapping[str, str],
    schema: StructType,
    *required: str,
) -> None:
    source_columns = {name.lower() for name in source.columns}
    errors = [
        f"{name} is not mapped"
        for name in ("order_id", *required)
        if name not in mapping
    ]
    errors += [
        f"{name} is not a column to map" for name in mapping if name not in schema.names
    ]
    errors += [
        f"the source has no column {name}"
        for name in mapping.values()
        if name.lower() not in source_columns
    ]
    if errors:
        raise SourceError(f"{table}: {'; '.join(errors)}")


def _build_mapped_columns(
    source: DataFrame, mapping: Mapping[str, str], schema: StructType
) -> dict[str, Column]:
    columns = {
        name: _source_column(source, source_name)
        for name, source_name in mapping.items()
    }
    return {f.name: columns.get(f.name, lit(None)).cast(f.dataType) for f in schema}


def _source_column(source: DataFrame, name: str) -> Column:
    return source["`" + name.replace("`", "``") + "`"]
