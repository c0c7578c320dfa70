"""Parquet tables with atomic multi-table commits, so a failed job never exposes partial output.

Spark writes new rows to new folders. A versioned JSON manifest lists the current folders of each
table's partitions; creating that manifest is the commit. Readers see plain Parquet, and an open
snapshot stays readable for several more commits. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from basketrec.functions.bloom import bloom_anti_join
from basketrec.session import run_concurrently
from basketrec.sources import files
from basketrec.sources.schemas import SourceError
from basketrec.sources.scratch import materialize

IDS_PER_PARTITION = 1 << 16
MAX_PARTITIONS = 1 << 14
_PARTITION = "_partition"
_SINGLE_PARTITION = "0"


def id_range_partitioning(column: str, width: int = IDS_PER_PARTITION) -> str:
    """Return a SQL expression that partitions by id range.

    Recent orders have nearby ids, so a batch affects few partitions.
    """
    return f"pmod(coalesce({column}, 0) DIV {width}, {MAX_PARTITIONS})"


class Snapshot:
    """A read-only view of a store's tables as of one commit, with its metadata in ``notes``."""

    def __init__(self, spark: SparkSession, root: str, commit: dict[str, Any]) -> None:
        self.spark = spark
        self.root = root
        self.version: int = commit["version"]
        self.notes: dict[str, Any] = commit["notes"]
        self._tables: dict[str, dict[str, Any]] = commit["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, default: DataFrame | None = None) -> DataFrame:
        """Read a table. If it does not exist, return ``default`` or raise if none is given."""
        if name not in self:
            if default is None:
                raise SourceError(f"no table {name} in {self.root}")
            return default
        return self._read(name, self._tables[name]["folders"])

    def read_near(self, name: str, df: DataFrame) -> DataFrame:
        """Read a table, pruned to the partitions that the rows of ``df`` map to."""
        return self._read(name, self._partitions(name, df))

    def folders(self) -> list[str]:
        """Return the referenced data folders. Others can be deleted once their readers finish."""
        groups = (
            group
            for table in self._tables.values()
            for group in table["folders"].values()
        )
        return sorted(f"{self.root}/{folder}" for group in groups for folder in group)

    def _partitions(self, name: str, df: DataFrame) -> list[str]:
        partitions_df = df.selectExpr(self._tables[name]["partitioning"]).distinct()
        return [str(partition) for (partition,) in partitions_df.collect()]

    def _read(self, name: str, partitions: Iterable[str]) -> DataFrame:
        table = self._tables[name]
        schema = StructType.fromJson(table["schema"])
        folders = (
            folder for key in partitions for folder in table["folders"].get(key, ())
        )
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Other readers see them after the commit."""

    def __init__(self, spark: SparkSession, root: str, commit: dict[str, Any]) -> None:
        super().__init__(spark, root, commit)
        self.written: list[str] = []

    def create(
        self, name: str, schema: StructType, partitioning: str = _SINGLE_PARTITION
    ) -> None:
        """Create an empty table, replacing any existing one.

        ``partitioning`` is a numeric SQL expression; see :func:`id_range_partitioning`.
        """
        metadata = {"schema": schema.jsonValue(), "partitioning": partitioning}
        self._tables[name] = {**metadata, "folders": {}}

    def replace(self, name: str, data: DataFrame | Callable[[], DataFrame]) -> None:
        """Create or overwrite a table from a DataFrame or a callable that returns one."""
        data = data() if callable(data) else data
        folder = self._write(name, data)
        self.create(name, data.schema)
        self._add(name, _SINGLE_PARTITION, folder)

    def replace_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> None:
        """Overwrite several tables, computing and writing them concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *table) for table in tables.items())
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an existing table without reading it."""
        partitioned_df = df.withColumn(
            _PARTITION, expr(self._tables[name]["partitioning"])
        )
        folder = self._write(
            name, partitioned_df.hint("rebalance", _PARTITION), _PARTITION
        )
        for path in files.glob_paths(
            self.spark, f"{self.root}/{folder}/{_PARTITION}=*"
        ):
            partition = path.rpartition("=")[2]
            self._add(name, partition, f"{folder}/{_PARTITION}={partition}")

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        deleted: Column | None = None,
    ) -> DataFrame:
        """Upsert ``df`` on ``key_columns``, treating rows that match ``deleted`` as deletes.

        Only the affected partitions are read and rewritten. A new table is range-partitioned on
        the first key column. Returns the materialized ``df``.
        """
        is_deleted = lit(False) if deleted is None else deleted
        changes = materialize(df)
        if name not in self:
            self.create(name, df.schema, id_range_partitioning(key_columns[0]))
        if affected_partitions := self._partitions(name, changes):
            unchanged = bloom_anti_join(
                self._read(name, affected_partitions), changes, key_columns
            )
            for partition in affected_partitions:
                self._tables[name]["folders"].pop(partition, None)
            self.append(name, changes.where(~is_deleted).unionByName(unchanged))
        return changes

    def forget(self, name: str) -> None:
        """Drop the table from the manifest, if it exists."""
        self._tables.pop(name, None)

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        folder = f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*partition_by).parquet(
            f"{self.root}/{folder}", compression="zstd"
        )
        return folder

    def _add(self, name: str, partition: str, folder: str) -> None:
        self._tables[name]["folders"].setdefault(partition, []).append(folder)
        self.written.append(f"{self.root}/{folder}")

    def _as_next_commit(self) -> str:
        commit = {
            "version": self.version + 1,
            "tables": self._tables,
            "notes": self.notes,
        }
        return json.dumps(commit, sort_keys=True)


class TableStore:
    """A transactional store of named tables under a root folder.

    Data folders written by this instance are deleted ``kept_versions`` commits after they become
    unreferenced. Files from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, root: str, kept_versions: int = 4) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._kept_versions = kept_versions
        self._last_used: dict[str, int] = {}
        self._seen_version = 0

    def snapshot(self) -> Snapshot:
        """Return a consistent view of all tables as of the latest commit."""
        return Snapshot(self.spark, self.root, self._last_commit())

    def read(self, name: str, default: DataFrame | None = None) -> DataFrame:
        """Read the latest version of a table, falling back to ``default`` if it does not exist."""
        return self.snapshot().read(name, default)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in its own transaction and return the stored result."""
        with self.transaction() as txn:
            txn.replace(name, df)
        return txn.read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all changes made in the block atomically, or none of them if the block raises."""
        txn = Transaction(self.spark, self.root, self._last_commit())
        noop_commit = txn._as_next_commit()
        yield txn
        commit = txn._as_next_commit()
        if commit != noop_commit:
            files.create_text(self.spark, self._commit_path(txn.version + 1), commit)
            self._free_replaced(txn)

    def _free_replaced(self, committed: Transaction) -> None:
        in_use = self._last_used.keys() & committed.folders()
        self._last_used |= dict.fromkeys(
            [*in_use, *committed.written], committed.version
        )
        for folder, version in list(self._last_used.items()):
            if committed.version - version > self._kept_versions:
                files.delete_owned_folder(self.spark, folder)
                del self._last_used[folder]

    def _last_commit(self) -> dict[str, Any]:
        """Load the latest commit, listing the log once and then only probing for newer versions."""
        version = self._seen_version
        if not version and (
            path := files.find_last_matching_path(
                self.spark, f"{self.root}/commits/*.json"
            )
        ):
            version = int(path.rpartition("/")[2].removesuffix(".json"))
        while files.find_last_matching_path(self.spark, self._commit_path(version + 1)):
            version += 1
        self._seen_version = version
        if not version:
            return {"version": 0, "tables": {}, "notes": {}}
        return json.loads(files.read_text(self.spark, self._commit_path(version)))

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}.json"
