"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table outlives any executor and cuts the lineage. It also tells Spark the table's true
size, so a join broadcasts it only while it really is small and shuffles it otherwise.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from basketrec.sources.files import TemporaryFolder

_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this library's subfolder of the checkpoint directory.

    The checkpoint directory must be configured unless Spark runs in local mode.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketrec-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/basketrec"


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for job output that persists after the run."""
    return f"{get_shared_folder(spark)}/output/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to temporary Parquet and read it back in its own session or in ``reader``.

    The files are deleted when the enclosing :func:`scratch_scope` ends, or on application exit.
    """
    spark = reader or df.sparkSession
    return _write(df, create_temporary_folder(spark), spark)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in the block on exit, to limit storage use in long jobs."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


class IterationState:
    """Checkpointed state of an iterative job. Only the latest version is retained."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next version. The previously returned DataFrame becomes unreadable."""
        folder = create_temporary_folder(df.sparkSession)
        materialized_df = _write(df, folder, df.sparkSession)
        if self._folder is not None:
            self._folder.discard()
        self._folder = folder
        return materialized_df


def create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a shared temporary folder with the same lifetime as a materialized table."""
    folder = TemporaryFolder(spark, f"{get_shared_folder(spark)}/temporary")
    _scope.get([]).append(folder)
    return folder


def _write(df: DataFrame, folder: TemporaryFolder, reader: SparkSession) -> DataFrame:
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.mode("append").parquet(folder.path)
    return reader.read.schema(df.schema).parquet(folder.path)
