"""Spark session configuration and concurrent job execution."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_PREFERRED_CONFIG = {
    # A best seller can appear in a third of all orders. AQE splits skewed join partitions, but by
    # default only when that requires no extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A packed basket is a few bytes but explodes into many rows, so allow small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Apply per-group limits before the shuffle, even for long lists and large chunks.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    # Let an emptiness check run as one job instead of a series of progressively larger scans.
    "spark.sql.limit.initialNumPartitions": "32",
    # Let iterative jobs reuse generated code across iterations.
    "spark.sql.codegen.useIdInClassName": "false",
    # Streams never drop late rows, so their state has to be able to outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# These can only be set at session startup. The jobs have many stages and narrow rows, so they
# benefit from a large codegen cache, small memory pages and low planning overhead.
_STARTUP_CONFIG = {
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the preferred config without overriding values set by the cluster or the caller."""
    for key, value in _PREFERRED_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if spark.sparkContext.master.startswith("local"):
        _add_package_to_pythonpath(spark.sparkContext.environment)
    return spark


def build_session(
    app_name: str = "basketrec", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``conf``.

    To override an option in ``_STARTUP_CONFIG``, pass it in ``conf``.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_CONFIG | (conf or {})
    )
    return prepare(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> tuple[Any, ...]:
    """Run independent steps as concurrent Spark jobs, so stragglers do not leave the cluster idle.

    Waits for all steps, then returns their results in order or raises the first error.
    """
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return tuple(future.result() for future in futures)


def _add_package_to_pythonpath(environment: dict[str, str]) -> None:
    """Let local Python workers import the package even if it is not installed."""
    project_root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if project_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, project_root])
