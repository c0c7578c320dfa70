"""Spark session and shop dataset fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from basketrec.operators.baskets import CHUNK_SIZE_SETTING
from basketrec.session import build_session, prepare
from tests import made_up_shop
from tests.workers import run_in_workers

# The tests run thousands of tiny jobs, so optimize for startup time over peak throughput.
_FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
    "spark.sql.ui.explainMode": "simple",
}


def pytest_runtestloop(session):
    return run_in_workers(
        session, int(os.environ.get("TEST_WORKERS", min(os.cpu_count() // 2, 4)))
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "basketrec tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving time, which must not affect shop timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            **_FAST_STARTUP_CONF,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that splits baskets of over four items and disables auto-broadcast joins."""
    session = prepare(spark.newSession())
    session.conf.set(CHUNK_SIZE_SETTING, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return made_up_shop.write(
        tmp_path_factory.mktemp("odd"), made_up_shop.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return made_up_shop.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["odd", "split", "larger"])
def any_shop(request, spark, splitting_spark, odd_shop, larger_shop):
    """Return the Spark session and data directory for each query test scenario."""
    session = splitting_spark if request.param == "split" else spark
    return session, larger_shop if request.param == "larger" else odd_shop
