"""Spark session with few shuffle partitions, since the corpus tests run many tiny shuffles."""

import pytest

from basketrec.session import prepare


@pytest.fixture(scope="package")
def spark(spark):
    session = prepare(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
