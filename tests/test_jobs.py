"""Test batch job behaviour beyond returned rows: reports, errors, reruns and restarts."""

from __future__ import annotations

import sqlite3
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from basketrec import (
    evaluate,
    order_stats,
)
from basketrec.cli import main
from basketrec.settings import MODEL_NAMES, SERVING_TABLE
from tests.made_up_shop import SMALL_BASKETS, make_paid_orders


@pytest.fixture(scope="module")
def orders(spark):
    return make_paid_orders(spark, SMALL_BASKETS)


def read_script(script_dir):
    return "".join(
        part.read_text("utf-8") for part in sorted(Path(script_dir).glob("part-*"))
    )


def run_script_and_fetch_rows(script):
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.execute("CREATE TABLE recommendations AS SELECT 'stale' AS anything")
        conn.executescript(script)
        return sorted(conn.execute("SELECT * FROM recommendations"))


def test_cli_trains_evaluates_and_exports(spark, sample_shop, tmp_path, capsys):
    store_args = ["--store", f"{tmp_path}/models"]
    source_args = ["--orders", sample_shop]
    assert main(["train", *source_args, *store_args, "--models", "co", "--k", "2"]) == 0
    assert main(["evaluate", *source_args, *store_args]) == 1
    assert main(["evaluate", *source_args, *store_args, "--models", "co"]) == 0
    assert "map_at_k" in capsys.readouterr().out
    assert (
        main(["export", *store_args, "--output", f"{tmp_path}/scripts", "--k", "2"])
        == 0
    )
    assert {
        row[2]
        for row in run_script_and_fetch_rows(
            read_script(capsys.readouterr().out.strip())
        )
    } == {1, 2}

    output_args = ["--output", f"{tmp_path}/rows"]
    assert main(["query", "--name", "baskets.nothing", *source_args, *output_args]) == 1
    assert (
        main(["query", "--name", "baskets.item_frequency", *source_args, *output_args])
        == 0
    )
    assert spark.read.parquet(output_args[1]).agg(F.max("popularity")).first()[0] == 1
