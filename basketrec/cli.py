"""Command-line interface: ``python -m basketrec <job> ...``."""

from __future__ import annotations

import argparse
import importlib
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from basketrec import settings
from basketrec.plans.evaluation import evaluate
from basketrec.plans.intake import extract_orders, read_snapshot
from basketrec.plans.publishing import export_script, load_database, publish
from basketrec.plans.refresh import DELIVERIES, STEPS, Refresh, RefreshSettings
from basketrec.plans.training import train
from basketrec.session import build_session
from basketrec.sources.database import HEADERS_TABLE, LINES_TABLE, Database
from basketrec.sources.model_store import MissingModelError, ModelStore
from basketrec.sources.schemas import SourceError
from basketrec.sources.shop import OrderTables, Shop
from basketrec.sources.table_store import TableStore

log = logging.getLogger(__name__)

_OPTIONS = {
    "orders": {
        "required": True,
        "help": "a shop folder, or a snapshot that extract wrote",
    },
    "store": {"required": True, "help": "the model store"},
    "output": {"required": True, "help": "the folder to write under"},
    "k": {"type": int, "default": settings.LIST_LENGTH, "help": "entries per list"},
    "alpha": {
        "type": float,
        "default": settings.ALPHA,
        "help": "asymmetry of model gc",
    },
    "lam": {
        "type": float,
        "default": settings.LAM,
        "help": "weight of gc in model hybrid",
    },
    "eps": {
        "type": float,
        "default": settings.EPS,
        "help": "smoothing constant of the scores",
    },
    "since": {"default": settings.CUTOFF, "help": "the cutoff, in shop time"},
    "models": {
        "nargs": "+",
        "default": settings.MODEL_NAMES,
        "help": "the models to work on",
    },
    "model": {"default": settings.DEFAULT_MODEL, "help": "the model to deliver"},
    "always": {
        "choices": settings.MODEL_NAMES,
        "help": "deliver this model, not the best one",
    },
    "table": {"default": settings.SERVING_TABLE, "help": "the table to replace"},
    "run": {
        "required": True,
        "help": "the name of this refresh; give it again to resume",
    },
    "deliver": {"nargs": "+", "choices": DELIVERIES, "default": DELIVERIES},
    "stop-after": {"choices": STEPS, "help": "pause after this step"},
    "database": {
        "required": True,
        "help": "a JSON file with the JDBC url, user and password",
    },
    "connections": {
        "type": int,
        "default": 8,
        "help": "the most connections open at once",
    },
    "source": {"choices": ("train", "test"), "required": True},
    "lines-table": {"default": LINES_TABLE},
    "headers-table": {"default": HEADERS_TABLE},
    "name": {"required": True, "help": "a ready-made query, such as lists.recs_cosine"},
}


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the order tables of a live database to a snapshot."""
    database = _create_database(spark, args)
    target = TableStore(spark, args.output)
    extract_orders(database, target, args.source, args.lines_table, args.headers_table)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train models, store them and report their coverage."""
    store = ModelStore(spark, args.store)
    orders = _orders(spark, args, "train")
    train(orders, store, args.k, args.alpha, args.lam, args.models, args.eps)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the metrics of stored models on the test orders."""
    store = ModelStore(spark, args.store)
    result = evaluate(
        _orders(spark, args, "test"), store, args.k, args.since, args.models
    )
    metrics_pdf = result.metrics.orderBy("slice", "model").toPandas()
    print(metrics_pdf.to_string(index=False, float_format="{:.4f}".format))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a stored model as a SQL load script, and print its folder."""
    print(
        export_script(
            ModelStore(spark, args.store), args.output, args.model, args.k, args.table
        )
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a Parquet table with a stored model's rows."""
    target = TableStore(spark, args.output)
    publish(ModelStore(spark, args.store), target, args.model, args.k, args.table)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a live database table with a stored model's rows."""
    store = ModelStore(spark, args.store)
    load_database(store, _create_database(spark, args), args.model, args.k, args.table)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, evaluate and deliver in one run that can be resumed."""
    config = RefreshSettings(args.k, args.alpha, args.lam, args.since, args.always)
    sources = _orders(spark, args, "train"), _orders(spark, args, "test")
    Refresh(*sources, args.output, args.run, config).run(args.deliver, args.stop_after)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a shop folder and write its rows to a new Parquet folder."""
    module_name, _, function_name = args.name.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"basketrec.queries.{module_name}"), function_name
        )
    except (ImportError, AttributeError) as error:
        raise ValueError(f"there is no query {args.name}") from error
    query(spark, args.orders).write.parquet(args.output)


_JOBS = {
    "extract": (
        _extract,
        "database source output connections lines-table headers-table",
    ),
    "train": (_train, "orders store k alpha lam eps models"),
    "evaluate": (_evaluate, "orders store k since models"),
    "export": (_export, "store output model k table"),
    "publish": (_publish, "store output model k table"),
    "load": (_load, "store database model k table connections"),
    "refresh": (
        _refresh,
        "orders output run k alpha lam since always deliver stop-after",
    ),
    "query": (_query, "name orders output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    parser = argparse.ArgumentParser(
        "basketrec", description="Bought-together recommendations."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (handler, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketrec").setLevel(logging.INFO)
    handler, _ = _JOBS[args.job]
    try:
        handler(build_session(f"basketrec {args.job}"), args)
    except (SourceError, MissingModelError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _orders(spark: SparkSession, args: argparse.Namespace, source: str) -> OrderTables:
    snapshot = TableStore(spark, args.orders).snapshot()
    if snapshot.version:
        return read_snapshot(snapshot, source)
    return getattr(Shop(spark, args.orders), source)


def _create_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    properties = json.loads(Path(args.database).read_text())
    return Database(spark, properties.pop("url"), properties, args.connections)
