"""Resumable refresh pipeline: train, evaluate and publish recommendations."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from basketrec.functions.scores import builtin_models
from basketrec.operators.baskets import sliced_baskets
from basketrec.operators.counts import PairStats, order_stats
from basketrec.operators.ranking import rank_lists
from basketrec.operators.scoring import build_score_tables
from basketrec.plans.evaluation import select_best_model, compare_lists
from basketrec.plans.publishing import export_script, latest_script, publish
from basketrec.settings import (
    ALPHA,
    CUTOFF,
    LAM,
    LIST_LENGTH,
    MODEL_NAMES,
    validate_list_length,
)
from basketrec.sources.model_store import ModelStore
from basketrec.sources.scratch import scratch_scope
from basketrec.sources.shop import OrderTables
from basketrec.sources.table_store import TableStore

log = logging.getLogger(__name__)

DELIVERIES = ("script", "table")
STEPS = ("lists", "scores", "metrics", *DELIVERIES)


@dataclass(frozen=True)
class RefreshSettings:
    """Refresh parameters. If ``model`` is unset, the best model on the holdout set is published."""

    k: int = LIST_LENGTH
    alpha: float = ALPHA
    lam: float = LAM
    since: str = CUTOFF
    model: str | None = None


class Refresh:
    """A pipeline run, identified by ``run_name`` (e.g. a date) and stored under ``root``.

    Each step overwrites its output in one atomic commit and is then marked complete. An
    interrupted step leaves no changes visible to readers, so it is safe to rerun.

    Attributes:
        models: The model store.
        tables: The table store for ``metrics`` and the published table.
    """

    def __init__(
        self,
        train: OrderTables,
        test: OrderTables,
        root: str,
        run_name: str,
        settings: RefreshSettings | None = None,
    ) -> None:
        self._settings = settings = settings or RefreshSettings()
        validate_list_length(settings.k)
        if settings.model not in (None, *MODEL_NAMES):
            raise ValueError(f"unknown model {settings.model}")
        self._to_train = builtin_models(MODEL_NAMES, settings.alpha, settings.lam)
        self._train = train
        self._test = test
        self._run_name = run_name
        self._spark = train.lines.sparkSession
        root = str(root).rstrip("/")
        self._scripts = f"{root}/scripts"
        self._progress = TableStore(self._spark, f"{root}/runs/{run_name}")
        self.models = ModelStore(self._spark, f"{root}/models")
        self.tables = TableStore(self._spark, f"{root}/tables")

    def run(
        self, deliver: Sequence[str] = DELIVERIES, stop_after: str | None = None
    ) -> list[str]:
        """Run the pending steps in order and return their names.

        Args:
            deliver: Outputs to publish: ``script``, ``table``, both or neither.
            stop_after: Last step to run, e.g. to review the metrics before publishing.
        """
        if not set(deliver) <= set(DELIVERIES) or stop_after not in (None, *STEPS):
            raise ValueError(f"the steps are {STEPS}, of which {DELIVERIES} deliver")
        step_handlers = {
            "lists": self._store_lists,
            "scores": self._store_scores,
            "metrics": self._store_metrics,
            "script": self._write_script,
            "table": self._publish,
        }
        steps = STEPS[: STEPS.index(stop_after) + 1] if stop_after else STEPS
        skipped = {*self._begin(), *(set(DELIVERIES) - set(deliver))}
        pending = [step for step in steps if step not in skipped]
        for step in pending:
            with scratch_scope():
                step_handlers[step]()
            with self._progress.transaction() as txn:
                txn.notes["done"].append(step)
            log.info("refresh %s: %s done", self._run_name, step)
        return pending

    def metrics(self) -> DataFrame:
        """Return the stored metrics per model and slice."""
        return self.tables.read("metrics")

    def script(self) -> str | None:
        """Return the directory of the latest complete script export."""
        return latest_script(self._spark, self._scripts)

    def _begin(self) -> list[str]:
        """Initialize or validate the run metadata and return the completed steps."""
        settings = asdict(self._settings)
        with self._progress.transaction() as txn:
            initial_settings = txn.notes.setdefault("settings", settings)
            if initial_settings != settings:
                raise ValueError(
                    f"run {self._run_name} was begun with {initial_settings}"
                )
            return txn.notes.setdefault("done", [])

    @cached_property
    def _stats(self) -> PairStats:
        """Counts persisted per run, so lists and scores stay consistent if the orders change."""
        with self._progress.transaction() as txn:
            if "pairs" not in txn:
                stats = order_stats(self._train)
                txn.replace_all({"items": stats.items, "pairs": stats.pairs})
                if stats.implied is not None:
                    txn.replace("implied", stats.implied)
        implied_df = txn.read("implied") if "implied" in txn else None
        return PairStats(
            txn.read("items"), txn.read("pairs"), implied_df, is_stored=True
        )

    @cached_property
    def _chosen(self) -> str:
        return self._settings.model or select_best_model(self.metrics())[0]

    def _store_lists(self) -> None:
        build_lists = partial(rank_lists, self._stats, self._to_train, self._settings.k)
        self.models.save(self._run_name, lists=build_lists)

    def _store_scores(self) -> None:
        self.models.save(
            self._run_name, scores=build_score_tables(self._stats, self._to_train)
        )

    def _store_metrics(self) -> None:
        stored_models = self.models.load()
        settings = self._settings
        test_baskets = sliced_baskets(self._test, settings.since)
        metrics_df = compare_lists(
            stored_models.lists, stored_models.names, test_baskets, settings.k
        )
        self.tables.replace("metrics", metrics_df)

    def _write_script(self) -> None:
        export_script(self.models, self._scripts, self._chosen, self._settings.k)

    def _publish(self) -> None:
        publish(self.models, self.tables, self._chosen, self._settings.k)
