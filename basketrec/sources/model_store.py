"""Storage for recommendation lists, scores and catalogs, keyed by model name.

A training run may write its lists before its scores. Model names only point to the new run once
its scores are committed, so until then readers see the complete previous models.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, struct

from basketrec.settings import MODEL_NAMES
from basketrec.sources.table_store import Snapshot, TableStore

_RUN_TABLES = ("lists", "listed", "implied", "catalog")


class MissingModelError(LookupError):
    """A requested model is missing from the store or incomplete."""


@dataclass(frozen=True)
class ScoreTables:
    """Stored scores for every pair of catalog items.

    Models from the same run share their pairs, so ``listed`` and ``implied`` are saved in wide
    format, with one score column per model, and unpivoted to ``model`` and ``score`` on load. Most
    scores are symmetric, so ``listed`` is saved with one row per pair and loaded with one row per
    direction.

    Attributes:
        listed: Scores of co-purchased pairs, keyed by ``item_id`` and ``rec_id``.
        catalog: One row per ``model`` and ``rec_id``, with its ``kind``, its ``background`` score
            for seeds never purchased with it, and its ``mass``, the sum over all seeds.
        implied: Scores of pairs that co-occur only in bulk orders, keyed by ``seed_kind`` and
            ``rec_kind``; None if there were no bulk orders.
    """

    listed: DataFrame
    catalog: DataFrame
    implied: DataFrame | None = None


@dataclass(frozen=True)
class StoredModels:
    """Loaded models: their ``names``, ranked recommendation ``lists`` and ``scores``."""

    names: tuple[str, ...]
    lists: DataFrame
    scores: ScoreTables


class ModelStore:
    """A store of trained models under a root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._store = TableStore(spark, root)

    def save(
        self,
        run_id: str,
        lists: Callable[[], DataFrame] | None = None,
        scores: ScoreTables | None = None,
    ) -> None:
        """Save a training run's lists and scores, either together or lists first.

        Saving the scores completes the run and replaces existing models with the same names.
        ``lists`` is a callable because ranking triggers Spark jobs that should not block writing
        the scores.
        """
        # Sort by model so Parquet statistics can skip the other models when only one is read.
        outputs = {"lists": lists and (lambda: lists().sortWithinPartitions("model"))}
        if scores:
            outputs |= vars(scores) | {
                "catalog": scores.catalog.sortWithinPartitions("model")
            }
        to_write = {
            f"{name}/{run_id}": data
            for name, data in outputs.items()
            if data is not None
        }
        with self._store.transaction() as txn:
            if lists is None and f"lists/{run_id}" not in txn:
                raise MissingModelError(f"run {run_id} has stored no lists")
            txn.replace_all(to_write)
            if scores is None:
                return
            previous_runs = txn.notes.get("runs", {})
            updated_runs = previous_runs | dict.fromkeys(
                scores.listed.columns[2:], run_id
            )
            txn.notes["runs"] = updated_runs
            for stale_run_id in set(previous_runs.values()) - set(
                updated_runs.values()
            ):
                for name in _RUN_TABLES:
                    txn.forget(f"{name}/{stale_run_id}")

    def names(self) -> list[str]:
        """Return the sorted names of the available models."""
        return sorted(self._store.snapshot().notes.get("runs", {}))

    def load(self, names: str | Iterable[str] = MODEL_NAMES) -> StoredModels:
        """Load one or more models. A ``-`` in a name is normalized to ``_``."""
        requested = [names] if isinstance(names, str) else names
        requested = tuple(dict.fromkeys(name.replace("-", "_") for name in requested))
        snapshot = self._store.snapshot()
        run_by_model = snapshot.notes.get("runs", {})
        missing = [name for name in requested if name not in run_by_model]
        if missing or not requested:
            raise MissingModelError(
                f"no model {', '.join(missing)} in {self._store.root}"
            )

        models_by_run: dict[str, list[str]] = {}
        for name in requested:
            models_by_run.setdefault(run_by_model[name], []).append(name)
        loaded = {
            name: _read_across_runs(snapshot, name, models_by_run)
            for name in _RUN_TABLES
        }
        return StoredModels(requested, loaded.pop("lists"), ScoreTables(**loaded))

    def save_learned(self, learned: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Save learned parameters, such as embeddings, atomically and return the stored tables."""
        to_write = {f"learned/{name}": df for name, df in learned.items()}
        with self._store.transaction() as txn:
            txn.replace_all(to_write)
        return [txn.read(name) for name in to_write]

    def load_learned(self, name: str) -> DataFrame:
        """Load a table saved by :meth:`save_learned`."""
        return self._store.read(f"learned/{name}")


def _read_across_runs(
    snapshot: Snapshot, table: str, models_by_run: Mapping[str, list[str]]
) -> DataFrame | None:
    """Union the requested models' rows from every run that has ``table``; None if no run does."""
    dfs = []
    for run_id, names in models_by_run.items():
        if f"{table}/{run_id}" not in snapshot:
            continue
        df = snapshot.read(f"{table}/{run_id}")
        if "model" in df.columns:
            dfs.append(df.where(col("model").isin(names)))
        else:
            keys = df.columns[:2]
            if df.dtypes[-1][1].startswith("struct"):
                df = _to_directed_pairs(df, names)
            dfs.append(
                df.unpivot(keys, names, "model", "score").select(
                    "model", *keys, "score"
                )
            )
    return reduce(DataFrame.unionByName, dfs) if dfs else None


def _to_directed_pairs(pairs: DataFrame, model_names: list[str]) -> DataFrame:
    """Explode each pair into one row per direction, with one scalar score column per model."""

    def build_pair(seed: str, candidate: str, score_template: str) -> Column:
        scores = (
            expr(score_template.format(f"`{name}`")).alias(name) for name in model_names
        )
        return struct(
            col(seed).alias("item_id"), col(candidate).alias("rec_id"), *scores
        )

    reverse = build_pair("rec_id", "item_id", "IF({0}.differs, {0}.back, {0}.there)")
    return pairs.select(
        inline(array(build_pair("item_id", "rec_id", "{0}.there"), reverse))
    )
