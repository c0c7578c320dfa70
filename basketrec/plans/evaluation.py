"""The evaluation job: ranking metrics of stored models on test orders."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from basketrec.functions.metrics import map_at_k_desc
from basketrec.functions.times import TimestampLike
from basketrec.operators.baskets import SLICES, Baskets, sliced_baskets, with_slices
from basketrec.operators.evaluation import average_matches, match_cases
from basketrec.operators.groups import build_label_grid
from basketrec.operators.orders import order_lines
from basketrec.operators.ranking import select_rec_ids
from basketrec.session import run_concurrently
from basketrec.settings import CUTOFF, LIST_LENGTH, MODEL_NAMES, validate_list_length
from basketrec.sources.model_store import ModelStore, StoredModels
from basketrec.sources.shop import OrderTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SliceSize:
    """Order line, basket and distinct item counts for a test slice."""

    n_order_lines: int = 0
    n_baskets: int = 0
    n_items: int = 0


@dataclass(frozen=True)
class Evaluation:
    """``metrics`` per model and slice, and the ``sizes`` of the slices."""

    metrics: DataFrame
    sizes: dict[str, SliceSize]


@dataclass(frozen=True)
class Holdout:
    """A reusable holdout set: sliced test ``baskets`` and the size of each slice."""

    baskets: Baskets
    sizes: dict[str, SliceSize]

    @classmethod
    def of(cls, test_orders: OrderTables, since: TimestampLike = CUTOFF) -> Holdout:
        """Build baskets and slice sizes. Needs no model, so it can run in parallel with training."""
        baskets = sliced_baskets(test_orders, since).stored()
        return cls(
            baskets,
            _compute_slice_sizes(
                with_slices(order_lines(test_orders), "dt", since), baskets
            ),
        )

    def evaluate(self, models: StoredModels, k: int = LIST_LENGTH) -> Evaluation:
        """Evaluate each model's top ``k`` recommendations."""
        log.info("evaluating %s on %s", ", ".join(models.names), self.sizes)
        return Evaluation(
            compare_lists(models.lists, models.names, self.baskets, k), self.sizes
        )


def evaluate(
    test_orders: OrderTables,
    store: ModelStore,
    k: int = LIST_LENGTH,
    since: TimestampLike = CUTOFF,
    model_names: Sequence[str] = MODEL_NAMES,
) -> Evaluation:
    """Evaluate the stored lists at ``k`` on all test orders and on the lines since the cutoff."""
    validate_list_length(k)
    models = store.load(model_names)
    return Holdout.of(test_orders, since).evaluate(models, k)


def compare_lists(
    lists: DataFrame,
    model_names: Sequence[str],
    test_baskets: Baskets,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Compute metrics per ``model`` and ``slice`` in one pass over the test baskets.

    A model skips the cases whose seed it has no list for, so compare ``n_cases`` too.
    """
    truncated_lists = select_rec_ids(lists).withColumn(
        "rec_ids", F.slice("rec_ids", 1, k)
    )
    matches = match_cases(test_baskets, truncated_lists)
    grid = build_label_grid(lists.sparkSession, model=model_names, slice=SLICES)
    return average_matches(matches, grid, grid.columns, k)


def select_best_model(
    metrics: DataFrame, model_names: Sequence[str] = MODEL_NAMES
) -> tuple[str, float | None]:
    """Return the name and MAP of the best model since the cutoff. Ties go to the first listed."""
    tie_breaker = array_position(lit(list(model_names)), col("model"))
    best_row = (
        metrics.where("slice = 'since'").orderBy(map_at_k_desc(), tie_breaker).first()
    )
    return best_row.model, best_row.map_at_k


def _compute_slice_sizes(lines: DataFrame, baskets: Baskets) -> dict[str, SliceSize]:
    # A packed order is already one row, so orders can be counted without deduplication.
    tables = lines, baskets.heads(), baskets.items("slice").distinct()
    actions = (df.groupBy("slice").count().collect for df in tables)
    slice_counts = [
        dict(rows) for rows in run_concurrently(lines.sparkSession, *actions)
    ]
    return {
        name: SliceSize(*(counts.get(name, 0) for counts in slice_counts))
        for name in SLICES
    }
