"""Ranking metrics for evaluation cases with ``hit_ranks`` (ascending) and ``truth_size``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, avg, col, count, expr

METRICS = ("recall_at_k", "hit_rate_at_k", "precision_at_k", "map_at_k")


def case_metrics(k: int | Column) -> dict[str, Column]:
    """Return the per-case expression for each metric, keyed by name.

    Precision divides by ``k`` even if the list is shorter. Average precision divides by the
    ground-truth size even if that exceeds ``k``, so large baskets cannot reach 1.
    """
    n_hits = array_size("hit_ranks")
    # Fast path: most cases have at most one hit and can skip the slower array aggregation.
    precision_sum = expr(
        """CASE array_size(hit_ranks) WHEN 0 THEN 0D WHEN 1 THEN 1 / hit_ranks[0] ELSE aggregate(
               transform(hit_ranks, (rank, i) -> (i + 1) / rank), 0D, (sum, p) -> sum + p) END"""
    )
    return {
        "recall_at_k": n_hits / col("truth_size"),
        "hit_rate_at_k": (n_hits > 0).cast("double"),
        "precision_at_k": n_hits / k,
        "map_at_k": precision_sum / col("truth_size"),
    }


def mean_metrics() -> list[Column]:
    """Return aggregates for ``n_cases`` and each metric's mean, ignoring null metrics."""
    return [
        count(METRICS[0]).alias("n_cases"),
        *(avg(name).alias(name) for name in METRICS),
    ]


def map_at_k_desc() -> Column:
    """Sort by MAP@k descending, rounded so that floating-point error cannot break a tie."""
    return F.round("map_at_k", 9).desc_nulls_last()
