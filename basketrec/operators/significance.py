"""Co-purchase significance testing: Fisher's exact test with false discovery rate control."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, pandas_udf

from basketrec.operators.counts import PairStats
from basketrec.operators.groups import with_running_total, with_summary
from basketrec.sources.scratch import materialize

# Lookup table of ln(n!) - (n ln(n) - n) for small n, where Stirling's series is too inaccurate.
_SMALL_STIRLING_REMAINDERS = np.array(
    [math.lgamma(n + 1) - n * math.log(n or 1) + n for n in range(32)]
)


def find_significant_pairs(
    stats: PairStats, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Return the pairs ``item_id < rec_id`` that are significant under Benjamini-Hochberg.

    Every catalog pair counts as a test. A pair's p-value depends only on its three counts, so it
    is computed and ranked once per count profile, and only significant pairs are enumerated.

    Returns:
        The pairs with their ``co_count``, ``expected_count`` under independence, and ``log_p``.
    """
    if not 0 < false_discovery_rate < 0.5:
        raise ValueError("false_discovery_rate must lie between 0 and 0.5")

    @pandas_udf("double")
    def log_p(
        co_count: pd.Series, freq_a: pd.Series, freq_b: pd.Series, n: pd.Series
    ) -> pd.Series:
        return pd.Series(
            log_hypergeometric_tail(
                *(column.to_numpy() for column in (co_count, freq_a, freq_b, n))
            )
        )

    stats = stats.stored()
    # Skip counts at or below their expected value, since their p-value is at least 0.5.
    profiles = stats.count_profiles().where(
        "co_count * n_baskets > seed_freq * rec_freq"
    )
    log_p_value = log_p("co_count", "seed_freq", "rec_freq", "n_baskets")
    tested = materialize(profiles.withColumn("log_p", log_p_value))

    p_value_counts = tested.groupBy("log_p").agg(F.sum("n_pairs").alias("n_pairs"))
    ranked = with_running_total(p_value_counts, [], ["log_p"], "n_pairs", "place")
    ranked = with_summary(
        ranked, stats.items.selectExpr("count(*) * (count(*) - 1D) AS n_tests")
    )
    log_threshold = log(false_discovery_rate * col("place") / col("n_tests"))
    cutoff = ranked.where(col("log_p") <= log_threshold).agg(
        F.max("log_p").alias("cutoff")
    )
    significant = materialize(with_summary(tested, cutoff).where("log_p <= cutoff"))
    return (
        stats.partners_with(significant)
        .where("item_id < rec_id")
        .selectExpr(
            "item_id",
            "rec_id",
            "bigint(co_count) AS co_count",
            "seed_freq * rec_freq / n_baskets AS expected_count",
            "log_p",
        )
    )


def log_hypergeometric_tail(
    overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Return the log probability that two random subsets share at least ``overlap`` elements.

    The subsets have sizes ``size_a`` and ``size_b`` and are drawn from ``n`` elements. ``overlap``
    must be above its mean, so that the hypergeometric terms decrease monotonically.
    """
    min_size = np.minimum(size_a, size_b)
    max_size = np.maximum(size_a, size_b)
    log_pmf = (
        _log_falling_factorial(min_size, overlap)
        - _log_falling_factorial(overlap, overlap)
        + _log_falling_factorial(max_size, overlap)
        + _log_falling_factorial(n - max_size, min_size - overlap)
        - _log_falling_factorial(n, min_size)
    )
    total = np.ones(len(n))
    term = np.ones(len(n))
    active_idx = np.arange(len(n))
    counts = np.stack([overlap, min_size, max_size, n])
    while len(active_idx):
        overlap, min_size, max_size, n = counts
        term *= (
            (min_size - overlap)
            * (max_size - overlap)
            / ((overlap + 1) * (n - min_size - max_size + overlap + 1))
        )
        total[active_idx] += term
        counts[0] += 1
        unconverged = term > 1e-18
        active_idx = active_idx[unconverged]
        term = term[unconverged]
        counts = counts[:, unconverged]
    return log_pmf + np.log(total)


def _log_falling_factorial(n: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Compute ``ln(n! / (n - k)!)`` without catastrophic cancellation of large log factorials."""
    n_minus_k = n - k
    log_ratio_term = n_minus_k * np.log1p(k / np.maximum(n_minus_k, 1))
    return (
        k * np.log(np.maximum(n, 1))
        + log_ratio_term
        - k
        + _stirling_remainder(n)
        - _stirling_remainder(n_minus_k)
    )


def _stirling_remainder(n: np.ndarray) -> np.ndarray:
    n_clamped = np.maximum(n, len(_SMALL_STIRLING_REMAINDERS))
    series = (
        np.log(2 * np.pi * n_clamped) / 2
        + (1 / 12 - n_clamped**-2 / 360 + n_clamped**-4 / 1260) / n_clamped
    )
    return np.where(
        n == n_clamped,
        series,
        _SMALL_STIRLING_REMAINDERS.take(n.astype(np.int64), mode="clip"),
    )
