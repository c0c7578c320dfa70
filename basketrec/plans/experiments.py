"""Experiments for model selection and hyperparameter tuning.

Each experiment counts the baskets once and evaluates all variants in a single pass, which avoids
reading and shuffling the orders again for every variant.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    struct,
)

from basketrec.functions.metrics import METRICS, map_at_k_desc
from basketrec.functions.scores import Model, hybrid
from basketrec.operators.baskets import SLICES, Baskets
from basketrec.operators.counts import PairStats, count_total_baskets, count_items
from basketrec.operators.evaluation import average_matches, match_cases, pack_lists
from basketrec.operators.groups import build_label_grid, top_k_per_group, with_summary
from basketrec.operators.overlaps import compute_overlapping_stats
from basketrec.operators.ranking import select_rec_ids, rank_lists
from basketrec.operators.serving import get_curated_entries
from basketrec.operators.suggestions import (
    build_best_seller_lists,
    make_request_handler,
)
from basketrec.settings import LIST_LENGTH
from basketrec.sources.scratch import materialize


def sweep_list_length(
    stats: PairStats,
    test_baskets: Baskets,
    models: Sequence[Model],
    lengths: Sequence[int],
) -> DataFrame:
    """Compute metrics per ``model`` and length ``k``. Shorter lists are prefixes of the longest."""
    matches = (
        match_cases(
            test_baskets, select_rec_ids(rank_lists(stats, models, max(lengths)))
        )
        .withColumn("k", explode(lit(list(lengths))))
        .withColumn("hit_ranks", expr("filter(hit_ranks, rank -> rank <= k)"))
    )
    grid = build_label_grid(
        matches.sparkSession, model=_get_model_names(models), k=lengths
    )
    return average_matches(matches, grid, grid.columns, col("k"))


def sweep_score_threshold(
    stats: PairStats,
    test_baskets: Baskets,
    models: Sequence[Model],
    thresholds: Sequence[float],
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Compute coverage and metrics per ``model`` and ``min_score``. Only whole lists are dropped."""
    thresholds, group_cols = [float(value) for value in thresholds], [
        "model",
        "min_score",
    ]
    lists = rank_lists(stats, models, k, min(thresholds))
    packed_lists = materialize(
        select_rec_ids(lists.withColumn("best_score", expr("entries[0].score")))
    )

    def apply_thresholds(df: DataFrame) -> DataFrame:
        with_thresholds = df.withColumn("min_score", explode(lit(thresholds)))
        return with_thresholds.where("best_score > min_score")

    grid = build_label_grid(
        packed_lists.sparkSession, model=_get_model_names(models), min_score=thresholds
    )
    seeds = apply_thresholds(packed_lists).unionByName(grid, allowMissingColumns=True)
    seeds = seeds.groupBy(*group_cols).agg(count("item_id").alias("n_seeds"))
    coverage = with_summary(seeds, stats.items.selectExpr("count(*) AS n_items"))
    coverage = coverage.selectExpr(
        *seeds.columns, "try_divide(n_seeds, n_items) AS coverage"
    )
    return average_matches(
        apply_thresholds(match_cases(test_baskets, packed_lists)),
        coverage,
        group_cols,
        k,
    )


def tune_hybrid(
    stats: PairStats,
    test_baskets: Baskets,
    alphas: Sequence[float],
    lams: Sequence[float],
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Grid-search the hybrid model's ``alpha`` and ``lam``. ``is_best`` flags the highest MAP."""
    params_by_name = {
        f"hybrid_{i}": params for i, params in enumerate(product(alphas, lams))
    }
    models = [
        replace(hybrid(*params), name=name) for name, params in params_by_name.items()
    ]
    # Materialize the lists: matching reads them once per basket size and would re-rank each time.
    matches = match_cases(
        test_baskets, materialize(select_rec_ids(rank_lists(stats, models, k)))
    )
    labels = [
        struct(lit(name), *map(lit, map(float, p)))
        for name, p in params_by_name.items()
    ]
    grid = build_label_grid(matches.sparkSession).select(inline(array(*labels)))
    metrics = average_matches(matches, grid.toDF("model", "alpha", "lam"), ["model"], k)
    ranked = top_k_per_group(
        metrics, [], [map_at_k_desc(), "alpha", "lam"], len(params_by_name)
    )
    return ranked.selectExpr("alpha", "lam", "n_cases", *METRICS, "rank = 1 AS is_best")


def evaluate_by_seed_frequency(
    stats: PairStats,
    test_baskets: Baskets,
    models: Sequence[Model],
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Compute metrics per ``model`` and seed frequency ``band``.

    The band is the seed's training basket count, rounded down to a power of ten, or 0 for seeds
    unseen in training. ``n_all_cases`` includes the cases that a model skips.
    """
    test_baskets = test_baskets.where("basket_size > 1").stored()
    bands = stats.items.selectExpr(
        "item_id", "bigint(rpad('1', length(freq), '0')) AS band"
    )
    grid = (
        count_items(test_baskets)
        .join(bands, "item_id", "left")
        .groupBy(expr("coalesce(band, 0) AS band"))
        .agg(F.sum("freq").alias("n_all_cases"))
        .withColumn("model", explode(lit(_get_model_names(models))))
    )
    lists = select_rec_ids(rank_lists(stats, models, k)).join(bands, "item_id")
    return average_matches(match_cases(test_baskets, lists), grid, ["model", "band"], k)


def evaluate_served(
    serving_table: DataFrame,
    model_names: Sequence[str],
    test_baskets: Baskets,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Evaluate served lists per ``model`` and ``slice``, using fallbacks so no case is skipped."""
    test_baskets = test_baskets.stored()
    seeds = (
        test_baskets.items()
        .distinct()
        .withColumn("model", explode(lit(list(model_names))))
    )
    matches = match_cases(
        test_baskets, make_request_handler(serving_table, "item_id", ["model"])(seeds)
    )
    grid = build_label_grid(serving_table.sparkSession, model=model_names, slice=SLICES)
    n_cold_cases = expr("count_if(is_fallback) AS n_cold_cases")
    return average_matches(matches, grid, grid.columns, k, n_cold_cases)


def evaluate_baselines(
    items: DataFrame, links: DataFrame, test_baskets: Baskets, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute metrics per ``baseline`` and ``slice`` for best sellers and curated links."""
    test_baskets = test_baskets.stored()
    curated_entries = top_k_per_group(
        get_curated_entries(links), ["item_id"], ["rank"], k, "place"
    )
    curated = pack_lists(curated_entries, rank="place").withColumn(
        "baseline", lit("curated")
    )
    popular = build_best_seller_lists(test_baskets.items().distinct(), items, k)
    lists = curated.unionByName(popular.withColumn("baseline", lit("best_sellers")))
    grid = build_label_grid(
        items.sparkSession, baseline=["best_sellers", "curated"], slice=SLICES
    )
    return average_matches(match_cases(test_baskets, lists), grid, grid.columns, k)


def cross_validate(
    baskets: Baskets, models: Sequence[Model], n_folds: int = 5, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute metrics per ``fold`` and ``model``. Each order is held out once, based on its id."""
    if n_folds < 2:
        raise ValueError(f"n_folds must be at least 2, got {n_folds!r}")
    folds = list(range(n_folds))
    baskets = baskets.stored().with_fact(
        "fold", pmod("order_id", lit(n_folds)).cast("int")
    )
    other_folds = array_remove(lit(folds), col("fold"))
    stats = compute_overlapping_stats(baskets, "fold", other_folds)
    grid = build_label_grid(
        baskets.chunks.sparkSession, fold=folds, model=_get_model_names(models)
    )
    return _evaluate_scopes(stats, baskets, models, grid, k)


def backtest(
    dated_baskets: Baskets, models: Sequence[Model], k: int = LIST_LENGTH
) -> DataFrame:
    """Compute metrics per ``quarter_start`` and ``model``, training on all earlier quarters."""
    quarter_col = "quarter_start"
    baskets = dated_baskets.with_fact(
        quarter_col, expr("trunc(date(basket_time), 'quarter')")
    ).stored()
    quarters = [
        row[quarter_col].isoformat()
        for row in count_total_baskets(baskets, quarter_col).collect()
    ]
    later_quarters = F.filter(
        lit(quarters).cast("array<date>"), lambda start: start > col(quarter_col)
    )
    stats = compute_overlapping_stats(baskets, quarter_col, later_quarters)
    grid = stats.items.groupBy(quarter_col).agg(
        F.max("n_baskets").alias("n_train_baskets")
    )
    grid = grid.withColumn("model", explode(lit(_get_model_names(models))))
    return _evaluate_scopes(stats, baskets, models, grid, k)


def _evaluate_scopes(
    stats: PairStats,
    test_baskets: Baskets,
    models: Sequence[Model],
    grid: DataFrame,
    k: int,
) -> DataFrame:
    """Train the models per scope and evaluate them on the test baskets of the same scope."""
    group_cols = [*stats.scope, "model"]
    lists = select_rec_ids(rank_lists(stats, models, k))
    return average_matches(
        match_cases(test_baskets, lists, stats.scope), grid, group_cols, k
    )


def _get_model_names(models: Sequence[Model]) -> list[str]:
    return [model.name for model in models]
