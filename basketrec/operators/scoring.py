"""Stored scores for every pair of catalog items, in a sparse format (see ``ScoreTables``)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, expr, inline, lit, struct, when

from basketrec.functions.bloom import bloom_prefilter
from basketrec.functions.scores import Model, as_column
from basketrec.operators.bulk import expand_implied_pairs
from basketrec.operators.counts import PairStats
from basketrec.operators.groups import (
    order_by_score_desc,
    with_row_number,
    get_max_rows_per_task,
)
from basketrec.sources.model_store import ScoreTables
from basketrec.sources.scratch import materialize

_PAIR_KEY = ["model", "item_id", "rec_id"]


def build_score_tables(stats: PairStats, models: Sequence[Model]) -> ScoreTables:
    """Build the stored scores in the model store's input format, with one column per model."""
    score_cols = _stored_score_columns(models)
    tables = ScoreTables(
        _compute_bidirectional_scores(stats, models), build_score_catalog(stats, models)
    )
    if stats.implied is None:
        return tables
    return replace(
        tables, implied=stats.implied.select("seed_kind", "rec_kind", *score_cols)
    )


def build_score_catalog(stats: PairStats, models: Sequence[Model]) -> DataFrame:
    """Return ``(model, rec_id, kind, background, mass)`` for every catalog item.

    ``mass`` is the sum of an item's 32-bit scores, accumulated in double precision. Non-partners
    contribute a single term: their count times the background score.
    """
    model_structs = [
        struct(
            lit(model.name).alias("model"),
            as_column(model.stored.apart).cast("float").alias("background"),
            expr(f"coalesce(_sum{i}, 0D) AS partner_mass"),
        )
        for i, model in enumerate(models)
    ]
    n_non_partners = expr("n_items - 1 - coalesce(n_partners, 0) AS n_strangers")
    return (
        stats.candidates()
        .join(_sum_partner_scores(stats, models), "rec_id", "left")
        .select("rec_id", "rec_kind", n_non_partners, inline(array(*model_structs)))
        .withColumn("mass", expr("partner_mass + n_strangers * double(background)"))
        .selectExpr("model", "rec_id", "rec_kind AS kind", "background", "mass")
    )


def fill_order(catalog: DataFrame) -> DataFrame:
    """Number each model's full catalog in the order used to backfill short lists."""
    masses = catalog.select("model", "rec_id", "mass")
    return with_row_number(masses, ["model"], order_by_score_desc("mass"), "fill_order")


def get_co_purchase_scores(scores: ScoreTables) -> DataFrame:
    """Return ``(model, item_id, rec_id, score)`` from loaded models for every co-purchased pair."""
    if scores.implied is None:
        return scores.listed
    items = scores.catalog.withColumnRenamed("rec_id", "item_id")
    implied = expand_implied_pairs(scores.implied, items, ["model"])
    return scores.listed.unionByName(
        implied.join(scores.listed, _PAIR_KEY, "left_anti")
    )


def look_up_scores(pairs: DataFrame, scores: ScoreTables) -> DataFrame:
    """Add the ``stored_score`` from loaded models to rows of ``(model, item_id, rec_id)``.

    The score is null if either item is missing from the model's catalog, and 0 for a self-pair.
    """
    # A Bloom filter drops unrequested scores during the scan, regardless of the request size.
    pairs = materialize(pairs)
    is_requested = bloom_prefilter(scores.listed, pairs, ["item_id", "rec_id"])
    listed = scores.listed.where(is_requested).withColumnRenamed("score", "listed")
    seeds = scores.catalog.selectExpr("model", "rec_id AS item_id", "kind AS seed_kind")
    candidates = scores.catalog.selectExpr(
        "model", "rec_id", "kind AS rec_kind", "background"
    )
    joined = (
        pairs.join(seeds, ["model", "item_id"], "left")
        .join(candidates, ["model", "rec_id"], "left")
        .join(listed, _PAIR_KEY, "left")
    )
    score_sources = "listed, background"
    if scores.implied is not None:
        implied = scores.implied.withColumnRenamed("score", "implied")
        joined = joined.join(implied, ["model", "seed_kind", "rec_kind"], "left")
        score_sources = "listed, implied, background"
    return joined.selectExpr(
        *pairs.columns,
        f"""CASE WHEN seed_kind IS NOT NULL AND rec_kind IS NOT NULL
                 THEN IF(item_id = rec_id, float(0), coalesce({score_sources})) END AS stored_score""",
    )


def _stored_score_columns(models: Sequence[Model]) -> list[Column]:
    return [
        as_column(model.stored.together).cast("float").alias(model.name)
        for model in models
    ]


def _compute_bidirectional_scores(
    stats: PairStats, models: Sequence[Model]
) -> DataFrame:
    """Return one row per listed pair, with a score struct for each model.

    ``there`` is the forward score. ``back`` is the reverse score, set only if ``differs`` is true.
    """
    count_cols = ("co_count", "seed_freq", "rec_freq", "n_baskets", "max_freq")
    scores = struct(*_stored_score_columns(models))
    scored = (
        stats.pairs.withColumns({name: col(name).cast("double") for name in count_cols})
        .withColumn("_there", scores)
        .withColumns({"seed_freq": col("rec_freq"), "rec_freq": col("seed_freq")})
        .withColumn("_back", scores)
    )

    def build_score_struct(name: str) -> Column:
        forward = col("_there")[name]
        reverse = col("_back")[name]
        differs = ~forward.eqNullSafe(reverse)
        fields = (
            forward.alias("there"),
            differs.alias("differs"),
            when(differs, reverse).alias("back"),
        )
        return struct(*fields).alias(name)

    return scored.select(
        "item_id", "rec_id", *(build_score_struct(model.name) for model in models)
    )


def _sum_partner_scores(stats: PairStats, models: Sequence[Model]) -> DataFrame:
    """Return ``n_partners`` and each model's sum of partner scores per ``rec_id``."""
    sum_cols = ["n_partners", *(f"_sum{i}" for i in range(len(models)))]
    agg_exprs = [F.sum(name).alias(name) for name in sum_cols]

    def select_weighted_scores(df: DataFrame, key: str, weight: Column) -> DataFrame:
        scores = (
            score.cast("double") * weight for score in _stored_score_columns(models)
        )
        return df.select(key, weight, *scores).toDF(key, *sum_cols)

    # Each task emits partial sums for every item it sees: nearly one per pair in a large catalog.
    is_large_catalog = stats.items.count() * len(models) > get_max_rows_per_task(
        stats.items.sparkSession
    )
    get_partners = (
        PairStats.partners_by_candidate
        if is_large_catalog
        else PairStats.listed_partners
    )
    if stats.implied is None:
        return (
            select_weighted_scores(get_partners(stats), "rec_id", lit(1))
            .groupBy("rec_id")
            .agg(*agg_exprs)
        )

    # Aggregate bulk partners by kind, then subtract those also listed to avoid double counting.
    stats = stats.stored()
    by_kind = (
        select_weighted_scores(stats.implied, "rec_kind", col("n_seeds"))
        .groupBy("rec_kind")
        .agg(*agg_exprs)
    )
    bulk_only = stats.pairs.withColumn("co_count", bit_count("shared_mask")).where(
        "co_count > 0"
    )
    return (
        select_weighted_scores(get_partners(stats), "rec_id", lit(1))
        .union(
            select_weighted_scores(
                get_partners(replace(stats, pairs=bulk_only)), "rec_id", lit(-1)
            )
        )
        .union(stats.candidates().join(by_kind, "rec_kind").select("rec_id", *sum_cols))
        .groupBy("rec_id")
        .agg(*agg_exprs)
    )
