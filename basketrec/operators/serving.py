"""Turn ranked lists into storefront rows: score filtering, backfill and a cold-start list.

Input lists use the ranking output format. Output rows are ``(model, item_id, recommended_id,
rank_item, score, is_fill)``. A backfilled entry uses its mass as its score, so scores are not
monotonic within a list: always order by ``rank_item``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, bround, col, desc, expr, lit, struct

from basketrec.functions.scores import Model
from basketrec.operators.counts import PairStats
from basketrec.operators.groups import order_by_score_desc, top_k_per_group
from basketrec.operators.ranking import rank_lists
from basketrec.operators.scoring import look_up_scores, build_score_catalog
from basketrec.session import run_concurrently
from basketrec.settings import COLD_START_ID, LIST_LENGTH, MIN_SCORE
from basketrec.sources.model_store import ScoreTables
from basketrec.sources.scratch import materialize

SERVING_COLUMNS = ("item_id", "recommended_id", "rank_item", "score")
SERVING_KEY = ("item_id", "rank_item")
SCORE_DECIMALS = 6


def filter_entries_by_score(
    lists: DataFrame, k: int = LIST_LENGTH, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep and renumber each list's first ``k`` entries with a stored score above ``min_score``."""
    return _explode_entries(_with_retained_entries(lists, min_score), "kept", k).drop(
        "is_fill"
    )


def backfill(
    lists: DataFrame,
    catalog: DataFrame,
    k: int = LIST_LENGTH,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep entries above ``min_score``, then pad each list to ``k`` with the highest-mass items.

    A list with no retained entries is fully backfilled. A dropped entry can reappear as a fill.
    """
    # k + 1 fills suffice: m retained entries and the seed exclude at most m + 1; k - m are needed.
    fills = "filter(fills, e -> e.rec_id != item_id AND !array_contains(kept.rec_id, e.rec_id))"
    lists_with_fills = _with_retained_entries(lists, min_score).join(
        broadcast(_get_top_items_by_mass(catalog, k + 1)), "model"
    )
    return _explode_entries(
        lists_with_fills, f"IF(size(kept) >= {k}, kept, concat(kept, {fills}))", k
    )


def build_cold_start_list(catalog: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each model's top ``k`` items by mass, the fallback for products without a list."""
    lists = _get_top_items_by_mass(catalog, k + 1).withColumn(
        "item_id", lit(COLD_START_ID).cast("long")
    )
    return _explode_entries(lists, "fills", k)


def build_serving_rows(
    lists: DataFrame,
    catalog: DataFrame,
    k: int = LIST_LENGTH,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Union the backfilled lists with the cold-start list and round scores for publishing."""
    rows = backfill(lists, catalog, k, min_score).unionByName(
        build_cold_start_list(catalog, k)
    )
    return round_scores(rows)


def serve_models(
    stats: PairStats, models: Sequence[Model], k: int = LIST_LENGTH
) -> DataFrame:
    """Build serving rows directly from the counts, for jobs that do not use a model store."""
    stats = stats.stored()
    top_by_mass = top_k_per_group(
        build_score_catalog(stats, models),
        ["model"],
        order_by_score_desc("mass"),
        k + 1,
    )
    lists, fills = run_concurrently(
        top_by_mass.sparkSession,
        lambda: rank_lists(stats, models, k),
        lambda: materialize(top_by_mass),
    )
    return build_serving_rows(lists, fills, k)


def round_scores(df: DataFrame) -> DataFrame:
    """Round scores half-even to the published precision."""
    return df.withColumn("score", bround("score", SCORE_DECIMALS))


def get_curated_entries(links: DataFrame) -> DataFrame:
    """Deduplicate curated links into ``(item_id, rec_id, rank)``, keeping each pair's best rank.

    ``rank`` sorts by slot, nulls last, and then by link id. It is a sort key rather than a row
    number, which avoids numbering all links of a heavily linked product in one task.
    """
    min_rank = expr("min(struct(slot IS NULL AS unplaced, slot, link_id)) AS rank")
    return (
        links.dropna(subset=["item_id", "rec_id"])
        .groupBy("item_id", "rec_id")
        .agg(min_rank)
    )


def serve_external_lists(
    entries: DataFrame,
    scores: ScoreTables,
    k: int = LIST_LENGTH,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Apply the serving rules to externally ranked ``(model, item_id, rank, rec_id)`` rows.

    Unknown seeds get no rows. Unknown items, low-scoring entries and self-links are dropped, and
    the lists are backfilled.
    """
    seed_key = ["item_id", "model"]
    known_seed_entries = entries.join(
        scores.catalog.withColumnRenamed("rec_id", "item_id"), seed_key, "left_semi"
    )
    is_usable = _exceeds_min_score(col("stored_score"), min_score) & expr(
        "item_id != rec_id"
    )
    scored = look_up_scores(known_seed_entries, scores).withColumn(
        "usable", is_usable.eqNullSafe(True)
    )
    usable_entries = (
        "collect_list(struct(place, rec_id, stored_score)) FILTER (WHERE usable)"
    )
    lists = (
        top_k_per_group(scored, seed_key, [desc("usable"), "rank"], k, "place")
        .groupBy(*seed_key)
        .agg(expr(f"sort_array({usable_entries}) AS entries"))
    )
    return backfill(lists, scores.catalog, k, min_score)


def diff_serving_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``insert``, ``update`` and ``delete`` actions that turn ``old`` into ``new``."""

    def nest_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*SERVING_KEY, struct("recommended_id", "score").alias(alias))

    return (
        nest_values(old, "old")
        .join(nest_values(new, "new"), list(SERVING_KEY), "full")
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            *SERVING_KEY,
            """CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
                    ELSE 'update' END AS action""",
            "old.recommended_id AS old_recommended_id",
            "old.score AS old_score",
            "new.recommended_id AS new_recommended_id",
            "new.score AS new_score",
        )
    )


def compute_list_quality_stats(candidate: DataFrame, live: DataFrame) -> DataFrame:
    """Return one row of ``n_lists``, ``n_bad_lists``, ``has_fallback``, ``n_lost`` and ``n_live``.

    A list is bad if it has a null id, a duplicate entry or a self-recommendation, or if its ranks
    do not run from 1 to its length. A live list is lost if the candidate has no list for its item.
    """
    is_valid = """count(*) = count(DISTINCT recommended_id) AND count(*) = count(DISTINCT rank_item)
        AND count(*) = count_if(item_id != recommended_id)
        AND count(*) = max(rank_item) AND min(rank_item) = 1"""
    lists = candidate.groupBy("item_id").agg(
        expr(f"({is_valid}) IS NOT TRUE AS is_bad")
    )
    return (
        lists.unionByName(
            live.selectExpr("item_id", "true AS is_live"), allowMissingColumns=True
        )
        .groupBy("item_id")
        .agg(F.max("is_bad").alias("is_bad"), F.max("is_live").alias("is_live"))
        .selectExpr(
            "count(is_bad) AS n_lists",
            "count_if(is_bad) AS n_bad_lists",
            f"count_if(item_id = {COLD_START_ID} AND is_bad IS NOT NULL) > 0 AS has_fallback",
            "count_if(is_bad IS NULL) AS n_lost",
            "count(is_live) AS n_live",
        )
    )


def _exceeds_min_score(stored_score: Column, min_score: float) -> Column:
    """Compare the 32-bit score after casting to double, so a stored 0.1 is just above 0.1."""
    return stored_score.cast("double") > min_score


def _with_retained_entries(lists: DataFrame, min_score: float) -> DataFrame:
    retained = F.filter(
        "entries", lambda entry: _exceeds_min_score(entry["stored_score"], min_score)
    )
    serving_entry = (
        "struct(e.rec_id AS rec_id, double(e.stored_score) AS score, false AS is_fill)"
    )
    lists = lists.select("model", "item_id", retained.alias("strong"))
    return lists.withColumn("kept", expr(f"transform(strong, e -> {serving_entry})"))


def _get_top_items_by_mass(catalog: DataFrame, n: int) -> DataFrame:
    """Return one row per model, with its top ``n`` items by mass as ``fills``."""
    sorted_items = "sort_array(collect_list(struct(mass, rec_id)), false)"
    serving_entry = "struct(e.rec_id AS rec_id, e.mass AS score, true AS is_fill)"
    top_items = top_k_per_group(catalog, ["model"], order_by_score_desc("mass"), n)
    return top_items.groupBy("model").agg(
        expr(f"transform({sorted_items}, e -> {serving_entry}) AS fills")
    )


def _explode_entries(lists: DataFrame, entries_expr: str, k: int) -> DataFrame:
    return lists.selectExpr(
        "model", "item_id", f"posexplode(slice({entries_expr}, 1, {k})) AS (_at, e)"
    ).selectExpr(
        "model",
        "item_id",
        "e.rec_id AS recommended_id",
        "_at + 1 AS rank_item",
        "e.score",
        "e.is_fill",
    )
