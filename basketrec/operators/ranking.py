"""Top-K lists over the full catalog, computed from co-purchased pairs only.

Every other item is a candidate for a seed: *partners* share a basket with it and *non-partners*
do not. Non-partners pad short lists, outrank partners with negative scores and, under the hybrid
model, can outrank any low-scoring partner. A non-partner's score does not depend on the seed, so
all seeds can share one pool of the top ``k + 1``. The result is identical to ranking the full
item-by-item matrix, which is never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, get, lit

from basketrec.functions.scores import Model, as_column
from basketrec.operators.bulk import expand_implied_pairs
from basketrec.operators.counts import PairStats
from basketrec.operators.groups import (
    order_by_score_desc,
    with_row_number,
    skewed_join,
    estimate_task_count,
    top_k_per_group,
)
from basketrec.settings import LIST_LENGTH, MIN_SCORE, validate_list_length
from basketrec.sources.scratch import materialize

LIST_COLUMNS = ("item_id", "rank", "rec_id", "score")

# A seed's partners get one extra salt bucket per this many baskets containing the seed.
_BASKETS_PER_SALT = 10_000

# Structs compare field by field, so a descending sort gives the library's standard list order.
_ENTRY = "struct(score, rec_id, stored_score)"

# Models are keyed by index until the final projection because integers sort faster than names.
_ModelsByIndex = dict[int, Model]


def rank_lists(
    stats: PairStats,
    models: Sequence[Model],
    k: int = LIST_LENGTH,
    min_score: float = MIN_SCORE,
    eligible: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` other items for each seed and model.

    A seed whose top score does not exceed ``min_score`` gets no list. Every other seed gets ``k``
    entries regardless of score, or fewer if the catalog is too small. Ties go to the larger id.

    Args:
        eligible: If given, only the items in its ``rec_id`` column may be recommended.

    Returns:
        One row per list: the scope columns, ``model``, ``item_id`` and ``entries``, best first.
        Each entry has ``score``, ``rec_id`` and ``stored_score``, so serving avoids a join with
        the much larger table of all scores. Use :func:`explode_lists` to get one row per entry.
    """
    validate_list_length(k)
    names = [model.name for model in models]
    if not names or len(set(names)) < len(names):
        raise ValueError(f"need at least one model, and no name twice; got {names}")

    non_partners = "filter(pool, e -> e.rec_id != item_id AND !array_contains(best.rec_id, e.rec_id))"
    merged = f"slice(sort_array(concat(best, {non_partners}), false), 1, {k})"
    entries = expr(
        f"IF(get(best, {k - 1}).score > pool_top, best, {merged}) AS entries"
    )
    top_partner_score = expr("get(best, 0).score")
    top_non_partner_score = expr(f"array_max({non_partners}.score)")
    return (
        _Ranker(stats, models, k, eligible)
        .best_and_pool()
        .where((top_partner_score > min_score) | (top_non_partner_score > min_score))
        .select(
            *stats.scope, get(lit(names), "model").alias("model"), "item_id", entries
        )
    )


def explode_lists(lists: DataFrame, *label_cols: str) -> DataFrame:
    """Return one row per entry, with ``label_cols`` (such as the model) and ``LIST_COLUMNS``."""
    rows = lists.selectExpr(*label_cols, "item_id", "posexplode(entries) AS (_at, e)")
    return rows.selectExpr(
        *label_cols, "item_id", "_at + 1 AS rank", "e.rec_id", "e.score"
    )


def select_rec_ids(lists: DataFrame) -> DataFrame:
    """Replace ``entries`` with ``rec_ids``, an array of the recommended ids."""
    return lists.withColumn("rec_ids", col("entries.rec_id")).drop("entries")


class _Ranker:
    """Holds the DataFrames shared by the steps of one ranking run."""

    def __init__(
        self,
        stats: PairStats,
        models: Sequence[Model],
        k: int,
        eligible: DataFrame | None,
    ) -> None:
        self.models = dict(enumerate(models))
        self.sinking = {
            i: model for i, model in self.models.items() if model.ranking.may_sink
        }
        is_simple = len(models) == 1 and not self.sinking and stats.implied is None
        self.by_counts_alone = (
            is_simple and models[0].is_count_only and not stats.is_stored
        )
        self.stats = stats if self.by_counts_alone else stats.stored()
        self.packed = stats.packed if eligible is None else None
        self.k, self.scope = k, list(stats.scope)
        self.per_model = [*self.scope, "model"]
        self.per_list = ["item_id", *self.scope, "model"]

        def filter_eligible(df: DataFrame) -> DataFrame:
            return df if eligible is None else df.join(eligible, "rec_id", "left_semi")

        self.candidates = filter_eligible(self.stats.candidates())
        self.partners = self.stats.listed_partners()
        if stats.implied is not None:
            pair_key = [*self.scope, "item_id", "rec_id"]
            unlisted = self._implied_contenders().join(
                self.partners, pair_key, "left_anti"
            )
            self.partners = self.partners.unionByName(materialize(unlisted))
        elif self.by_counts_alone:
            self.partners = self.stats.partner_counts()
        self.partners = filter_eligible(self.partners)

    def best_and_pool(self) -> DataFrame:
        """Return the ``best`` partners, non-partner ``pool`` and ``pool_top`` per seed and model.

        The pool may contain a partner that is not in ``best``, but ``k`` entries then outrank it.
        """
        lists = self._best_partners().join(
            self._shared_pools(self.models), self.per_model
        )
        seed_pools = self._own_pools() if self.sinking else None
        if seed_pools is None:
            return lists
        lists = lists.join(seed_pools, self.per_list, "left")
        return lists.withColumn("pool", coalesce("own_pool", "pool"))

    def _best_partners(self) -> DataFrame:
        if not self.by_counts_alone:
            return DataFrame.union(*map(self._first_entries, self._gathered_partners()))
        all_seeds = self.stats.items.select("item_id", *self.scope)
        return self._first_entries(self.partners.unionByName(all_seeds, True))

    def _gathered_partners(self) -> tuple[DataFrame, DataFrame]:
        """Return the partners of infrequent seeds and of hot seeds, plus a placeholder per seed.

        Pairs are shuffled before being expanded per model. An infrequent seed's pairs go to one
        task, which completes its lists. A hot seed's pairs are salted across many tasks.
        """
        offers = self.packed or self.stats.offers(self.partners)
        spark = self.partners.sparkSession
        key = list(offers.key)
        is_hot = col("seed_freq") >= _BASKETS_PER_SALT
        count_cols = offers.partners.drop(*key, "seed_freq", "rec_id").columns
        salt = expr(
            f"pmod(xxhash64(rec_id), bigint(seed_freq / {_BASKETS_PER_SALT}) + 1)"
        )
        rows = offers.partners.unionByName(offers.seeds.select(*key, "seed_freq"), True)
        rows = rows.withColumns(
            {"_salt": salt} | {c: col(c).cast("long") for c in count_cols}
        )
        row_estimates = self.stats.pairs.selectExpr("2 AS n").union(
            self.stats.items.selectExpr(
                f"IF(bulk_mask = 0, 1, {(self.k + 1) * len(self.models)})"
            )
        )
        n_tasks = estimate_task_count(
            spark, (row_estimates.agg(F.sum("n")).first()[0] or 0) * len(self.models)
        )

        def repartition_and_join(
            partners: DataFrame, seeds: DataFrame, *partition_cols: str
        ) -> DataFrame:
            partitioned = partners.drop("seed_freq").repartition(
                n_tasks, *partition_cols
            )
            partitioned = partitioned.withColumns(
                {c: col(c).cast("double") for c in count_cols}
            )
            # Pre-sorting by seed speeds up the later sort by score.
            return offers.unpack(
                partitioned.join(seeds, key).sortWithinPartitions(*key)
            )

        return (
            repartition_and_join(rows.where(~is_hot), offers.seeds, *key),
            repartition_and_join(
                rows.where(is_hot), broadcast(offers.seeds.where(is_hot)), *key, "_salt"
            ),
        )

    def _first_entries(self, partners: DataFrame) -> DataFrame:
        # Each task emits at most k rows per list, so no task receives all of a hot seed's rows.
        rows = _score_rows(partners, ["item_id", *self.scope], self.models, "together")
        rows = rows.withColumn("score", expr("IF(rec_id IS NULL, NULL, score)"))
        top_entries = expr(f"collect_list(IF(rec_id IS NULL, NULL, {_ENTRY}))")
        return (
            top_k_per_group(rows, self.per_list, order_by_score_desc(), self.k)
            .withColumn("best", top_entries.over(Window.partitionBy(*self.per_list)))
            .where("rank = 1")
            .selectExpr(*self.per_list, "sort_array(best, false) AS best")
        )

    def _shared_pools(self, models: _ModelsByIndex) -> DataFrame:
        """Return the top ``k + 1`` non-partners per scope and model, as one may be the seed."""
        non_partners = _score_rows(self.candidates, self.scope, models, "apart")
        pools = (
            top_k_per_group(
                non_partners, self.per_model, order_by_score_desc(), self.k + 1
            )
            .groupBy(*self.per_model)
            .agg(
                expr(f"collect_list({_ENTRY}) AS pool"), expr("max(score) AS pool_top")
            )
            .withColumn("pool_ids", col("pool.rec_id"))
        )
        # Unscoped pools are one row per model, so broadcast them. Scoped pools are materialized so
        # Spark can choose the join strategy from their actual size.
        return materialize(pools) if self.scope else broadcast(pools)

    def _own_pools(self) -> DataFrame | None:
        """Build ``own_pool`` for seeds that cannot use the shared pool; return None if all can.

        Such a seed needs non-partners, but the pool contains one of its partners whose actual score
        is below its pool score. Its own pool is built by scanning the non-partner ranking deep
        enough to skip all of its partners.
        """
        scored = _score_rows(
            self.partners, ["item_id", *self.scope], self.sinking, "together"
        )
        scored_with_pools = scored.join(
            self._shared_pools(self.sinking), self.per_model
        )
        pool_conflicts = scored_with_pools.where(
            "array_contains(pool_ids, rec_id) AND score < pool_top"
        )
        pool_conflicts = materialize(pool_conflicts.select(*self.per_list))
        if pool_conflicts.isEmpty():
            return None
        affected_seeds = materialize(
            skewed_join(scored_with_pools, pool_conflicts, self.per_list, "left_semi")
            .groupBy(*self.per_list)
            .agg(
                expr("count(*) AS n_partners"),
                expr("count_if(score > pool_top) AS n_above_pool"),
            )
            .where(f"n_above_pool < {self.k}")
        )
        if affected_seeds.isEmpty():
            return None

        ranked = _score_rows(self.candidates, self.scope, self.sinking, "apart")
        ranked = with_row_number(
            ranked, self.per_model, order_by_score_desc(), "_place"
        )
        ranks_to_scan = f"explode(sequence(1, n_partners + {self.k + 1})) AS _place"
        partners = scored.join(affected_seeds, self.per_list, "left_semi")
        non_partners = (
            affected_seeds.selectExpr(*self.per_list, ranks_to_scan)
            .join(ranked, [*self.per_model, "_place"])
            .join(partners, [*self.per_list, "rec_id"], "left_anti")
        )
        return (
            top_k_per_group(non_partners, self.per_list, ["_place"], self.k + 1)
            .unionByName(affected_seeds, allowMissingColumns=True)
            .groupBy(*self.per_list)
            .agg(
                expr(
                    f"collect_list({_ENTRY}) FILTER (WHERE rec_id IS NOT NULL) AS own_pool"
                )
            )
        )

    def _implied_contenders(self) -> DataFrame:
        """Return the implied pairs that could appear in a list: the top ``k + 1`` per seed kind."""
        implied = self.stats.implied
        items = self.stats.items
        limit = self.k + 1
        seed_kind_key = [*self.scope, "seed_kind"]
        rec_kind_key = [*self.scope, "rec_kind"]
        largest_ids = top_k_per_group(
            self.candidates, rec_kind_key, [desc("rec_id")], limit
        )
        candidates = implied.join(
            largest_ids.select(*rec_kind_key, "rec_id"), rec_kind_key
        )
        candidates = _score_rows(candidates, implied.columns, self.models, "together")
        top_candidates = materialize(
            top_k_per_group(
                candidates, [*seed_kind_key, "model"], order_by_score_desc(), limit
            )
        )
        seeds = items.selectExpr(*self.scope, "item_id", "kind AS seed_kind")
        candidate_pairs = (
            top_candidates.select(*implied.columns, "rec_id")
            .distinct()
            .join(seeds, seed_kind_key)
        )
        candidate_pairs = candidate_pairs.where("item_id != rec_id").select(
            *self.partners.columns
        )
        if not self.sinking:
            return candidate_pairs

        # A seed that may need non-partners requires its full partner set. This only applies to the
        # occasional best seller.
        underfilled_kinds = (
            top_candidates.join(self._shared_pools(self.sinking), self.per_model)
            .groupBy(*seed_kind_key, "model")
            .agg(expr("count_if(score > pool_top) AS n_above_pool"))
            .where(col("n_above_pool") < limit)
        )
        expanded_pairs = expand_implied_pairs(
            implied.join(underfilled_kinds, seed_kind_key, "left_semi"),
            items,
            self.scope,
        )
        return candidate_pairs.unionByName(expanded_pairs).distinct()


def _score_rows(
    df: DataFrame, keep_cols: Sequence[str], models: _ModelsByIndex, formula: str
) -> DataFrame:
    """Return one row per input row and model, scored with the ``together`` or ``apart`` formula."""
    # A single projection for all models lets Spark evaluate common subexpressions once.
    score_cols = [
        as_column(getattr(score, formula)).alias(f"_{role}{i}")
        for i, model in models.items()
        for role, score in (("ranking", model.ranking), ("stored", model.stored))
    ]
    entry_template = (
        "struct({0} AS model, _ranking{0} AS score, float(_stored{0}) AS stored_score)"
    )
    entries = f"inline(array({', '.join(map(entry_template.format, models))}))"
    return df.select(*keep_cols, "rec_id", *score_cols).selectExpr(
        *keep_cols, "rec_id", entries
    )
