"""Sparse counts used by every model: basket totals, item frequencies and pair co-occurrences."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from basketrec.functions.bloom import bloom_prefilter
from basketrec.operators.baskets import Baskets, order_baskets
from basketrec.operators.bulk import (
    KIND_EXPR,
    BulkBaskets,
    count_kind_pairs,
    separate_bulk_baskets,
    shared_bulk_count,
    expand_implied_pairs,
)
from basketrec.operators.groups import (
    order_by_score_desc,
    skewed_join,
    estimate_task_count,
    get_max_rows_per_task,
    top_k_per_group,
    with_summary,
)
from basketrec.operators.pairs import symmetrize_pairs, generate_basket_pairs
from basketrec.sources.scratch import materialize
from basketrec.sources.shop import OrderTables

_PAIR_STAT_COLUMNS = ("co_count", "seed_freq", "rec_freq", "n_baskets", "max_freq")

# An item in at least this many baskets is a hot key: it has too many pairs for a single task.
_BEST_SELLER_FREQ = 10_000


@dataclass(frozen=True)
class PartialSums:
    """Partial aggregates per pair (``rows``) and the ``n_tasks`` for the final aggregation."""

    rows: DataFrame
    n_tasks: int


@dataclass(frozen=True)
class Counts:
    """Raw counts, which are additive over disjoint sets of baskets.

    Attributes:
        totals: ``n_baskets``, including single-item baskets.
        items: ``item_id`` and ``freq``, the number of baskets containing the item.
        pairs: ``item_id < rec_id`` and ``co_count``, the number of baskets with both; never 0.
        scope: Grouping columns on all tables, such as country. Scopes are counted independently.
        bulk: The bulk baskets excluded from ``pairs``, if any.
        parts: The partial aggregates behind ``pairs``, if there are too many pairs for one task.
    """

    totals: DataFrame
    items: DataFrame
    pairs: DataFrame
    scope: tuple[str, ...] = ()
    bulk: BulkBaskets | None = None
    parts: PartialSums | None = None

    def shared_out(self, scope_col: str, target_scopes: Column) -> Counts:
        """Roll each scope's counts up into ``target_scopes``, an array of ``scope_col`` values.

        This builds overlapping training sets, such as all folds but one, without rescanning the
        baskets.
        """

        def roll_up(df: DataFrame, count_col: str, *key_cols: str) -> DataFrame:
            exploded = df.withColumn(scope_col, explode(target_scopes))
            return exploded.groupBy(*self.scope, *key_cols).agg(
                F.sum(count_col).alias(count_col)
            )

        return Counts(
            roll_up(self.totals, "n_baskets"),
            roll_up(self.items, "freq", "item_id"),
            roll_up(self.pairs, "co_count", "item_id", "rec_id"),
            self.scope,
            self.bulk
            and replace(
                self.bulk, masks=roll_up(self.bulk.masks, "bulk_mask", "item_id")
            ),
        )

    def item_stats(self) -> DataFrame:
        """Return ``items`` with the ``n_baskets``, ``n_items`` and ``max_freq`` of their scope."""
        summary = (
            self.items.unionByName(self.totals, allowMissingColumns=True)
            .groupBy(*self.scope)
            .agg(
                F.max("n_baskets").alias("n_baskets"),
                count("freq").alias("n_items"),
                F.max("freq").alias("max_freq"),
            )
        )
        return with_summary(self.items, summary, self.scope)

    def stats(self) -> PairStats:
        """Enrich each pair with all the statistics available to score formulas."""
        items, scope = self.item_stats(), self.scope
        if self.bulk:
            items = items.join(self.bulk.masks, [*scope, "item_id"], "left").fillna(
                0, "bulk_mask"
            )
        else:
            items = items.withColumn("bulk_mask", lit(0))
        items = materialize(items.withColumn("kind", expr(KIND_EXPR)))

        joined = self._joined_in_shares(items) if self.parts else self._joined(items)
        implied = self.bulk and materialize(count_kind_pairs(items, scope))
        unjoined = self._in_full(self.pairs)
        return PairStats(
            items, self._in_full(joined), implied, scope, unjoined=unjoined
        )

    def _in_full(self, pairs: DataFrame) -> DataFrame:
        """Add the co-occurrences in bulk baskets to each pair's ``co_count``."""
        if not self.bulk:
            return pairs
        total_co_count = expr("co_count + bit_count(shared_mask)")
        return self.bulk.with_shared_mask(pairs).withColumn("co_count", total_co_count)

    def _joined(self, items: DataFrame) -> DataFrame:
        """Join the pairs with the frequencies of both items and the totals of their scope."""
        scope = self.scope
        seeds = items.selectExpr(
            *scope, "item_id", "freq AS seed_freq", "n_baskets", "max_freq"
        )
        candidates = items.selectExpr(*scope, "item_id AS rec_id", "freq AS rec_freq")
        return self.pairs.join(candidates, [*scope, "rec_id"]).join(
            seeds, [*scope, "item_id"]
        )

    def _joined_in_shares(self, items: DataFrame) -> DataFrame:
        """Like :meth:`_joined`, but co-partition the pairs and the catalog for shuffle hash joins.

        Each pair is aggregated in the partition of one item, then shuffled to that of the other.
        The few best sellers are broadcast, so their pairs are partitioned by partner to avoid skew.
        """
        scope, n_tasks = self.scope, self.parts.n_tasks
        join_key = [*scope, "_home"]
        pair_key = [*scope, "item_id", "rec_id"]
        hot_keys = items.where(col("freq") >= _BEST_SELLER_FREQ).select(
            *scope, "item_id", "freq"
        )
        catalog = items.selectExpr(
            *scope, "item_id AS _home", "freq", "n_baskets", "max_freq"
        )
        catalog = catalog.repartition(n_tasks, *join_key).hint("shuffle_hash")

        def repartition_by_item(
            df: DataFrame, item_col: str, partner_col: str
        ) -> DataFrame:
            lookup = broadcast(hot_keys.toDF(*scope, item_col, "_known"))
            key = expr(f"IF(_known IS NULL, {item_col}, {partner_col})")
            shuffled = df.join(lookup, [*scope, item_col], "left").repartition(
                n_tasks, *scope, key
            )
            return shuffled.withColumn("_home", key)

        freq = coalesce("_known", "freq")
        pair_counts = (
            repartition_by_item(self.parts.rows, "rec_id", "item_id")
            .groupBy(*pair_key, "_home", "_known")
            .agg(F.sum("co_count").alias("co_count"))
            .join(catalog, join_key)
            .select(*pair_key, "co_count", freq.alias("rec_freq"))
        )
        # Equal counts give equal scores, which compress well when stored in adjacent rows.
        sort_key = expr("shiftleft(co_count, 44) ^ shiftleft(seed_freq, 22) ^ rec_freq")
        return (
            repartition_by_item(pair_counts, "item_id", "rec_id")
            .join(catalog, join_key)
            .select(
                *pair_counts.columns, freq.alias("seed_freq"), "n_baskets", "max_freq"
            )
            .sortWithinPartitions(sort_key)
        )


@dataclass(frozen=True)
class SeedCandidates:
    """Seeds and their partners as separate tables, to avoid shuffling seed counts with every pair.

    Attributes:
        seeds: The ``key``, ``seed_freq`` and any other seed-level columns.
        partners: The ``key``, the same ``seed_freq``, ``rec_id`` and the pair counts.
        key: The columns that identify a seed.
        unpack: Converts joined rows to the input of ``Score.together``. It does not shuffle, and
            preserves rows with a null ``rec_id``.
    """

    seeds: DataFrame
    partners: DataFrame
    key: tuple[str, ...]
    unpack: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PairStats:
    """Item and pair statistics used for scoring.

    Attributes:
        items: The catalog from :meth:`Counts.item_stats`, with ``bulk_mask`` and ``kind``.
        pairs: The listed (explicitly enumerated) pairs with their total ``co_count``,
            ``seed_freq``, ``rec_freq``, ``n_baskets`` and ``max_freq``.
        implied: The pairs that occur only in bulk baskets, by kind; None without bulk baskets. See
            :mod:`basketrec.operators.bulk`.
        scope: As in :class:`Counts`.
        is_stored: Whether ``pairs`` is materialized, and therefore cheap to reuse.
        unjoined: ``pairs`` with only ``co_count``, set as long as that is cheaper to compute.
        packed: The listed pairs with all scopes in one row, if they were counted that way.
    """

    items: DataFrame
    pairs: DataFrame
    implied: DataFrame | None = None
    scope: tuple[str, ...] = ()
    is_stored: bool = False
    unjoined: DataFrame | None = None
    packed: SeedCandidates | None = None

    def stored(self) -> PairStats:
        """Return these statistics with ``pairs`` materialized for reuse."""
        if self.is_stored:
            return self
        return replace(
            self, pairs=materialize(self.pairs), is_stored=True, unjoined=None
        )

    def partner_counts(self) -> DataFrame:
        """Like :meth:`listed_partners`, for scores that only need ``co_count``."""
        pairs = self.pairs if self.unjoined is None else self.unjoined
        counts = pairs.selectExpr(
            *self.scope, "item_id", "rec_id", *_cast_to_doubles("co_count")
        )
        return symmetrize_pairs(counts)

    def listed_partners(self) -> DataFrame:
        """Return the listed pairs in both directions, as input for ``Score.together``."""
        return self.pairs.selectExpr(
            *self.scope,
            """inline(array(
                struct(item_id, rec_id,
                       double(seed_freq) AS seed_freq, double(rec_freq) AS rec_freq),
                struct(rec_id AS item_id, item_id AS rec_id,
                       double(rec_freq) AS seed_freq, double(seed_freq) AS rec_freq)))""",
            *_cast_to_doubles("co_count", "n_baskets", "max_freq"),
        )

    def partners_by_candidate(self) -> DataFrame:
        """Like :meth:`listed_partners`, but without ``item_id`` and clustered by ``rec_id``.

        Pairs are already partitioned by their first item, so only the raw counts of the reverse
        direction are shuffled. Rows for the few best sellers stay distributed to avoid skew.
        """
        scope, pairs = self.scope, self.stored().pairs
        join_key = [*scope, "rec_id"]
        total_cols = ("n_baskets", "max_freq")
        n_tasks = estimate_task_count(
            pairs.sparkSession, pairs.count() + self.items.count()
        )
        is_long_tail = col("rec_freq") < _BEST_SELLER_FREQ
        long_tail_pairs = pairs.where(is_long_tail).select(
            *join_key, "co_count", "seed_freq"
        )
        lookup = self.items.selectExpr(
            *scope, "item_id AS rec_id", "freq AS rec_freq", *total_cols
        )
        swapped_cols = (
            "item_id AS rec_id",
            "rec_freq AS seed_freq",
            "seed_freq AS rec_freq",
        )
        return (
            long_tail_pairs.repartition(n_tasks, *join_key)
            .join(lookup.repartition(n_tasks, *join_key).hint("shuffle_hash"), join_key)
            .unionByName(
                pairs.where(~is_long_tail).select(*join_key, *_PAIR_STAT_COLUMNS)
            )
            .unionByName(
                pairs.selectExpr(*scope, *swapped_cols, "co_count", *total_cols)
            )
            .selectExpr(*join_key, *_cast_to_doubles(*_PAIR_STAT_COLUMNS))
        )

    def offers(self, partners: DataFrame) -> SeedCandidates:
        """Return every catalog item as a seed, with ``partners`` as in :meth:`listed_partners`."""
        seed_key = ("item_id", *self.scope)
        total_cols = _cast_to_doubles("n_baskets", "max_freq")
        seeds = self.items.selectExpr(
            *seed_key, "double(freq) AS seed_freq", *total_cols
        )
        partners = partners.select(
            *seed_key, "seed_freq", "rec_id", "co_count", "rec_freq"
        )
        return SeedCandidates(seeds, partners, seed_key, lambda df: df)

    def all_partners(self, condition: Column | str = "true") -> DataFrame:
        """Like :meth:`listed_partners`, for all co-purchased pairs whose counts match a filter."""
        return self._chosen_partners(lambda df: df.where(condition))

    def count_profiles(self) -> DataFrame:
        """Return ``n_pairs``, the number of ordered co-purchased pairs per combination of counts.

        Scores depend only on these counts, so this summarizes all pairs without enumerating them.
        """
        key_cols = [*self.scope, *_PAIR_STAT_COLUMNS]
        df = self.listed_partners().select(*key_cols, lit(1).alias("n_pairs"))
        if self.implied is not None:
            # Count all bulk pairs by kind, then subtract the listed ones to avoid double counting.
            kind_sizes = self.candidates().groupBy(*self.scope, "rec_kind").count()
            implied = self.implied.join(kind_sizes, [*self.scope, "rec_kind"])
            bulk_counts = self.pairs.withColumn("co_count", bit_count("shared_mask"))
            overlap = replace(
                self, pairs=bulk_counts.where("co_count > 0")
            ).listed_partners()
            df = df.union(implied.selectExpr(*key_cols, "n_seeds * count"))
            df = df.union(overlap.selectExpr(*key_cols, "-1"))
        return (
            df.groupBy(*key_cols)
            .agg(F.sum("n_pairs").alias("n_pairs"))
            .where("n_pairs > 0")
        )

    def partners_with(self, profiles: DataFrame) -> DataFrame:
        """Inner join the co-purchased pairs with a subset of :meth:`count_profiles`."""
        join_key = [*self.scope, *_PAIR_STAT_COLUMNS]
        return self._chosen_partners(lambda df: skewed_join(df, profiles, join_key))

    def _chosen_partners(
        self, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        listed = self.listed_partners()
        if self.implied is None:
            return filter_fn(listed)
        implied = expand_implied_pairs(filter_fn(self.implied), self.items, self.scope)
        bulk_only = implied.join(
            listed, [*self.scope, "item_id", "rec_id"], "left_anti"
        )
        return filter_fn(listed).unionByName(bulk_only)

    def candidates(self) -> DataFrame:
        """Return every catalog item as a ``rec_id``, as input for ``Score.apart``."""
        return self.items.selectExpr(
            *self.scope,
            "item_id AS rec_id",
            "kind AS rec_kind",
            "n_items",
            "double(freq) AS rec_freq",
            *_cast_to_doubles("n_baskets", "max_freq"),
        )

    def with_counts(self, pairs: DataFrame) -> DataFrame:
        """Add the columns used by score formulas to any ``(item_id, rec_id)`` in the catalog."""
        scope = self.scope
        seeds = self.items.selectExpr(
            *scope, "item_id", "kind seed_kind", "double(freq) seed_freq"
        )
        listed = self.listed_partners().select(*scope, "item_id", "rec_id", "co_count")
        pairs = materialize(pairs)
        listed = listed.where(
            bloom_prefilter(listed, pairs, [*scope, "item_id", "rec_id"])
        )
        return (
            pairs.join(self.candidates(), [*scope, "rec_id"])
            .join(seeds, [*scope, "item_id"])
            .join(listed, [*scope, "item_id", "rec_id"], "left")
            .withColumn("co_count", coalesce("co_count", shared_bulk_count()))
        )


def count_total_baskets(baskets: Baskets, *scope: str) -> DataFrame:
    """Return ``n_baskets``, the number of baskets per scope."""
    return baskets.heads().groupBy(*scope).agg(count("*").alias("n_baskets"))


def count_items(baskets: Baskets, *scope: str) -> DataFrame:
    """Return ``freq``, the number of baskets containing each item."""
    return (
        baskets.items(*scope).groupBy(*scope, "item_id").agg(count("*").alias("freq"))
    )


def count_pairs(baskets: Baskets, *scope: str) -> DataFrame:
    """Return ``co_count``, the number of baskets containing each pair ``item_id < rec_id``."""
    return sum_over_pairs(baskets.with_fact("co_count", lit(1)), ["co_count"], *scope)


def sum_over_pairs(
    baskets: Baskets, fact_cols: Sequence[str], *scope: str
) -> DataFrame:
    """Sum the integer ``fact_cols`` over the baskets containing each pair ``item_id < rec_id``.

    For materialized baskets, the number of pairs is computed first to limit the rows per task.
    """
    return _aggregate_pair_sums(baskets, fact_cols, scope)[0]


def _aggregate_pair_sums(
    baskets: Baskets, fact_cols: Sequence[str], scope: Sequence[str]
) -> tuple[DataFrame, PartialSums | None]:
    spark = baskets.chunks.sparkSession
    pair_key = [*scope, "item_id", "rec_id"]
    sums = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in fact_cols]

    def sum_by_pair(subset: Baskets, *extra_keys: str) -> DataFrame:
        occurrences = generate_basket_pairs(subset, *scope, *fact_cols, *extra_keys)
        return occurrences.groupBy(*pair_key, *extra_keys).agg(*sums).drop(*extra_keys)

    count_expr = expr("coalesce(sum(size(items) * (basket_size - 1L)) DIV 2, 0)")
    n_occurrences = (
        baskets.chunks.agg(count_expr).first()[0] if baskets.is_stored else 0
    )
    if n_occurrences <= get_max_rows_per_task(spark):
        return sum_by_pair(baskets), None

    # With no shuffle between the partial and final aggregation, a task holds its rows twice.
    n_tasks = estimate_task_count(spark, 2 * n_occurrences)
    # Adding the task id to the grouping key pre-aggregates pairs locally, before the shuffle.
    task_id = pmod(xxhash64(*baskets.key), lit(n_tasks)).cast("int")
    bucketed = baskets.whole().with_fact("_task", task_id)
    partials = sum_by_pair(
        bucketed.transform(lambda df: df.repartitionById(n_tasks, "_task")), "_task"
    )
    if baskets.is_split:
        partials = partials.union(sum_by_pair(baskets.where("n_chunks > 1")))
    return partials.repartition(n_tasks, *pair_key).groupBy(*pair_key).agg(
        *sums
    ), PartialSums(partials, n_tasks)


def compute_basket_counts(baskets: Baskets, *scope: str) -> Counts:
    """Compute the basket, item and pair counts, grouped by the ``scope`` columns."""
    baskets = baskets.stored()
    totals = count_total_baskets(baskets, *scope)
    items = count_items(baskets, *scope)
    regular, bulk = separate_bulk_baskets(baskets, scope)
    pairs, partials = _aggregate_pair_sums(
        regular.with_fact("co_count", lit(1)), ["co_count"], scope
    )
    return Counts(totals, items, pairs, scope, bulk, partials)


def order_stats(orders: OrderTables) -> PairStats:
    """Compute the statistics of a source's paid orders, the first step of all training."""
    return compute_basket_counts(order_baskets(orders)).stats()


def item_frequency(counts: Counts) -> DataFrame:
    """Return each item's ``freq``, ``support`` and ``popularity`` relative to the top seller."""
    return counts.item_stats().selectExpr(
        *counts.scope,
        "item_id",
        "freq",
        "freq / n_baskets AS support",
        "freq / max_freq AS popularity",
    )


def best_sellers(items: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` items by ``freq``, with their ``rank``."""
    return top_k_per_group(items, [], order_by_score_desc("freq", "item_id"), k)


def _cast_to_doubles(*names: str) -> list[str]:
    return [f"double({name}) AS {name}" for name in names]
