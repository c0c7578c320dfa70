"""Pair statistics for overlapping training sets, such as those in k-fold cross-validation.

Most pairs occur in most sets, so each pair is counted, joined and stored as one wide row with
columns for each set. It is unpivoted to one row per set only in the task that uses it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from basketrec.operators.baskets import Baskets
from basketrec.operators.counts import (
    SeedCandidates,
    PairStats,
    compute_basket_counts,
    sum_over_pairs,
)
from basketrec.sources.scratch import materialize

# With more sets than this, rows are too wide for Spark's code generation.
_MAX_SETS = 32


def compute_overlapping_stats(
    baskets: Baskets, set_col: str, target_sets: Column
) -> PairStats:
    """Compute statistics per ``set_col`` value, counting a basket in each of its ``target_sets``.

    ``target_sets`` is an array that depends only on ``set_col``. With bulk baskets or too many
    sets, this falls back to one row per pair and set throughout.
    """
    baskets = baskets.stored()
    stats = (
        compute_basket_counts(baskets, set_col).shared_out(set_col, target_sets).stats()
    )
    sets = (
        stats.items.select(set_col, "n_baskets", "max_freq")
        .distinct()
        .take(_MAX_SETS + 1)
    )
    if stats.implied is not None or not 0 < len(sets) <= _MAX_SETS:
        return stats
    labels = [
        lit(row[set_col]).cast(stats.items.schema[set_col].dataType) for row in sets
    ]
    co, seed, rec = (
        [f"_{role}{i}" for i in range(len(sets))] for role in ("co", "seed", "rec")
    )

    def unpivot_sets(df: DataFrame, sql_type: str) -> DataFrame:
        def to_struct(i: int) -> Column:
            counts = {"co_count": co[i], "seed_freq": seed[i], "rec_freq": rec[i]}
            counts |= {"n_baskets": sets[i].n_baskets, "max_freq": sets[i].max_freq}
            fields = (
                expr(f"{sql_type}({value}) AS {name}") for name, value in counts.items()
            )
            return struct(labels[i].alias(set_col), *fields)

        return df.select(
            "item_id", "rec_id", inline(array(*map(to_struct, range(len(sets)))))
        )

    def unpack(df: DataFrame) -> DataFrame:
        return unpivot_sets(df, "double").where(
            "IF(rec_id IS NULL, seed_freq, co_count) > 0"
        )

    def build_edge(
        src: str, dst: str, src_freqs: list[str], dst_freqs: list[str]
    ) -> Column:
        max_seed_freq = greatest(lit(0), *src_freqs).alias("seed_freq")
        renames = zip([src, dst, *dst_freqs], ["item_id", "rec_id", *rec])
        return struct(max_seed_freq, *(col(old).alias(new) for old, new in renames))

    freq = (
        F.max(when(col(set_col) == label, col("freq")).otherwise(0)) for label in labels
    )
    seeds = materialize(
        stats.items.groupBy("item_id").agg(*freq).toDF("item_id", *seed)
    )
    membership_flags = (
        array_contains(target_sets, label).cast("long") for label in labels
    )
    for name, is_member in zip(co, membership_flags):
        baskets = baskets.with_fact(name, is_member)
    pairs = materialize(
        sum_over_pairs(baskets, co)
        .join(seeds.toDF("rec_id", *rec), "rec_id")
        .join(seeds, "item_id")
    )
    edges = build_edge("item_id", "rec_id", seed, rec), build_edge(
        "rec_id", "item_id", rec, seed
    )
    seeds = seeds.withColumn("seed_freq", greatest(lit(0), *seed))
    candidates = SeedCandidates(
        seeds, pairs.select(inline(array(*edges)), *co), ("item_id",), unpack
    )
    unpivoted = unpivot_sets(pairs, "bigint").where("co_count > 0")
    return replace(
        stats, pairs=unpivoted, is_stored=True, unjoined=None, packed=candidates
    )
