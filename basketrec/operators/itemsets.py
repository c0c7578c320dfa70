"""Frequent itemset mining, association rules and category affinity."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from basketrec.functions.bloom import bloom_filter
from basketrec.functions.scores import as_column, lift
from basketrec.operators.baskets import Baskets
from basketrec.operators.bulk import separate_bulk_baskets
from basketrec.operators.counts import (
    Counts,
    count_total_baskets,
    count_items,
    count_pairs,
)
from basketrec.operators.groups import skewed_join, with_summary
from basketrec.operators.pairs import generate_basket_pairs
from basketrec.sources.scratch import materialize

_ITEMSETS_PER_BLOOM_WORD = 4
_MAX_FILTER_WORDS = 1 << 21


def find_frequent_itemsets(baskets: Baskets, min_baskets: int = 10) -> DataFrame:
    """Find all non-empty itemsets contained in at least ``min_baskets`` baskets.

    Itemsets grow by one item per iteration. Within an order, frequent itemsets that differ only in
    their last item form a conditional basket, whose pairs are the candidates of the next size.
    Infrequent itemsets are pruned before any shuffle, and duplicate baskets are merged. No item or
    candidate table has to fit on a single node.

    Returns:
        ``item_ids`` (ascending), ``n_items``, ``n_baskets`` and ``support``.
    """
    if min_baskets < 1:
        raise ValueError(f"min_baskets must be at least 1, got {min_baskets!r}")
    baskets = baskets.stored()
    # With fewer than min_baskets bulk baskets, every frequent itemset occurs in a regular basket.
    level, bulk = separate_bulk_baskets(baskets, at_most=min_baskets - 1)
    # An itemset is a ``prefix`` plus a last ``item_id``. Each basket represents ``weight`` orders.
    item_ids = expr("concat(prefix, array(item_id))")
    key = [*baskets.key, "weight", "prefix"]
    initial_cols = {"prefix": expr("array_repeat(item_id, 0)"), "weight": lit(1)}
    candidates = level.items(*baskets.key).withColumns(initial_cols)
    levels = []
    while True:
        counts = candidates.groupBy("prefix", "item_id").agg(
            F.sum("weight").alias("n_baskets")
        )
        if bulk:
            eligible = counts.where(col("n_baskets") + len(bulk.heads) >= min_baskets)
            total_count = expr("n_baskets + bit_count(shared_mask)")
            counts = bulk.with_set_mask(eligible, item_ids).withColumn(
                "n_baskets", total_count
            )
        frequent = materialize(counts.where(col("n_baskets") >= min_baskets))
        levels.append(frequent)
        # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
        if (n_frequent := frequent.count()) <= len(levels):
            break
        level = level.repack(
            _prune_infrequent_itemsets(candidates, frequent, n_frequent), key
        )
        level = (
            level.where("basket_size > 1").transform(_merge_duplicate_baskets).stored()
        )
        pairs = generate_basket_pairs(level, *key)
        candidates = pairs.withColumns({"prefix": item_ids, "item_id": col("rec_id")})

    itemsets = reduce(DataFrame.unionByName, levels).select(
        item_ids.alias("item_ids"), "n_baskets"
    )
    return with_summary(
        itemsets, count_total_baskets(baskets).toDF("n_all")
    ).selectExpr(
        "item_ids",
        "size(item_ids) AS n_items",
        "n_baskets",
        "n_baskets / n_all AS support",
    )


def _prune_infrequent_itemsets(
    df: DataFrame, frequent: DataFrame, n_frequent: int
) -> DataFrame:
    """Filter to rows of frequent itemsets, allowing false positives that only add a little work.

    A bounded-size Bloom filter prunes rows without a shuffle. If there are too many frequent
    itemsets for it to be selective, a semi join follows.
    """
    n_words = min(math.ceil(n_frequent / _ITEMSETS_PER_BLOOM_WORD), _MAX_FILTER_WORDS)
    filtered = df.where(bloom_filter(frequent, ["prefix", "item_id"], n_words))
    if n_frequent <= n_words * _ITEMSETS_PER_BLOOM_WORD:
        return filtered
    return skewed_join(filtered, frequent, ["prefix", "item_id"], "left_semi")


def _merge_duplicate_baskets(chunks: DataFrame) -> DataFrame:
    """Deduplicate single-chunk baskets by prefix and items, summing their weights."""
    other_cols = struct(*chunks.drop("prefix", "items", "weight").columns)
    return (
        chunks.groupBy("prefix", "items", when(col("n_chunks") > 1, other_cols))
        .agg(F.sum("weight").alias("weight"), F.min(other_cols).alias("rest"))
        .select("prefix", "items", "weight", "rest.*")
    )


def generate_association_rules(
    itemsets: DataFrame, min_confidence: float = 0.1
) -> DataFrame:
    """Generate ``given_ids -> rec_id`` rules from the output of :func:`find_frequent_itemsets`."""
    antecedents = itemsets.selectExpr("item_ids AS given_ids", "n_baskets AS n_given")
    consequents = itemsets.where("n_items = 1").selectExpr(
        "item_ids[0] AS rec_id", "support"
    )
    return (
        itemsets.where("n_items > 1")
        .selectExpr("item_ids", "n_baskets", "explode(item_ids) AS rec_id")
        .withColumn("given_ids", expr("array_remove(item_ids, rec_id)"))
        .join(antecedents, "given_ids")
        .withColumn("confidence", expr("n_baskets / n_given"))
        .where(col("confidence") > min_confidence)
        .join(consequents, "rec_id")
        .selectExpr(
            "given_ids",
            "rec_id",
            "n_baskets",
            "confidence",
            "confidence / support lift",
        )
    )


def compute_category_affinity(baskets: Baskets, categories: DataFrame) -> DataFrame:
    """Compute ``co_count`` and ``lift`` between categories, given as ``(item_id, category)``.

    Lift is measured against all baskets, including those with no categorized item.
    """
    baskets = baskets.stored()
    rows = baskets.items(*baskets.key).join(categories, "item_id")
    by_category = baskets.repack(
        rows.selectExpr(*baskets.key, "category AS item_id"), baskets.key
    )
    by_category = by_category.stored()
    stats = Counts(
        count_total_baskets(baskets), count_items(by_category), count_pairs(by_category)
    ).stats()
    return stats.all_partners().select(
        col("item_id").alias("category"),
        col("rec_id").alias("other_category"),
        col("co_count").cast("long"),
        as_column(lift().ranking.together).alias("lift"),
    )
