"""Approximations with known error bounds, for when exact computation is too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from basketrec.functions.scores import Model, as_column
from basketrec.operators.baskets import Baskets
from basketrec.operators.bulk import separate_bulk_baskets
from basketrec.operators.counts import (
    Counts,
    PairStats,
    count_total_baskets,
    count_items,
    count_pairs,
)
from basketrec.operators.groups import with_running_total, skewed_join
from basketrec.operators.pairs import generate_basket_pairs
from basketrec.sources.scratch import materialize

# Spark's limit on the number of counters in a frequent-items sketch.
_MAX_COUNTERS = 1_000_000


def estimate_item_reach(paid_lines: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate each item's distinct orders, customers and partner products with HyperLogLog.

    Partners are estimated from the union of an item's order sketches, so no pairs are generated.
    The standard error is about ``2 ** (-precision / 2)``. ``paid_lines`` may contain duplicates.
    """
    lines = materialize(
        paid_lines.selectExpr("order_id", "customer_id", "product_id AS item_id")
    )
    order_sketches = lines.groupBy("order_id").agg(
        hll_sketch_agg("item_id", precision).alias("basket")
    )
    estimate = hll_sketch_estimate
    return (
        skewed_join(lines.distinct(), order_sketches, ["order_id"])
        .groupBy("item_id")
        .agg(
            estimate(hll_sketch_agg("order_id", precision)).alias("est_orders"),
            estimate(hll_sketch_agg("customer_id", precision)).alias("est_customers"),
            (estimate(hll_union_agg("basket")) - 1).alias("est_partners"),
        )
    )


def find_heavy_hitter_pairs(baskets: Baskets, min_share: float = 1e-4) -> DataFrame:
    """Find pairs ``item_id < rec_id`` that account for at least ``min_share`` of all co-purchases.

    Every such pair is returned, none below half that share is, and the error in ``est_count`` is at
    most a third of that share. Each task keeps a fixed number of counters and shuffles only those.
    """
    # With 16 / share counters, a sketch overestimates by at most share / 6 and underestimates by
    # at most share / 3.
    n_counters = math.ceil(16 / min_share) if min_share > 0 else math.inf
    if n_counters > _MAX_COUNTERS:
        raise ValueError(
            f"min_share must be at least {16 / _MAX_COUNTERS}; count exactly instead"
        )
    baskets = baskets.stored()
    total_pairs = (
        baskets.heads()
        .selectExpr("sum(basket_size / 2 * (basket_size - 1))")
        .first()[0]
    )
    min_count = min_share * (total_pairs or 0)

    # Prune infrequent items: a pair is never more frequent than either of its items.
    frequent_items = count_items(baskets).where(col("freq") >= min_count)
    rows = skewed_join(
        baskets.items(*baskets.key), frequent_items, ["item_id"], "left_semi"
    )
    sketch = f"approx_top_k(concat(item_id, ' ', rec_id), {n_counters}, {n_counters}) AS counted"
    return (
        generate_basket_pairs(baskets.repack(rows, baskets.key))
        .withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(expr(sketch))
        .selectExpr("inline(counted)")
        .groupBy("item")
        .agg(F.sum("count").alias("est_count"))
        .where(col("est_count") >= 2 / 3 * min_count)
        .selectExpr(
            "bigint(split_part(item, ' ', 1)) AS item_id",
            "bigint(split_part(item, ' ', 2)) AS rec_id",
            "est_count",
        )
    )


def find_similar_items(
    baskets: Baskets, min_cosine: float = 0.3, tolerance: float = 0.1
) -> DataFrame:
    """Find nearly all pairs ``item_id < rec_id`` with cosine similarity of at least ``min_cosine``.

    Each item's sketch samples its baskets with the smallest hashes, which bounds the cost of best
    sellers. All items use the same hash, so sketch overlap reflects item overlap. Sketches are
    sized so that ``tolerance`` covers three standard errors of ``est_cosine``. The estimate is exact
    for items that fit in their sketch; other pairs within one standard error of the threshold are
    also kept.

    Pairs whose item frequencies differ too much to reach the threshold are pruned before counting.
    Pairs that co-occur only in bulk baskets are filtered by kind before they are expanded.
    """
    sketch_size = (3 / tolerance) ** 2
    baskets = baskets.stored()
    regular_baskets, bulk = separate_bulk_baskets(baskets)
    empty_pairs = count_pairs(baskets.whole()).limit(0)
    stats = Counts(
        count_total_baskets(baskets), count_items(baskets), empty_pairs, bulk=bulk
    ).stats()

    # Baskets are sorted by item frequency, so the less frequent item comes first in each pair.
    uniform_hash = shiftrightunsigned(xxhash64(*baskets.key), 11) / 2**53
    rows = skewed_join(regular_baskets.items(*baskets.key), stats.items, ["item_id"])
    rows = rows.where(uniform_hash * col("freq") < sketch_size)
    rows = rows.select(
        *baskets.key, struct("freq", "item_id", "bulk_mask").alias("item_id")
    )
    lower_freq = col("rarer")
    higher_freq = col("commoner")
    scaled_count = col("count") * greatest(higher_freq / sketch_size, lit(1.0))
    margin = when(higher_freq > sketch_size, tolerance / 3).otherwise(1e-9)
    similar_pairs = (
        generate_basket_pairs(regular_baskets.repack(rows, baskets.key))
        .selectExpr(
            "least(item_id.item_id, rec_id.item_id) AS item_id",
            "greatest(item_id.item_id, rec_id.item_id) AS rec_id",
            "double(item_id.freq) AS rarer",
            "double(rec_id.freq) AS commoner",
            "bit_count(item_id.bulk_mask & rec_id.bulk_mask) AS in_bulk",
        )
        .where(sqrt(lower_freq / higher_freq) >= min_cosine - 1e-9)
        .groupBy("item_id", "rec_id", "rarer", "commoner", "in_bulk")
        .count()
        .withColumn("shared", least(scaled_count + col("in_bulk"), lower_freq))
        .withColumn("est_cosine", col("shared") / sqrt(lower_freq * higher_freq))
        .where(col("est_cosine") >= min_cosine - margin)
        .select("item_id", "rec_id", "est_cosine")
    )
    if not bulk:
        return similar_pairs
    cosine = expr("co_count / sqrt(seed_freq * rec_freq)")
    implied = stats.all_partners(cosine >= min_cosine - 1e-9).where("item_id < rec_id")
    similar_pairs = materialize(similar_pairs)
    unlisted = implied.join(similar_pairs, ["item_id", "rec_id"], "left_anti")
    return similar_pairs.union(unlisted.select("item_id", "rec_id", cosine))


def estimate_score_quantiles(
    stats: PairStats, models: Sequence[Model], percentiles: Sequence[int]
) -> DataFrame:
    """Return ``est_score`` per ``model`` and ``pct`` over all co-purchased pairs' ranking scores.

    Pairs with identical counts are scored once and weighted by the number of pairs. This leaves
    few enough distinct scores to compute the quantiles exactly.
    """
    score_cols = [
        as_column(model.ranking.together).alias(model.name) for model in models
    ]
    score_counts = (
        stats.count_profiles()
        .select("n_pairs", *score_cols)
        .unpivot("n_pairs", None, "model", "est_score")
        .groupBy("model", "est_score")
        .agg(F.sum("n_pairs").alias("n_pairs"))
    )
    cumulative_counts = with_running_total(
        score_counts, ["model"], ["est_score"], "n_pairs", "last_place"
    )
    totals = cumulative_counts.groupBy("model").agg(F.sum("n_pairs").alias("n"))
    return (
        cumulative_counts.join(broadcast(totals), "model")
        .withColumn("pct", explode(lit(list(percentiles))))
        .withColumn("place", expr("greatest(ceil(double(n) * pct / 100), 1)"))
        .where("last_place - n_pairs < place AND place <= last_place")
        .select("model", "pct", "est_score")
    )
