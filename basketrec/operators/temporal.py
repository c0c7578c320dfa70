"""Co-purchases over time: decay, trends, next-order purchases, substitutes and sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    lit,
    when,
)

from basketrec.functions.times import (
    TimestampLike,
    timestamp_ntz_literal,
    count_full_intervals,
)
from basketrec.operators.baskets import Baskets, chunk_size, pack_baskets
from basketrec.operators.bulk import MAX_BULK_BASKETS, separate_bulk_baskets
from basketrec.operators.groups import (
    order_by_score_desc,
    with_row_number,
    skewed_join,
    top_k_per_group,
    with_summary,
)
from basketrec.operators.pairs import (
    symmetrize_pairs,
    generate_cross_basket_pairs,
    generate_basket_pairs,
)
from basketrec.operators.ranking import LIST_COLUMNS
from basketrec.settings import CUTOFF, LIST_LENGTH, MIN_SCORE
from basketrec.sources.scratch import materialize

_MIN_DATE = "0001-01-01"


def build_time_decay_lists(
    dated_baskets: Baskets,
    now: TimestampLike = CUTOFF,
    half_life: timedelta = timedelta(days=30),
    k: int = LIST_LENGTH,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Build lists in which a basket's weight halves with every full ``half_life`` before ``now``.

    Only pairs whose total weight exceeds ``min_score`` are included. Lists are not padded.
    """
    age = count_full_intervals(
        col("basket_time"), timestamp_ntz_literal(now), half_life
    )
    regular, bulk = separate_bulk_baskets(
        dated_baskets.with_fact("weight", F.pow(0.5, age))
    )
    weight_sum = F.sum("weight").alias("weight")
    pairs = symmetrize_pairs(
        generate_basket_pairs(regular, "weight")
        .groupBy("item_id", "rec_id")
        .agg(weight_sum)
    )
    if bulk:
        # Pairs that co-occur only in the same bulk baskets tie, so only the largest ids are needed.
        top_per_mask = top_k_per_group(
            bulk.masks, ["bulk_mask"], [desc("item_id")], k + 1
        )
        candidates = with_summary(
            bulk.masks, top_per_mask.agg(collect_list("item_id").alias("leaders"))
        )
        candidates = candidates.selectExpr(
            "item_id", "explode(array_remove(leaders, item_id))", "0D"
        )
        pairs = bulk.with_shared_mask(
            pairs.union(candidates).groupBy("item_id", "rec_id").agg(weight_sum)
        )
        pairs = pairs.withColumn("weight", col("weight") + bulk.shared_total("weight"))
    eligible_pairs = pairs.withColumnRenamed("weight", "score").where(
        col("score") > max(min_score, 0)
    )
    return top_k_per_group(
        eligible_pairs, ["item_id"], order_by_score_desc(), k
    ).select(*LIST_COLUMNS)


def compute_pair_trends(
    dated_baskets: Baskets,
    now: TimestampLike = CUTOFF,
    period: timedelta = timedelta(days=28),
    min_count: int = 3,
) -> DataFrame:
    """Compare each pair's co-purchases in the period before ``now`` with the period before that.

    ``growth`` is the ratio of the pair's recent to prior share of baskets, with add-one smoothing
    to keep it finite. A pair must occur in at least ``min_count`` baskets in one of the periods.
    """
    basket_time = col("basket_time")
    end = timestamp_ntz_literal(now)
    in_range = dated_baskets.where(
        (basket_time >= end - lit(2 * period)) & (basket_time < end)
    )
    baskets = in_range.with_fact(
        "recent_count", (basket_time >= end - lit(period)).cast("int")
    ).stored()
    baskets = baskets.with_fact("prior_count", 1 - col("recent_count"))
    count_cols = ["recent_count", "prior_count"]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    totals = baskets.heads().agg(*sum_exprs).toDF("n_recent", "n_prior")

    # With fewer than min_count bulk baskets, every qualifying pair also occurs in a regular basket.
    regular, bulk = separate_bulk_baskets(baskets, at_most=max(min_count - 1, 0))
    pairs = (
        generate_basket_pairs(regular, *count_cols)
        .groupBy("item_id", "rec_id")
        .agg(*sum_exprs)
    )
    if bulk:
        combined_counts = {
            name: col(name) + bulk.shared_total(name) for name in count_cols
        }
        pairs = (
            bulk.with_shared_mask(pairs)
            .withColumns(combined_counts)
            .drop("shared_mask")
        )
    pairs = pairs.where(greatest(*count_cols) >= min_count)
    growth = (
        "((recent_count + 1) / (n_recent + 1)) / ((prior_count + 1) / (n_prior + 1))"
    )
    return with_summary(pairs, totals).selectExpr(*pairs.columns, f"{growth} AS growth")


def build_next_order_lists(baskets: Baskets, k: int = LIST_LENGTH) -> DataFrame:
    """For each item, rank other items by how often they appear in the same customer's next order.

    The baskets must include ``customer_id`` and ``date_created`` from the order header.
    """
    valid_baskets = baskets.where(
        "customer_id IS NOT NULL AND date_created IS NOT NULL"
    ).stored()
    visits = with_row_number(
        valid_baskets.heads(), ["customer_id"], ["date_created", "order_id"], "visit"
    )
    visits = visits.select("order_id", "visit")
    numbered = valid_baskets.transform(
        lambda chunks: chunks.join(visits, "order_id")
    ).stored()
    next_baskets = numbered.with_fact("visit", col("visit") - 1)
    join_keys = ["customer_id", "visit"]

    bulk_bit = _assign_bulk_step_bits(numbered, next_baskets, join_keys)
    regular = numbered if bulk_bit is None else numbered.where(bulk_bit == 0)
    pairs = generate_cross_basket_pairs(regular, next_baskets, join_keys).withColumn(
        "n_transitions", lit(1)
    )
    if bulk_bit is not None:
        # Pairs found only in the same bulk transitions tie, so only the largest ids are needed.
        from_masks = _build_step_bitmasks(numbered, bulk_bit).toDF(
            "item_id", "from_mask"
        )
        to_masks = _build_step_bitmasks(next_baskets, bulk_bit).toDF(
            "rec_id", "to_mask"
        )
        top_per_mask = top_k_per_group(to_masks, ["to_mask"], [desc("rec_id")], k + 1)
        candidates = with_summary(
            from_masks, top_per_mask.agg(collect_list("rec_id").alias("leaders"))
        )
        pairs = pairs.union(candidates.selectExpr("item_id", "explode(leaders)", "0"))
    pairs = pairs.where("item_id != rec_id").groupBy("item_id", "rec_id")
    transitions = pairs.agg(F.sum("n_transitions").alias("n_transitions"))
    if bulk_bit is not None:
        combined_count = expr(
            "n_transitions + bit_count(coalesce(from_mask & to_mask, 0))"
        )
        with_masks = skewed_join(transitions, from_masks, ["item_id"], "left")
        with_masks = skewed_join(with_masks, to_masks, ["rec_id"], "left")
        transitions = with_masks.withColumn("n_transitions", combined_count).where(
            "n_transitions > 0"
        )
    top_recs = top_k_per_group(
        transitions, ["item_id"], order_by_score_desc("n_transitions"), k
    )
    return top_recs.select("item_id", "rank", "rec_id", "n_transitions")


def _assign_bulk_step_bits(
    baskets: Baskets, next_baskets: Baskets, join_keys: list[str]
) -> Column | None:
    """Return a bit for each of the largest order transitions, 0 for others; None if all are small."""
    if not baskets.is_split:
        return None
    sizes = baskets.heads().join(
        next_baskets.heads().selectExpr(*join_keys, "basket_size AS next_size"),
        join_keys,
    )
    n_pairs = expr("bigint(basket_size) * next_size")
    oversized = sizes.where(n_pairs > chunk_size(sizes.sparkSession) ** 2)
    bulk_keys = (
        oversized.orderBy(n_pairs.desc(), *join_keys)
        .select(*join_keys)
        .take(MAX_BULK_BASKETS)
    )
    bulk_bit = lit(0)
    for index, key in enumerate(bulk_keys):
        bulk_bit = when(array(*join_keys) == lit(list(key)), 1 << index).otherwise(
            bulk_bit
        )
    return bulk_bit if bulk_keys else None


def _build_step_bitmasks(baskets: Baskets, bulk_bit: Column) -> DataFrame:
    bulk_items = baskets.with_fact("bit", bulk_bit).where("bit != 0").items("bit")
    return materialize(bulk_items.groupBy("item_id").agg(F.sum("bit").alias("mask")))


def build_substitute_lists(
    views: DataFrame, purchases: DataFrame, categories: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank same-category substitutes by how many customers bought them within 24 hours of a view.

    Views that convert to a purchase of the viewed item are excluded. The 24-hour window spans the
    end of the view's day and the start of the next, so views and purchases are pre-aggregated to
    the first and last of each day and then matched with an equi-join.

    Args:
        purchases: Paid order lines.
        categories: ``(item_id, category)``.
    """
    day_keys = ["customer_id", "day"]
    daily_purchases = aggregate_daily_purchases(purchases).withColumnRenamed(
        "product_id", "item_id"
    )
    daily_purchases = materialize(skewed_join(daily_purchases, categories, ["item_id"]))
    item_views = views.selectExpr(
        "customer_id", "product_id item_id", "viewed_at", "date(viewed_at) day"
    )
    unconverted_views = (
        skewed_join(
            item_views.dropna(),
            daily_purchases.drop("category"),
            [*day_keys, "item_id"],
            "left",
        )
        .where(~is_purchased_within_24h("viewed_at", "viewed_at"))
        .groupBy(*day_keys, "item_id")
        .agg(
            F.min("viewed_at").alias("first_view"),
            F.max("viewed_at").alias("last_view"),
        )
    )
    categorized_views = skewed_join(unconverted_views, categories, ["item_id"])
    customer_counts = (
        skewed_join(
            categorized_views,
            daily_purchases.withColumnRenamed("item_id", "rec_id"),
            [*day_keys, "category"],
        )
        .where(is_purchased_within_24h("first_view", "last_view"))
        .groupBy("item_id", "rec_id")
        .agg(count_distinct("customer_id").alias("n_customers"))
    )
    top_recs = top_k_per_group(
        customer_counts, ["item_id"], order_by_score_desc("n_customers"), k
    )
    return top_recs.select("item_id", "rank", "rec_id", "n_customers")


def aggregate_daily_purchases(purchases: DataFrame) -> DataFrame:
    """Return ``last_that_day`` and ``first_next_day`` purchase times per customer, product and day."""
    return (
        purchases.selectExpr("customer_id", "product_id", "date_created AS dt")
        .dropna()
        .withColumn("day", expr("explode(array(date(dt), date(dt) - 1))"))
        .groupBy("customer_id", "product_id", "day")
        .agg(
            expr("max(dt) FILTER (WHERE date(dt) = day) AS last_that_day"),
            expr("min(dt) FILTER (WHERE date(dt) > day) AS first_next_day"),
        )
    )


def is_purchased_within_24h(first_ts_col: str, last_ts_col: str) -> Column:
    """Check for an :func:`aggregate_daily_purchases` purchase within 24 hours after either time."""
    return expr(
        f"(last_that_day > {first_ts_col} OR first_next_day <= {last_ts_col} + INTERVAL 24 HOURS) IS TRUE"
    )


def build_session_baskets(
    views: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> Baskets:
    """Build one basket per browsing session. A session ends after inactivity longer than ``gap``.

    Views are bucketed into time slots of length ``gap``, so a slot never spans two sessions. The
    window then runs over a visitor's slots rather than their views, which bounds its partition
    size by the time range.
    """
    slot = count_full_intervals(timestamp_ntz_literal(_MIN_DATE), col("viewed_at"), gap)
    views = views.dropna(subset=["visitor", "product_id", "viewed_at"]).withColumn(
        "slot", slot
    )
    visitor_window = Window.partitionBy("visitor").orderBy("slot")
    is_new_session = col("first_view") > lag("last_view").over(visitor_window) + lit(
        gap
    )
    sessions = (
        views.groupBy("visitor", "slot")
        .agg(
            F.min("viewed_at").alias("first_view"),
            F.max("viewed_at").alias("last_view"),
        )
        .withColumn("after_pause", is_new_session)
        .select(
            "visitor",
            "slot",
            count_if("after_pause").over(visitor_window).alias("session"),
        )
    )
    session_items = views.join(sessions, ["visitor", "slot"])
    session_items = materialize(
        session_items.selectExpr("visitor", "session", "product_id AS item_id")
    )
    return pack_baskets(session_items, ["visitor", "session"])
