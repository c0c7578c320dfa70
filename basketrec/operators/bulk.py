"""Exact pair counts for the few largest ("bulk") baskets, without enumerating their pairs.

One order with a million products has half a trillion pairs, nearly all with identical counts.
Instead, each bulk basket is assigned a bit, and each item gets a ``bulk_mask`` of the bulk baskets
that contain it. The co-occurrence count of two items is then

    (count from the remaining baskets) + bit_count(mask_a & mask_b)

Items with the same mask and frequency form an equivalence class, their ``kind``. A pair that occurs
only in bulk baskets is *implied*: its two kinds determine all its counts, so one row per pair of
kinds represents all such pairs. There are few kinds, because n order lines allow only about
sqrt(2n) distinct frequencies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    getbit,
    lit,
    struct,
    when,
)

from basketrec.operators.baskets import Baskets, pack_baskets
from basketrec.operators.pairs import (
    symmetrize_pairs,
    generate_cross_basket_pairs,
    generate_basket_pairs,
)
from basketrec.sources.scratch import materialize

# Covers every basket with at least a quarter of all order lines. Smaller ones are paired in tiles.
MAX_BULK_BASKETS = 4

KIND_EXPR = f"shiftleft(freq, {MAX_BULK_BASKETS}) + bulk_mask"


@dataclass(frozen=True)
class BulkBaskets:
    """The baskets excluded from pair enumeration.

    Attributes:
        heads: The key and facts of each basket. The first row maps to the least significant bit.
        masks: The scope columns, ``item_id`` and ``bulk_mask`` of the items in these baskets.
    """

    heads: list[Row]
    masks: DataFrame

    def with_shared_mask(self, pairs: DataFrame) -> DataFrame:
        """Add ``shared_mask``, the bulk baskets containing both ``item_id`` and ``rec_id``."""
        scope = self.masks.drop("item_id", "bulk_mask").columns
        return (
            pairs.join(
                self.masks.toDF(*scope, "item_id", "_a"), [*scope, "item_id"], "left"
            )
            .join(self.masks.toDF(*scope, "rec_id", "_b"), [*scope, "rec_id"], "left")
            .selectExpr(*pairs.columns, "coalesce(_a & _b, 0) AS shared_mask")
        )

    def with_set_mask(self, itemsets: DataFrame, items_col: Column) -> DataFrame:
        """Add ``shared_mask`` to distinct itemsets: the bulk baskets containing all their items."""
        members = itemsets.withColumn("_member", explode(items_col))
        joined = members.join(
            self.masks.withColumnRenamed("item_id", "_member"), "_member", "left"
        )
        shared_mask = expr("bit_and(coalesce(bulk_mask, 0)) AS shared_mask")
        return joined.groupBy(*itemsets.columns).agg(shared_mask)

    def shared_total(self, fact: str) -> Column:
        """Sum a numeric fact over the baskets in ``shared_mask``."""
        bits = (getbit("shared_mask", lit(bit)) for bit in range(len(self.heads)))
        return sum(
            is_shared * lit(header[fact]) for is_shared, header in zip(bits, self.heads)
        )


def separate_bulk_baskets(
    baskets: Baskets, scope: Sequence[str] = (), at_most: int = MAX_BULK_BASKETS
) -> tuple[Baskets, BulkBaskets | None]:
    """Split baskets into those to enumerate pairs for and the largest multi-chunk ones, if any."""
    if not baskets.is_split:
        return baskets, None
    baskets = baskets.stored()
    multi_chunk = baskets.heads().where("n_chunks > 1")
    largest = multi_chunk.orderBy(desc("basket_size"), *baskets.key).take(
        MAX_BULK_BASKETS + 1
    )
    headers = largest[: min(at_most, MAX_BULK_BASKETS)]
    baskets = replace(baskets, is_split=len(largest) > len(headers))
    if not headers:
        return baskets, None

    bit = lit(0)
    for index, header in enumerate(headers):
        key_values = [lit(header[name]).alias(name) for name in baskets.key]
        bit = when(struct(*baskets.key) == struct(*key_values), 1 << index).otherwise(
            bit
        )
    bulk_items = baskets.with_fact("_bit", bit).where("_bit != 0").items(*scope, "_bit")
    masks = bulk_items.groupBy(*scope, "item_id").agg(F.sum("_bit").alias("bulk_mask"))
    return baskets.where(bit == 0), BulkBaskets(headers, materialize(masks))


def shared_bulk_count() -> Column:
    """Return the number of bulk baskets shared by items of ``seed_kind`` and ``rec_kind``."""
    return expr(f"bit_count(seed_kind & rec_kind & {2**MAX_BULK_BASKETS - 1})")


def count_kind_pairs(items: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Compute the counts needed to score implied pairs, per ``seed_kind`` and ``rec_kind``.

    ``n_seeds`` is the number of seeds of that kind per candidate, excluding the candidate itself.
    """
    kinds = materialize(
        items.where("bulk_mask != 0")
        .groupBy(*scope, col("kind").alias("item_id"), "n_baskets", "max_freq")
        .agg(count("*").alias("n_alike"), lit(0).alias("basket"))
    )
    # Treat each scope's kinds as one basket, so pair generation is tiled if there are many.
    kind_baskets = pack_baskets(kinds, [*scope, "basket"])
    return (
        symmetrize_pairs(generate_basket_pairs(kind_baskets, *scope))
        .unionByName(kinds.selectExpr(*scope, "item_id", "item_id AS rec_id"))
        .join(kinds, [*scope, "item_id"])
        .selectExpr(
            *scope,
            "item_id AS seed_kind",
            "rec_id AS rec_kind",
            "n_alike - int(item_id = rec_id) AS n_seeds",
            f"double(shiftright(item_id, {MAX_BULK_BASKETS})) AS seed_freq",
            f"double(shiftright(rec_id, {MAX_BULK_BASKETS})) AS rec_freq",
            "double(n_baskets) AS n_baskets",
            "double(max_freq) AS max_freq",
        )
        .withColumn("co_count", shared_bulk_count().cast("double"))
        .where("co_count > 0 AND n_seeds > 0")
    )


def expand_implied_pairs(
    implied: DataFrame, items: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Expand the kind pairs in ``implied`` to ``(item_id, rec_id)`` rows, excluding self-pairs.

    The cost is quadratic even with tiling, so use this only when the output needs these pairs.
    """
    passthrough_cols = implied.drop("seed_kind", "rec_kind", "n_seeds").columns
    item_kinds = items.selectExpr(*scope, "kind AS rec_kind", "item_id")
    recs = pack_baskets(item_kinds, [*scope, "rec_kind"]).stored()
    seeds = recs.transform(
        lambda df: df.withColumnRenamed("rec_kind", "seed_kind").join(
            implied, [*scope, "seed_kind"]
        )
    )
    return generate_cross_basket_pairs(seeds, recs, recs.key, *passthrough_cols).where(
        "item_id != rec_id"
    )
