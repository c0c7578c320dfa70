"""Generate item pairs within a basket or across two related baskets.

The unit of work is a tile: the cross product of two chunks. Tile size is bounded, and the tiles of
a large basket are distributed across the cluster. Callers aggregate the result immediately, so
individual pairs are combined map-side and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from basketrec.operators.baskets import Baskets, chunk_size

_PAIRS_PER_TASK = 20_000_000
_MAX_TASKS = 100_000


def generate_basket_pairs(baskets: Baskets, *columns: str) -> DataFrame:
    """Return one row per basket and pair ``item_id < rec_id``, with the given basket columns."""
    if baskets.is_split:
        baskets = baskets.stored()
    local_pairs = baskets.chunks.selectExpr(
        *columns, "items", "posexplode(items) AS (_at, item_id)"
    ).selectExpr(
        *columns, "item_id", "explode(slice(items, _at + 2, size(items))) AS rec_id"
    )
    if not baskets.is_split:
        return local_pairs

    split = baskets.chunks.where("n_chunks > 1")
    left_chunks = split.where("chunk < n_chunks - 1").withColumn(
        "_facing", expr("sequence(chunk + 1, n_chunks - 1)")
    )
    return local_pairs.unionByName(
        _join_chunk_pairs(left_chunks, split, baskets.key, columns)
    )


def generate_cross_basket_pairs(
    left: Baskets, right: Baskets, on: Sequence[str], *columns: str
) -> DataFrame:
    """Pair each ``item_id`` in a left basket with each ``rec_id`` in the matching right basket.

    The join key ``on`` must uniquely identify a right basket. ``columns`` come from the left one.
    """
    if not (left.is_split or right.is_split):
        right_chunks = right.chunks.select(*on, col("items").alias("_others"))
        return _explode_tiles(left.chunks.join(right_chunks, list(on)), columns)

    left, right = left.stored(), right.stored()
    right_chunk_ids = right.heads().select(
        *on, expr("sequence(0, n_chunks - 1) AS _facing")
    )
    return _join_chunk_pairs(
        left.chunks.join(right_chunk_ids, list(on)), right.chunks, on, columns
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row twice, the second time with ``item_id`` and ``rec_id`` swapped."""
    return pairs.selectExpr(
        "inline(array(struct(item_id, rec_id), struct(rec_id AS item_id, item_id AS rec_id)))",
        *(name for name in pairs.columns if name not in ("item_id", "rec_id")),
    )


def _join_chunk_pairs(
    left: DataFrame, right: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Generate item pairs between each left chunk and the right chunks listed in ``_facing``."""
    right_chunks = right.selectExpr(*on, "chunk AS _other", "items AS _others")
    tiles = (
        left.withColumn("_other", explode("_facing"))
        .drop("_facing")
        .join(right_chunks, [*on, "_other"])
    )
    # Tiles are small in bytes but expensive to expand, which adaptive partition sizing ignores.
    spark = left.sparkSession
    n_left_items = (
        left.agg(expr("sum(bigint(size(items)) * size(_facing))")).first()[0] or 0
    )
    estimated_tasks = min(
        n_left_items * chunk_size(spark) // _PAIRS_PER_TASK, _MAX_TASKS
    )
    n_tasks = max(estimated_tasks, spark.sparkContext.defaultParallelism)
    return _explode_tiles(tiles.repartition(n_tasks, *on, "chunk", "_other"), columns)


def _explode_tiles(tiles: DataFrame, columns: Sequence[str]) -> DataFrame:
    rows = tiles.selectExpr(*columns, "_others", "explode(items) AS item_id")
    return rows.selectExpr(*columns, "item_id", "explode(_others) AS rec_id")
