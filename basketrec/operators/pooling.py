"""Sum item vectors over baskets without shuffling a vector for every purchase.

Baskets are hash-partitioned into blocks of bounded size. An item's vector is replicated once to
each block that contains the item, and each block returns one partial sum for it. Split
(multi-chunk) baskets are too large for a block and are aggregated with joins instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, pmod, struct, when, xxhash64

from basketrec.functions.vectors import sum_vectors
from basketrec.operators.baskets import Baskets
from basketrec.operators.groups import skewed_join, estimate_task_count
from basketrec.sources.scratch import materialize

# Number of vector elements roughly equal in size to one narrow row.
_ENTRIES_PER_ROW = 8


class BasketSums:
    """Distributed multiplication by a basket-by-item matrix.

    The methods take ``items`` with ``item_id`` and ``weight`` columns, and a ``vector`` expression
    of ``size`` floats. The expression is evaluated on the item columns inside each block, so a
    vector derived from the id is never shuffled. In :meth:`per_item`, each purchase is weighted by
    ``weight`` times its basket's ``share``, which is a SQL expression.
    """

    def __init__(self, baskets: Baskets, size: int, share: str = "1D") -> None:
        baskets = baskets.stored().with_fact("share", expr(share))
        self._spark = baskets.chunks.sparkSession
        self._key = list(baskets.key)
        self._size = size
        self._n_members = baskets.chunks.agg(F.sum(F.size("items"))).first()[0] or 0
        self._n_blocks = estimate_task_count(self._spark, self._n_members)
        block_id = pmod(xxhash64(*self._key), lit(self._n_blocks)).cast("int")
        self._whole = baskets.whole().with_fact("block", block_id)
        blocks_by_item = self._whole.items("block").distinct().groupBy("item_id")
        self._blocks = materialize(
            blocks_by_item.agg(expr("sort_array(collect_list(block)) AS blocks"))
        )
        self._split = None
        if baskets.is_split:
            split_baskets = baskets.where("n_chunks > 1").with_fact(
                "basket", struct(*self._key)
            )
            self._split = materialize(split_baskets.items("basket", "share"))

    def per_basket(self, items: DataFrame, vector: Column) -> DataFrame:
        """Return each basket's key and weighted item sum as ``vector``, ignoring ``share``."""
        sums = self._in_blocks(
            items.withColumn("own", lit(0.0)), vector, to_items=False
        )
        if self._split is None:
            return sums
        members = skewed_join(self._split, items, ["item_id"])
        return sums.unionByName(
            self._split_sums(members, vector).select("basket.*", "vector")
        )

    def per_item(self, items: DataFrame, vector: Column, own: str = "0D") -> DataFrame:
        """Sum ``vector`` per basket, then per item, adding ``own`` times the item's input vector."""
        items = items.withColumn("own", expr(own))
        terms = self._in_blocks(items, vector, to_items=True).withColumn(
            "weight", lit(1.0)
        )
        if self._split is not None:
            members = self._split_members(items.select("item_id", "weight"))
            basket_sums = self._split_sums(self._split_members(items), vector)
            split_terms = skewed_join(members, basket_sums, ["basket"])
            items_without_block = items.where("own != 0").join(
                self._blocks, "item_id", "left_anti"
            )
            terms = terms.union(split_terms.select(*terms.columns))
            terms = terms.union(items_without_block.select("item_id", vector, "own"))
        n_tasks = estimate_task_count(
            self._spark, self._n_members * self._size // _ENTRIES_PER_ROW
        )
        return sum_vectors(terms.repartition(n_tasks, "item_id"), "item_id", self._size)

    def _split_members(self, items: DataFrame) -> DataFrame:
        members = skewed_join(self._split, items, ["item_id"])
        return members.withColumn("weight", expr("weight * share"))

    def _split_sums(self, members: DataFrame, vector: Column) -> DataFrame:
        return sum_vectors(members.withColumn("vector", vector), "basket", self._size)

    def _in_blocks(self, items: DataFrame, vector: Column, to_items: bool) -> DataFrame:
        """Compute per-block sums. An item's ``own`` term is added only in its first block."""
        size = self._size
        key = ["item_id"] if to_items else self._key

        def multiply_block(table: pa.Table) -> pa.Table:
            basket_rows = table.filter(table["item_id"].is_null())
            item_rows = table.take(
                pc.sort_indices(table["item_id"])[: len(table) - len(basket_rows)]
            )
            basket_items = basket_rows["items"].combine_chunks()
            basket_idx = pc.list_parent_indices(basket_items).to_numpy()
            item_idx = (
                pc.index_in(basket_items.flatten(), item_rows["item_id"])
                .to_numpy()
                .astype(np.intp)
            )
            weight = item_rows["weight"].to_numpy()[item_idx]
            if to_items:
                weight *= basket_rows["share"].to_numpy()[basket_idx]
            vectors = pc.list_flatten(item_rows["vector"]).to_numpy().reshape(-1, size)
            output_keys = (item_rows if to_items else basket_rows).select(key)
            self_weight = item_rows["own"].to_numpy()
            sums = np.empty((len(output_keys), size), np.float32)
            for dim, values in enumerate(map(np.ascontiguousarray, vectors.T)):
                total = np.bincount(basket_idx, weight * values[item_idx]).astype(
                    np.float32
                )
                if to_items:
                    total = (
                        np.bincount(item_idx, weight * total[basket_idx])
                        + self_weight * values
                    )
                sums[:, dim] = total
            offsets = np.arange(0, sums.size + 1, size)
            return output_keys.append_column(
                "vector", pa.ListArray.from_arrays(offsets, sums.ravel())
            )

        replicated_items = (
            items.join(self._blocks, "item_id")
            .selectExpr(*items.columns, "posexplode(blocks) AS (_nth, block)")
            .withColumn("own", expr("IF(_nth = 0, own, 0D)"))
        )
        basket_cols = [*self._key, "block", "items", "share"]
        rows = (
            replicated_items.unionByName(
                self._whole.chunks.select(*basket_cols), allowMissingColumns=True
            )
            .repartitionById(self._n_blocks, "block")
            .withColumn("vector", when(isnotnull("item_id"), vector))
            .select(*basket_cols, "item_id", "weight", "own", "vector")
        )
        key_schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in rows.select(*key).dtypes
        )
        return rows.groupBy("block").applyInArrow(
            multiply_block, f"{key_schema}, vector array<float>"
        )
