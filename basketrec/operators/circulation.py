"""Iteratively propagate a value per item to the other items in its baskets.

Items are hash-partitioned into shards and baskets into blocks, both of bounded size. The messages
between a shard and a block have the same layout in every iteration, so it is indexed once, as
*slots*: one per shared item or, for a split basket, one for all its items in the shard. Each
iteration then shuffles plain numeric arrays, without generating pairs or joining or sorting the
purchases again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    transform,
    xxhash64,
)

from basketrec.operators.baskets import Baskets
from basketrec.operators.groups import skewed_join, estimate_task_count
from basketrec.session import run_concurrently
from basketrec.sources.scratch import materialize

# ``part`` is a message's destination and ``peer`` its source. A shard carries its own state forward
# by sending it to partition ``-1 - shard``, which has no baskets and echoes it back.
_MESSAGE_SCHEMA = "part int, peer int, x array<double>"


class RandomWalkPropagator:
    """Iteratively distributes each item's ``x`` to its neighbours, weighted by shared baskets.

    The state has one row per shard. Items without neighbours are excluded.
    """

    def __init__(self, baskets: Baskets) -> None:
        baskets, key_cols = baskets.stored().where("basket_size > 1"), list(baskets.key)
        spark = baskets.chunks.sparkSession
        n_partitions = estimate_task_count(
            spark, baskets.chunks.agg(F.sum(size("items"))).first()[0] or 0
        )
        block_id = pmod(xxhash64(*key_cols), lit(n_partitions)).cast("int")
        basket_id = monotonically_increasing_id()
        chunks = baskets.whole().chunks.withColumns(
            {"block": block_id, "basket": basket_id}
        )
        if baskets.is_split:
            split = baskets.where("n_chunks > 1")
            headers = (
                split.heads()
                .select(*key_cols)
                .withColumn("block", block_id + n_partitions)
            )
            headers = materialize(headers.withColumn("basket", basket_id))
            chunks = chunks.unionByName(skewed_join(split.chunks, headers, key_cols))
        members = chunks.selectExpr("*", "explode(items) AS item_id").selectExpr(
            "*",
            f"int(pmod(xxhash64(item_id), {n_partitions})) AS shard",
            "IF(n_chunks = 1, item_id, basket) AS slot",
        )
        shard_entries = members.groupBy("shard", "block", "slot", "item_id").agg(
            expr("count(*) AS freq"), expr("sum(basket_size - 1) AS degree")
        )
        block_entries = members.where("n_chunks = 1").select(
            "block", "shard", "slot", "basket"
        )
        if baskets.is_split:
            split_entries = members.where("n_chunks > 1").select(*block_entries.columns)
            block_entries = block_entries.union(split_entries.distinct())
        self._shards, self._blocks = run_concurrently(
            spark,
            lambda: materialize(_build_partition_index(shard_entries, n_partitions)),
            lambda: materialize(
                _build_partition_index(block_entries, n_partitions).drop("nodes")
            ),
        )

    def degrees(self) -> DataFrame:
        """Return each item's weighted ``degree``, counting a neighbour once per shared basket."""
        return self._shards.selectExpr("explode(degree) AS degree")

    def start(self, init_fn: Callable[[Column], Column]) -> DataFrame:
        """Return the initial state, with ``x = init_fn(degree)`` for each item."""
        x = transform("degree", init_fn).alias("x")
        return self._shards.select("part", expr("-1 - part AS peer"), x)

    def advance(self, state: DataFrame, n_steps: int, damping: float) -> DataFrame:
        """Return the state after ``n_steps`` iterations of ``x = 1 + damping * sum(incoming)``."""

        def update_shard(messages: pa.Table, shard: pa.Table) -> pa.Table:
            slots, node_idx = (
                np.frombuffer(shard[c][0].as_buffer(), "<i4") for c in ("slots", "at")
            )
            peers, offsets, freq, degree = (
                shard[c][0].values.to_numpy()
                for c in ("peers", "starts", "freq", "degree")
            )
            received = pc.list_flatten(messages.sort_by("peer")["x"]).to_numpy()
            x, incoming = np.split(received, [len(freq)])
            prev_x, shard_id = x, shard["part"][0].as_py()
            if len(incoming):
                # Each item receives the sums of its baskets, minus its own contribution.
                x = 1 + damping * (
                    np.bincount(node_idx, incoming[slots]) - freq * x / degree
                )
            outgoing = np.r_[np.bincount(slots, (x / degree)[node_idx]), x]
            return pa.table(
                {
                    "part": np.r_[peers, -1 - shard_id].astype(np.int32),
                    "peer": np.full(len(offsets), shard_id, np.int32),
                    "x": pa.ListArray.from_arrays(
                        np.r_[offsets, len(outgoing)], outgoing
                    ),
                    "before": pa.ListArray.from_arrays(
                        np.r_[0 * offsets, len(x)], prev_x
                    ),
                }
            )

        def sum_block(messages: pa.Table, block: pa.Table) -> pa.Table:
            messages = messages.sort_by("peer")
            x = messages["x"].combine_chunks()
            if len(block):
                slots, node_idx = (
                    np.frombuffer(block[c][0].as_buffer(), "<i4")
                    for c in ("slots", "at")
                )
                basket_sums = np.bincount(node_idx, x.flatten().to_numpy()[slots])
                x = pa.ListArray.from_arrays(
                    x.offsets, np.bincount(slots, basket_sums[node_idx])
                )
            return pa.table(
                {"part": messages["peer"], "peer": messages["part"], "x": x}
            )

        def route(
            df: DataFrame, index_df: DataFrame, handler: Callable, schema: str
        ) -> DataFrame:
            df = df.selectExpr("part AS receiver", "part", "peer", "x").groupBy(
                "receiver"
            )
            return df.cogroup(index_df.groupBy("part")).applyInArrow(handler, schema)

        shards = self._shards.drop("nodes")
        output_schema = f"{_MESSAGE_SCHEMA}, before array<double>"
        messages = route(state, shards, update_shard, output_schema)
        for _ in range(n_steps):
            messages = route(
                route(messages, self._blocks, sum_block, _MESSAGE_SCHEMA),
                shards,
                update_shard,
                output_schema,
            )
        return messages.where("part < 0").selectExpr(
            "peer AS part", "part AS peer", "x", "before"
        )

    def values(self, state: DataFrame) -> DataFrame:
        """Explode the state to one row per ``item_id``, with its ``x``."""
        item_ids = self._shards.selectExpr("part", "nodes AS item_id")
        return state.join(item_ids, "part").selectExpr("inline(arrays_zip(item_id, x))")


def _build_partition_index(entries: DataFrame, n_tasks: int) -> DataFrame:
    """Pack distinct ``(part, peer, slot, node, *counts)`` rows into one index row per partition.

    Each row has the ``peers``, their slot offsets in ``starts``, and the ``nodes`` with their
    summed counts. ``slots`` and ``at`` store each entry's slot and node index as 32-bit integers.
    """
    count_cols = entries.columns[4:]

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("peer", "ascending"), ("slot", "ascending")])
        peer = table["peer"].to_numpy()
        slot = table["slot"].to_numpy()
        is_new_slot = np.r_[True, (peer[1:] != peer[:-1]) | (slot[1:] != slot[:-1])]
        peers, offsets = np.unique(peer[is_new_slot], return_index=True)
        nodes, node_idx = np.unique(table["node"].to_numpy(), return_inverse=True)
        packed = {
            "part": table["part"][0],
            "slots": (is_new_slot.cumsum() - 1).astype("<i4").tobytes(),
            "at": node_idx.astype("<i4").tobytes(),
            "peers": peers,
            "starts": np.r_[offsets, is_new_slot.sum()],
            "nodes": nodes,
        } | {name: np.bincount(node_idx, table[name].to_numpy()) for name in count_cols}
        return pa.table({name: [value] for name, value in packed.items()})

    schema = "part int, slots binary, at binary, peers array<int>, starts array<long>"
    schema = ", ".join(
        [schema, "nodes array<long>", *(f"{c} array<double>" for c in count_cols)]
    )
    entries = entries.toDF("part", "peer", "slot", "node", *count_cols)
    return (
        entries.repartitionById(n_tasks, "part")
        .groupBy("part")
        .applyInArrow(pack_partition, schema)
    )
