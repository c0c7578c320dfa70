"""Incremental updates to the co-occurrence serving table from changed pair counts.

Under this model a list depends only on its seed's own pairs, and an item's mass is the sum of its
counts. So only the seeds of changed pairs are re-ranked. Other lists are refreshed only if they
need padding and the padding items have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnull, lit

from basketrec.functions.bloom import bloom_prefilter
from basketrec.operators.groups import (
    order_by_score_desc,
    estimate_task_count,
    top_k_per_group,
)
from basketrec.operators.pairs import symmetrize_pairs
from basketrec.operators.serving import SERVING_COLUMNS, build_serving_rows
from basketrec.plans.publishing import sync
from basketrec.plans.tallies import apply_tally_deltas, read_tally, aggregate_deltas
from basketrec.settings import COLD_START_ID
from basketrec.sources.scratch import materialize
from basketrec.sources.table_store import Transaction

# To limit skew, a seed's pairs get one extra salt bucket per this many baskets containing the seed.
_BASKETS_PER_SALT = 10_000


def apply_pair_changes(txn: Transaction, changed_pairs: DataFrame, k: int) -> DataFrame:
    """Update the serving table after ``changed_pairs`` have been applied to the stored counts.

    Args:
        changed_pairs: Pairs with ``item_id < rec_id``, ``old_count`` and ``new_count``. Contains
            all pairs on the initial load.

    Returns:
        The ``item_id`` of each refreshed list.
    """
    changed_pairs = symmetrize_pairs(changed_pairs)
    seeds = materialize(changed_pairs.select("item_id").distinct())
    txn.upsert(
        "lists", _rank_partners(txn, seeds, k), ["item_id"], deleted=isnull("entries")
    )

    # Mass is the sum of the stored scores, so round the counts to 32-bit floats to match.
    mass_delta = expr(
        "sum(bigint(float(new_count)) - bigint(float(old_count))) AS mass"
    )
    apply_tally_deltas(txn, "masses", changed_pairs.groupBy("rec_id").agg(mass_delta))
    catalog = read_tally(txn, "item_counts").selectExpr(
        "item_id AS rec_id", "'co' AS model"
    )
    catalog = catalog.join(read_tally(txn, "masses"), "rec_id", "left")
    catalog = catalog.withColumn("mass", expr("double(coalesce(mass, 0))"))
    top_by_mass = materialize(
        top_k_per_group(catalog, [], order_by_score_desc("mass"), k + 1).drop("rank")
    )

    padding_items = sorted(map(list, top_by_mass.collect()))
    if txn.notes.get("fills") != padding_items:
        txn.notes["fills"] = padding_items
        short_lists = txn.read("lists").where(col("n_entries") < k)
        seeds = seeds.union(short_lists.select("item_id"))
    cold_start = txn.spark.range(COLD_START_ID, COLD_START_ID + 1, numPartitions=1)
    seeds = materialize(seeds.union(cold_start).distinct())
    lists = txn.read_near("lists", seeds).join(seeds, "item_id", "left_semi")
    serving_rows = build_serving_rows(
        lists.withColumn("model", lit("co")), top_by_mass, k
    )
    sync(txn, serving_rows.select(*SERVING_COLUMNS), seeds=seeds)
    return seeds


def _rank_partners(txn: Transaction, seeds: DataFrame, k: int) -> DataFrame:
    """Return each seed's top ``k`` co-purchased items as ``entries``, or null if none remain."""
    pairs = txn.read("pair_counts")
    candidates = symmetrize_pairs(pairs)
    hot_items = read_tally(txn, "item_counts").where(col("freq") >= _BASKETS_PER_SALT)
    salt = f"pmod(xxhash64(rec_id), coalesce(freq, 0) DIV {_BASKETS_PER_SALT} + 1) AS _salt"
    candidates = (
        candidates.where(bloom_prefilter(candidates, seeds, ["item_id"]))
        .join(broadcast(hot_items), "item_id", "left")
        .selectExpr("item_id", salt, "rec_id", "co_count")
        .repartition(
            estimate_task_count(txn.spark, 2 * pairs.count()), "item_id", "_salt"
        )
    )
    entry = "struct(rank, rec_id, float(co_count) AS stored_score)"
    lists = (
        top_k_per_group(
            aggregate_deltas(candidates),
            ["item_id"],
            order_by_score_desc("co_count"),
            k,
        )
        .groupBy("item_id")
        .agg(
            expr(f"sort_array(collect_list({entry})) entries"),
            expr("count(*) n_entries"),
        )
    )
    return seeds.join(lists, "item_id", "left")
