"""Components, PageRank, random walks and reachability on co-purchase and recommendation graphs.

Each step is a join and an aggregation over the edge table (for PageRank, a sum over blocks of
baskets), so a high-degree vertex's edges are never collected in one task. State is materialized
between iterations (see :class:`IterationState`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
)

from basketrec.functions.scores import as_column, cosine
from basketrec.operators.baskets import Baskets
from basketrec.operators.circulation import RandomWalkPropagator
from basketrec.operators.counts import PairStats
from basketrec.operators.groups import (
    skewed_join,
    estimate_task_count,
    top_k_per_group,
    with_summary,
)
from basketrec.operators.ranking import LIST_COLUMNS
from basketrec.settings import MIN_SCORE
from basketrec.sources.scratch import IterationState, materialize

# Number of steps run as one job between state checkpoints, reusing one shuffle of the edges.
_PAGERANK_STEPS_PER_ITERATION = 6
_HOPS_PER_ITERATION = 6


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(item_id, root)``, where ``root`` is the smallest id in the item's component.

    ``links`` must satisfy ``item_id < rec_id``. Roots themselves have no row. Each iteration points
    every item to its smallest neighbour's smallest neighbour and rewires the other edges, so long
    paths shrink geometrically and the table never grows. Stops when every component is a star.
    """
    state = IterationState()
    edges = state.advance(
        links.selectExpr("rec_id AS high", "item_id AS low", "true AS moved")
    )
    while not edges.where("moved").isEmpty():
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        with_parent = skewed_join(edges, parents, ["high"])
        relinked = (
            skewed_join(with_parent, parents.toDF("low", "lower"), ["low"], "left")
            .selectExpr(
                "IF(low = parent, high, parent) AS a",
                "coalesce(lower, low) AS b",
                "low != parent OR lower IS NOT NULL AS moved",
            )
            .where("a != b")
        )
        endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
        edges = state.advance(
            relinked.groupBy(*endpoints).agg(bool_or("moved").alias("moved"))
        )
    return edges.selectExpr("high AS item_id", "low AS root")


def label_components(items: DataFrame, links: DataFrame, label_col: str) -> DataFrame:
    """Label each ``item_id`` with the smallest id in its component, or its own id if isolated."""
    joined = items.join(connected_components(links), "item_id", "left")
    return joined.select("item_id", coalesce("root", "item_id").alias(label_col))


def find_product_groups(
    stats: PairStats, min_count: int = 2, min_cosine: float = MIN_SCORE
) -> DataFrame:
    """Assign ``group_id`` and ``group_size`` from components of pairs that pass both thresholds."""
    is_similar = as_column(cosine().ranking.together) > min_cosine
    links = stats.all_partners((col("co_count") >= min_count) & is_similar)
    groups = label_components(stats.items, links.where("item_id < rec_id"), "group_id")
    sizes = groups.groupBy("group_id").agg(count("*").alias("group_size"))
    return skewed_join(groups, sizes, ["group_id"]).select(
        "item_id", "group_id", "group_size"
    )


def pagerank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each item's ``pagerank``, weighted by co-purchases, to a relative ``tolerance``.

    Solves ``x = 1 + damping * W x`` and normalizes the result to sum to 1. Teleportation is
    uniform, so isolated items need no special handling beyond ``x = 1``.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    baskets = baskets.stored()
    walk = RandomWalkPropagator(baskets)
    state = IterationState()
    n_linked, mean = (
        walk.degrees().selectExpr("count(*)", "coalesce(avg(degree), 1D)").first()
    )

    # Initialize from degree, since a random walk's stationary distribution is proportional to it.
    values = walk.start(lambda degree: 1 + degree / mean * (damping / (1 - damping)))
    # The per-step change bounds the error: an absolute change of d implies a relative error of at
    # most d, and a relative change of d implies at most d times the maximum walk length.
    max_walk_length = 2 + math.log((1 + n_linked) / (1 - damping) ** 2) / (1 - damping)
    not_converged = expr("abs(x - before)") > tolerance / 2 * (
        1 + col("x") / max_walk_length
    )
    while True:
        values = state.advance(
            walk.advance(values, _PAGERANK_STEPS_PER_ITERATION, damping)
        )
        if (
            values.selectExpr("inline(arrays_zip(x, before))")
            .where(not_converged)
            .isEmpty()
        ):
            break

    scores = materialize(
        baskets.items().distinct().join(walk.values(values), "item_id", "left")
    )
    scores = scores.selectExpr("item_id", "coalesce(x, 1D) AS x")
    with_total = with_summary(scores, scores.selectExpr("sum(x) AS total"))
    return with_total.selectExpr("item_id", "x / total AS pagerank")


def rank_by_random_walk(
    links: DataFrame, step_weights: Sequence[float] = (1, 0.5, 0.25), k: int = 10
) -> DataFrame:
    """Rank items by the weighted per-step visit probabilities of a random walk from the seed.

    ``links`` are recommendations ``(item_id, rec_id, score)``, with transition probability
    proportional to score. Lists are short, so each seed has few paths regardless of graph size.
    """
    probability = col("score") / F.sum("score").over(Window.partitionBy("item_id"))
    frontier = materialize(
        links.select("item_id", "rec_id", probability.alias("chance"))
    )
    transitions = frontier.toDF("rec_id", "next_id", "p")
    degrees = frontier.groupBy("item_id").agg(count("*").alias("n"))
    n_links, max_degree = degrees.selectExpr(
        "coalesce(sum(n), 0)", "coalesce(max(n), 0)"
    ).first()
    n_paths = n_links * min(max_degree ** (len(step_weights) - 1), n_links)
    n_tasks = estimate_task_count(links.sparkSession, n_paths)
    visits, paths = [], frontier
    for weight in step_weights:
        visits.append(
            paths.select("item_id", "rec_id", (col("chance") * weight).alias("score"))
        )
        paths = frontier.join(transitions, "rec_id")
        paths = paths.selectExpr("item_id", "next_id AS rec_id", "chance * p AS chance")
        frontier = paths.repartition(n_tasks, "item_id").groupBy("item_id", "rec_id")
        frontier = frontier.agg(F.sum("chance").alias("chance"))
    scores = (
        reduce(DataFrame.unionByName, visits)
        .where("item_id != rec_id")
        .repartition(n_tasks, "item_id")
        .groupBy("item_id", "rec_id")
        .agg(F.sum("score").alias("score"))
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    order = [F.round("score", 9).desc(), desc("rec_id")]
    return top_k_per_group(scores, ["item_id"], order, k).select(*LIST_COLUMNS)


def compute_link_depths(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each reachable item's ``depth``, its shortest directed distance from any source."""
    links = materialize(links.select("item_id", "rec_id"))
    state = IterationState()
    visited = state.advance(sources.selectExpr("item_id", "0 AS depth"))
    depth = 0
    while not (frontier := visited.where(col("depth") == depth)).isEmpty():
        discovered = visited
        for depth in range(depth + 1, depth + 1 + _HOPS_PER_ITERATION):
            targets = links.join(frontier, "item_id").selectExpr("rec_id AS item_id")
            frontier = targets.distinct().join(visited, "item_id", "left_anti")
            discovered = discovered.union(frontier.withColumn("depth", lit(depth)))
        visited = state.advance(
            discovered.groupBy("item_id").agg(F.min("depth").alias("depth"))
        )
    return visited
