"""Community detection on the co-purchase graph, using a parallel variant of the Louvain method.

Each node moves to the neighbouring community with the highest modularity gain. The communities are
then contracted into the nodes of a smaller graph, and the process repeats until modularity
converges. Edges are ``(item_id, rec_id, weight)``.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from basketrec.operators.counts import PairStats
from basketrec.operators.graph import label_components
from basketrec.operators.groups import skewed_join
from basketrec.operators.pairs import symmetrize_pairs
from basketrec.sources.scratch import IterationState, materialize

# Moving all nodes at once causes oscillation, so only a fraction may move per sweep. The fraction
# is halved after a sweep that does not improve modularity; a single node's move always improves it.
_MOVE_FRACTION = 0.75


def build_cosine_edges(stats: PairStats, min_count: int = 2) -> DataFrame:
    """Return the pairs co-purchased at least ``min_count`` times, weighted by cosine similarity."""
    frequent_pairs = stats.all_partners(col("co_count") >= min_count).where(
        "item_id < rec_id"
    )
    weight_expr = "co_count / sqrt(seed_freq * rec_freq) AS weight"
    return materialize(frequent_pairs.selectExpr("item_id", "rec_id", weight_expr))


def find_communities(
    items: DataFrame, edges: DataFrame, min_gain: float = 0.005
) -> DataFrame:
    """Label each item with a ``community_id``, the smallest item id in its community.

    Every community is connected. Each level runs sweeps until the total potential modularity gain
    over all nodes is below ``min_gain``. The algorithm stops after the first level that improves
    modularity by less than ``min_gain``.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be positive, got {min_gain!r}")
    graph = symmetrize_pairs(edges)
    membership = items.selectExpr("item_id", "item_id AS community")
    score, total_degree = _modularity_and_total_degree(graph)
    for level in count() if total_degree else ():
        level_membership = _move_nodes(graph, total_degree, min_gain, level)
        graph = materialize(_contract_graph(graph, level_membership))
        joined = membership.join(
            level_membership.toDF("community", "merged"), "community", "left"
        )
        membership = joined.selectExpr(
            "item_id", "coalesce(merged, community) AS community"
        )
        score, prev_score = _modularity_and_total_degree(graph)[0], score
        if score - prev_score < min_gain:
            break

    # Moving bridge nodes can disconnect a community. Splitting it never lowers modularity.
    intra_edges = _with_communities(edges, materialize(membership)).where(
        "community = rec_community"
    )
    return label_components(items, intra_edges, "community_id")


def modularity(edges: DataFrame, membership: DataFrame) -> float | None:
    """Return the modularity of an ``(item_id, community)`` assignment, or None without edges.

    Items with a null ``community`` are treated as one community.
    """
    return _modularity_and_total_degree(
        _contract_graph(symmetrize_pairs(edges), membership)
    )[0]


def _modularity_and_total_degree(graph: DataFrame) -> tuple[float | None, float | None]:
    """Return the modularity with every node in its own community, and the total degree."""
    nodes = graph.groupBy("item_id").agg(
        expr("sum(weight) AS degree"),
        expr("sum(IF(item_id <=> rec_id, weight, 0)) AS inside"),
    )
    modularity_expr = (
        "sum(inside) / sum(degree) - sum(degree * degree) / pow(sum(degree), 2)"
    )
    return tuple(nodes.selectExpr(modularity_expr, "sum(degree)").first())


def _with_communities(edges: DataFrame, membership: DataFrame) -> DataFrame:
    membership = membership.select("item_id", "community")
    with_src_community = skewed_join(edges, membership, ["item_id"])
    return skewed_join(
        with_src_community, membership.toDF("rec_id", "rec_community"), ["rec_id"]
    )


def _contract_graph(graph: DataFrame, membership: DataFrame) -> DataFrame:
    """Contract each community into one node. Intra-community edges become a self-loop."""
    grouped_edges = _with_communities(graph, membership).groupBy(
        "community", "rec_community"
    )
    return grouped_edges.agg(F.sum("weight")).toDF("item_id", "rec_id", "weight")


def _move_nodes(
    graph: DataFrame, total_degree: float, min_gain: float, level: int
) -> DataFrame:
    """Run local moving from singletons until convergence and return ``(item_id, community)``."""

    def evaluate(
        nodes: DataFrame, state: IterationState
    ) -> tuple[DataFrame, float, float]:
        moves = state.advance(_find_best_moves(graph, nodes, total_degree))
        score_sum, gain_sum = moves.selectExpr(
            "sum(standing)", "sum(best - standing)"
        ).first()
        return moves, score_sum / total_degree, 2 * gain_sum / total_degree

    degrees = graph.groupBy("item_id").agg(F.sum("weight").alias("degree"))
    accepted = IterationState()
    proposed = IterationState()
    move_fraction = _MOVE_FRACTION
    nodes, score, potential_gain = evaluate(
        degrees.withColumn("community", col("item_id")), accepted
    )
    for sweep in count():
        if potential_gain < min_gain:
            return nodes.select("item_id", "community")
        may_move = f"xxhash64(item_id, {level}, {sweep}) / {2.0**64!r}D + 0.5 < {move_fraction!r}D"
        community_expr = f"IF({may_move}, target, community) AS community"
        result = evaluate(
            nodes.selectExpr("item_id", "degree", community_expr), proposed
        )
        if result[1] > score + 1e-12:
            (nodes, score, potential_gain), accepted, proposed = (
                result,
                proposed,
                accepted,
            )
        elif not nodes.where(f"{may_move} AND target != community").isEmpty():
            move_fraction /= 2


def _find_best_moves(
    graph: DataFrame, nodes: DataFrame, total_degree: float
) -> DataFrame:
    """Return each node's best ``target`` and its modularity gain in that and its own community."""
    communities = nodes.groupBy("community").agg(
        F.sum("degree").alias("volume"), expr("count(*) = 1 AS is_alone")
    )
    nodes = skewed_join(nodes, communities, ["community"])
    targets = nodes.selectExpr(
        "item_id AS rec_id", "community AS target", "volume", "is_alone"
    )
    # Add a zero-weight self-loop so that a node's current community is always a candidate.
    neighbours = graph.where("item_id != rec_id").unionByName(
        nodes.selectExpr("item_id", "item_id AS rec_id", "0D AS weight")
    )
    candidate_moves = (
        neighbours.join(targets, "rec_id")
        .groupBy("item_id", "target")
        .agg(
            F.sum("weight").alias("pull"),
            F.max("volume").alias("target_volume"),
            F.max("is_alone").alias("target_is_alone"),
        )
        .join(nodes, "item_id")
        .withColumn("stays", expr("target = community"))
    )
    # Between two singletons, only the lower-volume one may move, or they would swap communities.
    is_swap = (
        "is_alone AND target_is_alone AND (target_volume, target) < (volume, community)"
    )
    gain_expr = (
        f"pull - degree * (target_volume - IF(stays, degree, 0)) / {total_degree!r}D"
    )
    return (
        candidate_moves.where(f"stays OR NOT ({is_swap})")
        .withColumn("gain", expr(gain_expr))
        .groupBy("item_id", "degree", "community")
        .agg(
            expr("max_by(target, struct(gain, stays, target)) AS target"),
            expr("max(gain) AS best"),
            expr("max(gain) FILTER (WHERE stays) AS standing"),
        )
    )
