"""Short vectors for items, learned from the co-purchase graph, and their nearest neighbours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    least,
    posexplode,
    sqrt,
)

from basketrec.functions.vectors import dot, random_vector, sign_hash
from basketrec.operators.baskets import Baskets
from basketrec.operators.groups import (
    order_by_score_desc,
    with_row_number,
    skewed_join,
    top_k_per_group,
)
from basketrec.operators.pooling import BasketSums
from basketrec.operators.ranking import LIST_COLUMNS
from basketrec.sources.scratch import IterationState, materialize

_N_ORDERINGS = 4
_BLOCK_SIZE = 512


def item_vectors(baskets: Baskets, size: int = 64, n_steps: int = 2) -> DataFrame:
    """A unit ``vector`` for each ``item_id`` that shares a basket.

    Every item starts from a random vector and repeatedly adds its partners' vectors, weighted by
    their cosine, to its own. The result is a random projection of its ``n_steps`` neighbourhood
    (Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection", 2019).

    The cosine is a sum over baskets, so each member takes its basket's sum less its own term. No
    pair is formed, and a basket of any size counts in full.
    """
    baskets = baskets.stored()
    state = IterationState()
    weights = materialize(
        baskets.items("basket_size")
        .groupBy("item_id")
        .agg(
            expr("1 / sqrt(count(*)) AS weight"),
            expr("count_if(basket_size > 1) n_shared"),
        )
        .where("n_shared > 0")
        .selectExpr("item_id", "weight", "1 - n_shared * (weight * weight) AS own")
    )
    pooling = BasketSums(baskets.where("basket_size > 1"), size)
    items = weights
    vector = random_vector("item_id", size)
    for _ in range(n_steps):
        sums = pooling.per_item(items, vector, "own")
        # A generator has the length computed once per row, not once per entry.
        sums = sums.withColumn("length", explode(array(sqrt(dot("vector", "vector")))))
        unit = "transform(vector, x -> float(x / length)) AS vector"
        items = state.advance(sums.selectExpr("item_id", unit).join(weights, "item_id"))
        vector = col("vector")
    return items.select("item_id", vector.alias("vector"))


def find_nearest_items(
    vectors: DataFrame, size: int, hints: DataFrame, k: int
) -> DataFrame:
    """Each item's ``k`` nearest others by the cosine of their unit vectors, searched approximately.

    Candidates are the ``(item_id, rec_id)`` of ``hints`` and those found by :func:`_near_by_sign`.
    Their ``score`` is exact.
    """
    scored = (
        _find_neighbours_by_sign(vectors, size, k)
        .unionByName(_with_scores(hints, vectors))
        .groupBy("item_id", "rec_id")
        .agg(expr("least(greatest(max(score), -1D), 1D) AS score"))
    )
    return top_k_per_group(scored, ["item_id"], order_by_score_desc(), k).select(
        *LIST_COLUMNS
    )


def _with_scores(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """The pairs with their inner product. Two items that name each other meet only once."""
    low = least("item_id", "rec_id")
    high = greatest("item_id", "rec_id")
    links = pairs.groupBy(low.alias("low"), high.alias("high")).agg(
        expr("any(item_id <= rec_id) AS up"), expr("any(item_id > rec_id) AS down")
    )
    links = skewed_join(links, vectors.toDF("low", "a"), ["low"])
    return (
        skewed_join(links, vectors.toDF("high", "b"), ["high"])
        .withColumn("score", dot("a", "b"))
        .selectExpr(
            "stack(2, up, low, high, down, high, low) (asked, item_id, rec_id)", "score"
        )
        .where("asked")
        .drop("asked")
    )


def _find_neighbours_by_sign(vectors: DataFrame, size: int, k: int) -> DataFrame:
    """Sort the vectors by their signs in a few ways, and search blocks of neighbouring rows.

    Near vectors tend to agree in sign. Unlike hash buckets, the blocks have a fixed size however
    many vectors are alike, and each is large enough to give every item ``k`` candidates.
    """
    block_size = max(_BLOCK_SIZE, k + 1)
    last_block = max(vectors.count() // block_size - 1, 0)
    patterns = [
        sign_hash("vector", i * size // _N_ORDERINGS) for i in range(_N_ORDERINGS)
    ]
    rows = vectors.select(
        "item_id", posexplode(array(*patterns)).alias("ordering", "signs")
    )
    block = expr(f"least((position - 1) div {block_size}, {last_block})")

    def search(members: pd.DataFrame) -> pd.DataFrame:
        ids = members["item_id"].to_numpy()
        matrix = np.stack(members["vector"])
        distance = -(matrix @ matrix.T)
        np.fill_diagonal(distance, np.inf)
        n = min(k, len(ids) - 1)
        nearest = np.argpartition(distance, n, axis=1)[:, :n]
        # Added up in the order in which ``dot`` does it, so that equal vectors tie exactly.
        score = sum(
            entries[:, None] * entries[nearest] for entries in matrix.T.astype(float)
        )
        found = {
            "item_id": ids.repeat(n),
            "rec_id": ids[nearest].ravel(),
            "score": score.ravel(),
        }
        return pd.DataFrame(found)

    return (
        with_row_number(
            materialize(rows), ["ordering"], ["signs", "item_id"], "position"
        )
        .select("ordering", block.alias("block"), "item_id")
        .join(vectors, "item_id")
        .groupBy("ordering", "block")
        .applyInPandas(search, "item_id long, rec_id long, score double")
    )
