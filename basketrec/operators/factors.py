"""Customer and item factors whose inner product predicts a purchase."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    expr,
    isnull,
    pandas_udf,
    sqrt,
    transform,
)

from basketrec.functions.vectors import dot, random_vector, sum_vectors
from basketrec.operators.baskets import pack_baskets
from basketrec.operators.groups import (
    order_by_score_desc,
    with_row_number,
    skewed_join,
    top_k_per_group,
)
from basketrec.operators.pooling import BasketSums
from basketrec.sources.scratch import IterationState, materialize

_BLOCK_SIZE = 1024
_CUSTOMERS_PER_TILE = 4096
_WAVE_GROWTH = 8


@dataclass(frozen=True)
class Factors:
    """Latent factors, stored as ``(customer_id, vector)`` and ``(item_id, vector)``."""

    customers: DataFrame
    items: DataFrame


def factorize(histories: DataFrame, size: int = 32, n_iterations: int = 2) -> Factors:
    """Compute a truncated SVD of the binary purchase matrix by randomized subspace iteration.

    Rows and columns are first divided by the square roots of their sums, so one factor captures
    popularity and the rest capture preferences. Matrix products are computed in blocks of
    customers, which avoids collecting all buyers of a popular item in one task, as ALS would.
    """
    n_buyers = materialize(
        histories.groupBy("item_id").agg(count("*").alias("n_buyers"))
    )
    weights = n_buyers.withColumn("weight", expr("1 / sqrt(n_buyers)"))
    customer_baskets = pack_baskets(histories, ["customer_id"]).stored()
    matrix = BasketSums(customer_baskets, size, share="1 / sqrt(basket_size)")

    # The leading singular vector is known in advance: the square root of item popularity.
    vector = concat(
        expr("array(float(sqrt(n_buyers)))"), random_vector("item_id", size - 1)
    )
    basis = weights
    for _ in range(n_iterations):
        basis = _orthonormalize(
            matrix.per_item(basis, vector).join(weights, "item_id"), size
        )
        vector = col("vector")

    unscaled = transform(vector, lambda x: (x * sqrt("n_buyers")).cast("float"))
    items = basis.select("item_id", unscaled.alias("vector"))
    return Factors(matrix.per_basket(basis, vector), items)


def recommend_new_items(
    factors: Factors, histories: DataFrame, k: int, block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Return each customer's top ``k`` items by ``score``, excluding previous purchases.

    The whole catalog is searched in descending norm order, in increasingly large batches of blocks.
    A score is bounded by the product of the two norms, so a customer's search stops early once no
    remaining item can beat their ``k``-th best score.
    """
    norm = sqrt(dot("vector", "vector"))
    by_norm = order_by_score_desc("norm", "item_id")
    items = with_row_number(
        factors.items.withColumn("norm", norm), [], by_norm, "place"
    )
    items = materialize(
        items.withColumn("block", expr(f"(place - 1) DIV {block_size}"))
    )
    n_blocks = math.ceil(items.count() / block_size)

    pending, top_k, start = factors.customers, None, 0
    top_k_state = IterationState()
    pending_state = IterationState()
    while True:
        end = max(min(_WAVE_GROWTH * start, n_blocks), 1)
        recs = _top_k_per_block(pending, items, histories, range(start, end), k)
        recs = recs if top_k is None else recs.unionByName(top_k.drop("rank"))
        top_k = top_k_state.advance(
            top_k_per_group(recs, ["customer_id"], order_by_score_desc(), k)
        )
        start = end
        if start >= n_blocks:
            break
        max_norm = items.where(col("block") == start).agg(F.max("norm")).first()[0] * (
            1 + 1e-9
        )
        kth_scores = top_k.where(col("rank") == k).select("customer_id", "score")
        may_improve = isnull("score") | (col("score") <= norm * max_norm)
        pending = (
            pending.join(kth_scores, "customer_id", "left")
            .where(may_improve)
            .drop("score")
        )
        if (pending := pending_state.advance(pending)).isEmpty():
            break
    return top_k.select("customer_id", "rank", "rec_id", "score")


def _orthonormalize(vectors: DataFrame, size: int) -> DataFrame:
    """Make the columns orthonormal, using only their ``size`` by ``size`` Gram matrix."""
    vectors = materialize(vectors)
    rows = vectors.selectExpr("vector", "posexplode(vector) AS (d, weight)")
    gram = np.zeros((size, size))
    for d, row in sum_vectors(rows, "d", size, "double").collect():
        gram[d] = row
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    # If the matrix is rank-deficient, the extra directions are numerical noise and are zeroed out.
    is_significant = eigenvalues > 1e-9 * eigenvalues.max()
    whitening = (
        eigenvectors
        * is_significant
        / np.sqrt(np.where(is_significant, eigenvalues, 1))
    )

    @pandas_udf("array<float>")
    def whiten(batch: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(batch) @ whitening).astype(np.float32)))

    return materialize(vectors.withColumn("vector", whiten("vector")))


def _top_k_per_block(
    customers: DataFrame, items: DataFrame, histories: DataFrame, blocks: range, k: int
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased items per block, scoring customers in tiles."""

    def score_tile(tile_pdf: pd.DataFrame, block_pdf: pd.DataFrame) -> pd.DataFrame:
        if tile_pdf.empty or block_pdf.empty:
            return pd.DataFrame()
        block_pdf = block_pdf.sort_values("item_id", ascending=False)
        ids = block_pdf["item_id"].to_numpy()
        row_idx = np.arange(len(tile_pdf))
        scores = (
            np.stack(tile_pdf["vector"], dtype=float) @ np.stack(block_pdf["vector"]).T
        )
        owners = row_idx.repeat(tile_pdf["owned"].map(len))
        scores[
            owners, np.searchsorted(-ids, -np.concatenate(tile_pdf["owned"].tolist()))
        ] = -np.inf
        results = []
        for _ in range(k):
            best_idx = scores.argmax(axis=1)
            recs = {"rec_id": ids[best_idx], "score": scores[row_idx, best_idx]}
            results.append(
                tile_pdf[["customer_id"]].assign(**recs)[np.isfinite(recs["score"])]
            )
            scores[row_idx, best_idx] = -np.inf
        return pd.concat(results)

    n_tiles = customers.count() // _CUSTOMERS_PER_TILE + 1
    items = items.where(col("block").between(blocks[0], blocks[-1]))
    purchased = (
        skewed_join(histories, items.select("item_id", "block"), ["item_id"])
        .groupBy("customer_id", "block")
        .agg(collect_list("item_id").alias("owned"))
    )
    customer_tiles = (
        customers.selectExpr(
            "*", f"explode(sequence({blocks[0]}L, {blocks[-1]}L)) AS block"
        )
        .join(purchased, ["customer_id", "block"], "left")
        .withColumn("owned", expr("coalesce(owned, array())"))
        .withColumn("tile", expr(f"pmod(xxhash64(customer_id), {n_tiles})"))
    )
    item_blocks = items.selectExpr(
        "*", f"explode(sequence(0L, {n_tiles - 1}L)) AS tile"
    )
    tiles = customer_tiles.groupBy("block", "tile").cogroup(
        item_blocks.groupBy("block", "tile")
    )
    return tiles.applyInPandas(
        score_tile, "customer_id long, rec_id long, score double"
    )
