"""Size-bounded Bloom filters that prune non-matching rows before a join's shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, get, lit

_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 21
# Below this threshold the join broadcasts the keys, so no prefilter is needed.
_MIN_KEYS = 10_000


def bloom_filter(keys_df: DataFrame, on: Sequence[str], n_words: int) -> Column:
    """Build a predicate that tests join keys for membership in ``keys_df``.

    False positives are possible. The key columns must have the same types on both sides.
    """
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    word_index = expr(f"int(pmod({hash_sql} >> 18, {n_words}))")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int({hash_sql} >> {shift} & 63))" for shift in (0, 6, 12)
        )
    )
    bitset_df = (
        keys_df.select(word_index.alias("word"), mask.alias("bits"))
        .union(keys_df.sparkSession.range(0, n_words, 1, 1).selectExpr("id", "0L"))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .selectExpr("sort_array(collect_list(struct(word, bits))).bits")
    )
    return get(bitset_df.scalar(), word_index).bitwiseAND(mask) == mask


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], min_keys: int = 0
) -> Column:
    """Build a :func:`bloom_filter` for ``df``, sized to ``keys_df``, which should be cheap to read.

    The predicate is always true if there are fewer than ``min_keys`` keys or the key types differ.
    """
    if (
        df.select(*on).dtypes != keys_df.select(*on).dtypes
        or (n_keys := keys_df.count()) < min_keys
    ):
        return lit(True)
    return bloom_filter(keys_df, on, min(n_keys // _KEYS_PER_WORD + 1, _MAX_WORDS))


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left semi join with a Bloom prefilter, so that few non-matching rows are shuffled."""
    return df.where(bloom_prefilter(df, keys_df, on, _MIN_KEYS)).join(
        keys_df, list(on), "left_semi"
    )


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left anti join that, like :func:`bloom_semi_join`, shuffles only rows that might match."""
    might_match = bloom_prefilter(df, keys_df, on, _MIN_KEYS)
    return (
        df.where(might_match)
        .join(keys_df, list(on), "left_anti")
        .unionByName(df.where(~might_match))
    )
