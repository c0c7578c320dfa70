"""Vector operations on short ``array<float>`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit

# With more sums in one aggregate, the generated code is too large for the JVM to compile.
_SUMS_PER_ROW = 16


def random_vector(key: str, size: int) -> Column:
    """Generate pseudorandom values in [-1, 1] from the key, so task retries are deterministic."""
    element_sql = f"float(xxhash64({key}, d) / {float(2**63)!r}D)"
    return expr(f"transform(array_repeat(0, {size}), (zero, d) -> {element_sql})")


def dot(a: str, b: str) -> Column:
    """Compute the dot product in double precision."""
    return expr(
        f"aggregate(zip_with({a}, {b}, (x, y) -> double(x) * y), 0D, (s, p) -> s + p)"
    )


def sign_hash(vector: str, offset: int) -> Column:
    """Pack the signs of up to 63 elements into a long, starting at ``offset`` and wrapping once."""
    elements_sql = f"slice(concat({vector}, {vector}), {offset + 1}, 63)"
    return expr(
        f"aggregate({elements_sql}, 0L, (bits, x) -> shiftleft(bits, 1) + int(x > 0))"
    )


def sum_vectors(
    df: DataFrame, key: str, size: int, sql_type: str = "float"
) -> DataFrame:
    """Sum ``weight * vector`` per ``key``, using scalar sums to allow partial aggregation."""
    sum_exprs = (
        f"sum(double(weight) * get(vector, start + {d}))" for d in range(_SUMS_PER_ROW)
    )
    vector_sql = (
        f"slice(flatten(sort_array(collect_list(struct(start, part))).part), 1, {size})"
    )
    return (
        df.withColumn("start", explode(lit(list(range(0, size, _SUMS_PER_ROW)))))
        .groupBy(key, "start")
        .agg(expr(f"CAST(array({', '.join(sum_exprs)}) AS array<{sql_type}>) AS part"))
        .groupBy(key)
        .agg(expr(f"{vector_sql} AS vector"))
    )
