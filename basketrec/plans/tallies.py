"""Incremental count tables. Batches append signed deltas without reading the existing counts.

A tally's schema is its key columns followed by a count column. The current count for a key is
the sum of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketrec.sources.table_store import Snapshot, Transaction

_APPENDS_PER_COMPACTION = 100


def aggregate_deltas(df: DataFrame) -> DataFrame:
    """Sum the deltas by key and drop keys with a net count of 0."""
    *key_cols, count_col = df.columns
    return (
        df.groupBy(*key_cols)
        .agg(F.sum(count_col).alias(count_col))
        .where(col(count_col) != 0)
    )


def read_tally(snapshot: Snapshot, name: str) -> DataFrame:
    """Return the current counts, aggregating any uncompacted deltas."""
    is_compacted = snapshot.notes.get(f"appends to {name}") == 0
    return (
        snapshot.read(name) if is_compacted else aggregate_deltas(snapshot.read(name))
    )


def apply_tally_deltas(txn: Transaction, name: str, deltas_df: DataFrame) -> None:
    """Append deltas to a tally, compacting it on the first write and periodically afterwards."""
    metadata_key = f"appends to {name}"
    txn.notes[metadata_key] = (
        txn.notes.get(metadata_key, -1) + 1
    ) % _APPENDS_PER_COMPACTION
    if txn.notes[metadata_key]:
        txn.append(name, deltas_df)
    else:
        txn.replace(
            name, aggregate_deltas(deltas_df.union(txn.read(name, deltas_df.limit(0))))
        )
