"""Deduplication and version selection by key.

All of these operators are aggregations. Each task partially aggregates its rows before the shuffle,
so a skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    first,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from pawtally.workspace import materialize

MAX_REPEATED_KEYS = 3_000_000


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, preserving nulls."""
    return _deduplicate_by_key(rows, key, lambda values: max_by(values, struct(*order)))


def earliest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order`` values for each key, preserving nulls."""
    return _deduplicate_by_key(rows, key, lambda values: min_by(values, struct(*order)))


def drop_copies(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, assuming rows that share a key are identical, as with redeliveries.

    On rows with string columns this is about 25% faster than ``dropDuplicates``, which aggregates
    each column separately. Select only the required columns first, since all columns are shuffled.
    """
    return _deduplicate_by_key(rows, key, first)


def drop_sparse_duplicates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply `drop_copies` to a stored table with few duplicate keys, shuffling only their rows.

    Duplicate keys are first identified by a 64-bit hash; a collision only shuffles an extra row.
    Above `MAX_REPEATED_KEYS`, there are too many hashes to broadcast and all rows are shuffled.
    """
    key_hash = xxhash64(*key)
    counts = rows.groupBy(key_hash.alias("repeated_key")).count()
    duplicate_hashes = materialize(counts.filter(col("count") > 1).drop("count"))
    if duplicate_hashes.count() > MAX_REPEATED_KEYS:
        return drop_copies(rows, key)
    unique_rows, duplicate_rows = (
        rows.join(
            broadcast(duplicate_hashes), key_hash == col("repeated_key"), join_type
        )
        for join_type in ("left_anti", "left_semi")
    )
    return unique_rows.union(drop_copies(duplicate_rows, key))


def distinct_versions(
    rows: DataFrame, columns: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return distinct ``columns`` combinations with ``copies`` and ``last_<sequence_column>``."""
    return rows.groupBy(*columns).agg(
        count("*").alias("copies"),
        F.max(sequence_column).alias(f"last_{sequence_column}"),
    )


def find_conflicting_keys(
    rows: DataFrame,
    key: Sequence[str],
    value_columns: Sequence[str],
    sequence_column: str,
) -> DataFrame:
    """Return the keys whose rows differ in ``value_columns``.

    Each key is returned with its ``versions``, ``row_count`` and ``last_<sequence_column>``.
    """
    last_sequence_column = f"last_{sequence_column}"
    return (
        distinct_versions(rows, [*key, *value_columns], sequence_column)
        .groupBy(*key)
        .agg(
            count("*").alias("versions"),
            F.sum("copies").alias("row_count"),
            F.max(last_sequence_column).alias(last_sequence_column),
        )
        .filter(col("versions") > 1)
    )


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    values = struct(*(column for column in rows.columns if column not in key))
    deduplicated = rows.groupBy(*key).agg(agg_func(values).alias("chosen"))
    return deduplicated.select(*key, "chosen.*").select(rows.columns)
