"""Upserts as pure transformations that take a table and its changes and return the new table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from pawtally.operators.columns import union_by_name
from pawtally.operators.versions import find_conflicting_keys, latest_per_key


class MergeConflictError(ValueError):
    """Raised when a strict merge receives conflicting rows for the same key."""


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *,
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Return ``target`` after inserting or updating one row for each key in ``changes``.

    The latest change per key by ``order`` is applied, and its nulls overwrite existing values. If
    ``target`` also has the ``order`` columns, the existing row is included in the comparison, so a
    late-arriving change never overwrites newer data. Any change supersedes a row with null order.

    Columns in ``keep`` are insert-only and come from the key's earliest change. With ``strict``,
    conflicting changes raise `MergeConflictError`. Keys must not be null.

    Only rows with changed keys are aggregated. The target is filtered by joining on those keys,
    which Spark can do without shuffling it when they are few enough to broadcast.
    """
    key = list(key)
    update_cols = [column for column in target.columns if column not in (*key, *keep)]
    if strict:
        _raise_on_conflicts(
            changes, key, [c for c in (*update_cols, *keep) if c not in order], order
        )

    incoming_keys = changes.select(key).distinct()
    matched_df = target.join(incoming_keys, key, "left_semi")
    if keep:
        # The existing row has a null is_change, so it sorts first even against an older change.
        candidates = union_by_name(
            [changes.withColumn("is_change", lit(True)), matched_df]
        )
    elif order[0] in target.columns:
        candidates = union_by_name(
            [changes, matched_df.filter(col(order[0]).isNotNull())]
        )
    else:
        candidates = changes

    latest_df = candidates.groupBy(key).agg(
        max_by(struct(*update_cols), struct(*order)).alias("newest"),
        *(min_by(column, struct("is_change", *order)).alias(column) for column in keep),
    )
    unmatched_df = target.join(incoming_keys, key, "left_anti")
    return unmatched_df.unionByName(latest_df.select(*key, *keep, "newest.*")).select(
        target.columns
    )


def with_null_order_columns(
    target: DataFrame, changes: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Add null ``order`` columns to the target so that `upsert` tracks each row's recency."""
    return target.withColumns(
        {column: lit(None).cast(changes.schema[column].dataType) for column in order}
    )


def merge_aggregates(
    target: DataFrame | None,
    new_rows: DataFrame,
    key: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Create an aggregate table or merge new rows into it, re-aggregating only affected keys."""
    if target is None:
        return aggregate_fn(new_rows)
    incoming_keys = new_rows.select(*key).distinct()
    reaggregated_df = aggregate_fn(
        target.join(incoming_keys, list(key), "left_semi").unionByName(new_rows)
    )
    return (
        target.join(incoming_keys, list(key), "left_anti")
        .unionByName(reaggregated_df)
        .select(target.columns)
    )


def net_changes(
    before: DataFrame | None, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the net ``change`` in row count for each combination of ``columns``, if nonzero."""
    signed_dfs = [(after, 1)] if before is None else [(after, 1), (before, -1)]
    return (
        union_by_name(
            df.select(*columns, lit(sign).alias("change")) for df, sign in signed_dfs
        )
        .groupBy(*columns)
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )


def changed_keys(
    before: DataFrame, after: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return keys whose ``columns`` differ; ``added`` is 1 (insert), 0 (update) or -1 (delete).

    Each input must have one row per key. Only a 64-bit hash of that row is shuffled with the key.
    """
    signed_dfs = [(after, 1), (before, -1)]
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return (
        union_by_name(
            df.select(*columns, lit(sign).alias("sign")) for df, sign in signed_dfs
        )
        .groupBy(*key)
        .agg(F.sum("sign").alias("added"), bit_xor(row_hash).alias("difference"))
        .filter((col("added") != 0) | (col("difference") != 0))
        .drop("difference")
    )


def preview_upsert(
    target: DataFrame, changes: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the action that `upsert` would take for each key in either input.

    ``action`` is ``insert``, ``update``, ``unchanged`` (the change equals the existing row) or
    ``untouched`` (there is no change). For an update, ``changed_columns`` lists what differs.
    """
    value_cols = [column for column in target.columns if column not in key]
    existing_df = target.select(*key, struct(*value_cols).alias("old"))
    incoming_df = latest_per_key(changes.select(*key, *value_cols, *order), key, order)
    joined_df = existing_df.join(
        incoming_df.select(*key, struct(*value_cols).alias("new")), list(key), "full"
    )

    old, new = col("old"), col("new")
    changed_columns = concat_ws(
        ",",
        *(when(~old[column].eqNullSafe(new[column]), column) for column in value_cols),
    )
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "untouched")
        .when(old == new, "unchanged")
        .otherwise("update")
    )
    return joined_df.select(
        *key,
        action.alias("action"),
        when(old != new, changed_columns).alias("changed_columns"),
    )


def _raise_on_conflicts(
    changes: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    order: Sequence[str],
) -> None:
    conflict = find_conflicting_keys(changes, key, value_cols, order[0]).first()
    if conflict:
        formatted_key = ", ".join(f"{column}={conflict[column]!r}" for column in key)
        raise MergeConflictError(
            f"{conflict.versions} different rows would be merged into {formatted_key}"
        )
