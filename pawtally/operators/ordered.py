"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. To avoid that, rows are range-partitioned
into evenly sized slices. The window runs within each slice, and the carry-over from other slices
is computed from one partial aggregate row per group and slice.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    least,
    spark_partition_id,
    struct,
    zeroifnull,
)

from pawtally.operators.skew import get_shuffle_partitions
from pawtally.workspace import materialize

SLICE = "slice_no"
_KEY_AND_SLICE = "key_and_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the current row and all preceding rows (following rows if ``backwards``)."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    def frame(
        self, window: WindowSpec, order: Sequence[Column | str], end: int
    ) -> WindowSpec:
        sort_keys = [desc(column) for column in order] if self.backwards else order
        return window.orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, end)


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def reverse_running_min(value: Column | str) -> RunningAggregate:
    """Define a minimum over the current and following rows. Sort keys must be plain column names."""
    return RunningAggregate(value, F.min, least, backwards=True)


def assign_range_slices(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition evenly by ``key`` and ``order``, and add the partition ID as `SLICE`.

    Each boundary splits at most one key. Boundaries are sampled and vary between evaluations, so
    materialize the result, or a DataFrame derived from it, before reusing it.
    """
    return df.repartitionByRange(*key, *order).withColumn(SLICE, spark_partition_id())


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice ID for a per-slice window. Hashing would distribute slices unevenly."""
    return sliced.repartitionById(get_shuffle_partitions(sliced), SLICE)


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add the named running aggregates per ``key`` (including null), or globally if it is empty."""
    sliced = materialize(assign_range_slices(df, key, order))
    # Only keys that span a slice boundary need a carry-over: at most two rows per slice.
    # Wrapping the key in a struct makes the join null-safe.
    join_key = struct(*key, SLICE)
    carries = (
        _compute_slice_carries(sliced, key, aggregates)
        .withColumn(_KEY_AND_SLICE, join_key)
        .drop(*key, SLICE)
    )
    slice_window = Window.partitionBy(*key, SLICE)
    result_columns = [
        spec.combine(
            spec.aggregate(spec.value).over(
                spec.frame(slice_window, order, Window.currentRow)
            ),
            col(f"carried_{name}"),
        ).alias(name)
        for name, spec in aggregates.items()
    ]
    with_carries = sliced.withColumn(_KEY_AND_SLICE, join_key).join(
        broadcast(carries), _KEY_AND_SLICE, "left"
    )
    return repartition_by_slice(with_carries).select(*df.columns, *result_columns)


def _compute_slice_carries(
    sliced: DataFrame, key: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Return the carry-over from other slices for each key and slice that has one."""
    partial_aggregates = sliced.groupBy(*key, SLICE).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    key_window = Window.partitionBy(*key)
    carry_columns = {
        f"carried_{name}": spec.aggregate(name).over(
            spec.frame(key_window, [SLICE], -1)
        )
        for name, spec in aggregates.items()
    }
    has_carry = reduce(operator.or_, (col(name).isNotNull() for name in carry_columns))
    return (
        partial_aggregates.withColumns(carry_columns)
        .filter(has_carry)
        .select(*key, SLICE, *carry_columns)
    )
