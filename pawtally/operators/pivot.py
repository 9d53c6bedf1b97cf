"""Pivot conditional counts into columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if


def pivot_counts(
    df: DataFrame, group: Sequence[str], cells: Mapping[str, Column]
) -> DataFrame:
    """Count matching rows per group, with one output column for each named condition in ``cells``.

    Unlike ``pivot().count()``, this uses a single aggregation and returns 0, not null, for no matches.
    """
    return df.groupBy(*group).agg(
        *(count_if(condition).alias(name) for name, condition in cells.items())
    )
