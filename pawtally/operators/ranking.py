"""Top-N rows per group, offset pagination and row quotas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct

from pawtally.functions.times import day_of
from pawtally.operators.ordered import running_sum, with_running_aggregates
from pawtally.operators.skew import join_lookup

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def get_group_limit_threshold(df: DataFrame) -> int:
    """Return the largest top-N limit that Spark applies within each task before the shuffle."""
    return int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)) - 1


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1 in ``rank_col``.

    Spark applies a small limit within each task before the shuffle. It does not for a large one,
    so those rows are ranked in slices. No task ever receives an entire large group, and both paths
    give the same result: ranks are 64-bit, and null keys form their own group.
    """
    if limit <= get_group_limit_threshold(df):
        window = Window.partitionBy(*group).orderBy(*order)
        top_rows = df.withColumn(rank_col, row_number().over(window)).filter(
            col(rank_col) <= limit
        )
        return top_rows.withColumn(rank_col, col(rank_col).cast("long"))
    ranked = with_running_aggregates(
        df, group, order, **{rank_col: running_sum(lit(1))}
    )
    return ranked.filter(col(rank_col) <= limit)


def filter_latest_days(
    df: DataFrame, group: Sequence[str], time_col: str, min_rows_col: str
) -> DataFrame:
    """Keep as many of each group's latest days as needed to reach the count in ``min_rows_col``.

    Rows with a null timestamp are treated as the oldest day.
    """
    key = [*group, "day"]
    # Wrapping the day in a struct makes the join null-safe.
    with_day = df.withColumn("day", struct(day_of(time_col)))
    running_count = F.sum("count").over(Window.partitionBy(*group).orderBy(desc("day")))
    daily_counts = (
        with_day.groupBy(*key, min_rows_col)
        .count()
        .withColumn("newer", running_count - col("count"))
    )
    required_days = daily_counts.filter(col("newer") < col(min_rows_col)).select(key)
    return join_lookup(with_day, required_days, key, "left_semi").select(df.columns)


def paginate(
    df: DataFrame,
    order: Sequence[Column | str],
    limit: int | None,
    offset: int = 0,
    group: Sequence[str] = (),
) -> DataFrame:
    """Apply ``offset`` and ``limit`` per group, adding each row's zero-based position as ``place``.

    Rows are numbered in slices; Spark's built-in ``offset`` would send all skipped rows to one task.
    """
    position = col("place")
    numbered = with_running_aggregates(df, group, order, place=running_sum(lit(1)))
    from_offset = numbered.withColumn("place", position - 1).filter(position >= offset)
    return (
        from_offset if limit is None else from_offset.filter(position < offset + limit)
    )


def limit_pages_to_quota(
    pages: DataFrame,
    run_key: Sequence[str],
    order: Sequence[str],
    size_col: str,
    quota: int,
) -> DataFrame:
    """Keep each run's pages until their cumulative row count reaches ``quota``.

    The page that reaches the quota is kept in full. It must be among the run's first ``quota``
    non-empty pages, so only those are summed, regardless of the length of the run.
    """
    if quota < 1:
        raise ValueError(f"the quota must be at least 1, not {quota}")
    non_empty_pages = pages.filter(col(size_col) > 0).select(*run_key, *order, size_col)
    run_window = Window.partitionBy(*run_key).orderBy(*order)
    cutoff_pages = (
        top_per_group(non_empty_pages, run_key, order, quota, "page_rank")
        .withColumn("taken", F.sum(size_col).over(run_window))
        .filter((col("taken") >= quota) & (col("taken") - col(size_col) < quota))
        .select(*run_key, struct(*order).alias("closing_page"))
    )
    cutoff_page = col("closing_page")
    return (
        join_lookup(pages, cutoff_pages, run_key, "left")
        .filter(cutoff_page.isNull() | (struct(*order) <= cutoff_page))
        .select(pages.columns)
    )
