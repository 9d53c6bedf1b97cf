"""Gap filling to turn sparse daily counts into complete daily time series.

The input is always aggregated to one row per group and ``day``, so the size of each group is
bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from pawtally.periods import Period


def calendar_days(spark: SparkSession, period: Period) -> DataFrame:
    """Return a date spine with one row for each ``day`` of the period."""
    offsets = spark.range(period.day_count, numPartitions=1)
    return offsets.select(
        date_add(lit(period.start), col("id").cast("int")).alias("day")
    )


def fill_missing_days(
    counts: DataFrame, period: Period, **dimensions: Sequence[str]
) -> DataFrame:
    """Return counts for every day of the period, filling missing days with 0.

    Each keyword argument specifies a grouping column and the values to report, whether or not they
    appear in the data, e.g. ``topic=("cat", "dog")``.
    """
    date_spine = calendar_days(counts.sparkSession, period)
    counts = counts.filter(period.contains("day"))
    for column, values in dimensions.items():
        date_spine = date_spine.withColumn(column, explode(lit(list(values))))
        counts = counts.filter(col(column).isin(*values))
    # Safe to broadcast: the filtered counts have at most one row per row of the date spine.
    return date_spine.join(broadcast(counts), [*dimensions, "day"], "left").fillna(0)


def fill_missing_days_per_group(
    counts: DataFrame, group_cols: Sequence[str], period: Period
) -> DataFrame:
    """Fill gaps like `fill_missing_days`, for any number of groups derived from the data.

    Each row is exploded to cover the missing days before it, and a group's last row also covers
    those after it, so the generated rows are never shuffled.
    """
    group_window = Window.partitionBy(*group_cols).orderBy("day")
    span_start = coalesce(date_add(lag("day").over(group_window), 1), lit(period.start))
    span_end = when(
        lead("day").over(group_window).isNull(), lit(period.last_day)
    ).otherwise(col("day"))
    spans = counts.filter(period.contains("day")).withColumn(
        "span", sequence(span_start, span_end)
    )
    exploded_df = spans.withColumn("covered_day", explode("span"))
    is_observed_day = col("covered_day") == col("day")
    measure_cols = [
        column for column in counts.columns if column not in (*group_cols, "day")
    ]
    return exploded_df.select(
        *group_cols,
        col("covered_day").alias("day"),
        *(
            when(is_observed_day, col(column)).otherwise(0).alias(column)
            for column in measure_cols
        ),
    )
