"""Trends in the report series. All window functions run on daily aggregates, not raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    create_map,
    datediff,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    zeroifnull,
)

from pawtally.functions.times import month_start, week_start
from pawtally.operators.columns import union_by_name
from pawtally.periods import Period
from pawtally.plans.reports.activity import (
    daily_series,
    read_activity,
    series_volumes,
    species_series,
)
from pawtally.presets import COLLECTION_PERIOD, REPORT_SERIES

SMOOTHING_DAYS = 7
BASELINE_DAYS = 28
SPIKE_FACTOR = 2


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the four report series into weekly, monthly and grand totals.

    Each timestamp belongs to exactly one day, so daily distinct timestamp counts are additive.
    """
    daily = daily_series(read_activity(spark, data_dir))
    periods = create_map(
        *(lit("week"), week_start("day")),
        *(lit("month"), month_start("day")),
        *(lit("all"), lit(None)),
    )
    exploded = daily.select(
        explode(periods).alias("grain", "period_start"), *REPORT_SERIES
    )
    grand_total_placeholder = spark.range(1, numPartitions=1).select(
        lit("all").alias("grain")
    )
    return (
        union_by_name([exploded, grand_total_placeholder])
        .groupBy("grain", "period_start")
        .agg(*(zeroifnull(F.sum(series)).alias(series) for series in REPORT_SERIES))
    )


def volume_trend_and_spikes(
    spark: SparkSession, data_dir: str, period: Period = COLLECTION_PERIOD
) -> DataFrame:
    """Compute a 7-day moving average per series and flag days above twice a nonzero baseline.

    ``baseline`` is the mean of the preceding 28 days, including any before the period starts.
    """
    volumes = series_volumes(
        read_activity(spark, data_dir), period.widened(before=BASELINE_DAYS)
    )
    window = Window.partitionBy("series").orderBy("day")
    return (
        volumes.select(
            "series",
            "day",
            "volume",
            avg("volume")
            .over(window.rowsBetween(1 - SMOOTHING_DAYS, 0))
            .alias("mean_7"),
            avg("volume")
            .over(window.rowsBetween(-BASELINE_DAYS, -1))
            .alias("baseline"),
        )
        .filter(period.contains("day"))
        .withColumn(
            "is_spike",
            (col("baseline") > 0) & (col("volume") > SPIKE_FACTOR * col("baseline")),
        )
    )


def gif_listing_lag_correlation(
    spark: SparkSession,
    data_dir: str,
    period: Period = COLLECTION_PERIOD,
    max_lag: int = 14,
) -> DataFrame:
    """Cross-correlate each species' daily GIF and listing counts at positive and negative lags.

    A peak at a positive ``lag_days`` suggests that GIFs lead listings. The correlation is null if
    either series is constant.
    """
    lag_window = (
        Window.partitionBy("species").orderBy("day").rowsBetween(-max_lag, max_lag)
    )
    pairs = (
        species_series(read_activity(spark, data_dir), period)
        .withColumn("nearby", collect_list(struct("day", "listings")).over(lag_window))
        .select(
            "species", "day", "gifs", inline("nearby").alias("listing_day", "listings")
        )
    )
    # Spark's built-in corr fails on a constant series in ANSI mode.
    stddev_product = sqrt(var_pop("gifs") * var_pop("listings"))
    return pairs.groupBy(
        "species", datediff("listing_day", "day").alias("lag_days")
    ).agg(
        count("*").alias("pair_count"),
        try_divide(covar_pop("gifs", "listings"), stddev_product).alias("correlation"),
    )
