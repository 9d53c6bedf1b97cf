"""Daily row counts. Unlike in the daily report, rows are not deduplicated by timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, row_number, when

from pawtally.functions.times import day_of, format_iso_date
from pawtally.operators.pivot import pivot_counts
from pawtally.periods import Period
from pawtally.plans.reports.activity import filter_reported_species
from pawtally.presets import LONG_RANGE, TOPICS
from pawtally.schemas import GIF_STORE, LISTING_STORE, TRENDING_STORE
from pawtally.sources.tables import read_table


def listing_daily_volume(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Count listings with a non-null species per topic and day; null dates form their own group."""
    listings = read_table(spark, data_dir, LISTING_STORE)
    if period:
        listings = listings.filter(period.contains("date_published"))
    counts = listings.groupBy("topic", day_of("date_published").alias("day")).agg(
        count("species").alias("daily_vol")
    )
    return counts.select("topic", format_iso_date("day").alias("date"), "daily_vol")


def gif_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GIFs in the shared trending table per trending day; null dates form their own group."""
    gifs = read_table(spark, data_dir, TRENDING_STORE)
    counts = gifs.groupBy(day_of("trending_datetime").alias("day")).count()
    return counts.select(
        format_iso_date("day").alias("date"), col("count").alias("daily_vol")
    )


def species_comparison(
    spark: SparkSession,
    data_dir: str,
    period: Period = LONG_RANGE,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Pivot daily cat and dog listing volumes into columns, keeping only days that have both."""
    volumes = listing_daily_volume(spark, data_dir, period).filter(
        col("topic").isin(*topics)
    )
    aggs = [
        _value_for_topic(topic, "daily_vol").alias(f"{topic}_adoption")
        for topic in topics
    ]
    return volumes.groupBy("date").agg(*aggs).dropna()


def species_positional_pairs(
    spark: SparkSession,
    data_dir: str,
    period: Period = LONG_RANGE,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Pair daily cat and dog listing volumes by row position rather than by date.

    Both dates are included because they become misaligned as soon as one series skips a day.
    """
    volumes = listing_daily_volume(spark, data_dir, period).filter(
        col("topic").isin(*topics)
    )
    position = row_number().over(Window.partitionBy("topic").orderBy("date"))
    aggs = [
        _value_for_topic(topic, column).alias(f"{topic}_{suffix}")
        for topic in topics
        for column, suffix in (("date", "date"), ("daily_vol", "adoption"))
    ]
    return (
        volumes.withColumn("pair_no", position).groupBy("pair_no").agg(*aggs).dropna()
    )


def gif_species_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GIFs per day that matched only the cat search, only the dog search, or both.

    The daily report double-counts GIFs that match both. Here, each GIF is assigned to the day it
    first trended.
    """
    gifs = filter_reported_species(read_table(spark, data_dir, GIF_STORE))
    match_flags = gifs.groupBy("gif_id").agg(
        F.min(day_of("trending_datetime")).alias("trend_day"),
        bool_or(col("species") == "Cat").alias("cat"),
        bool_or(col("species") == "Dog").alias("dog"),
    )
    cat, dog = col("cat"), col("dog")
    return pivot_counts(
        match_flags,
        ["trend_day"],
        {"cat_only": ~dog, "dog_only": ~cat, "both_species": cat & dog},
    )


def _value_for_topic(topic: str, column: str) -> Column:
    """Return ``column`` from the group's single row for ``topic``, or null if there is none."""
    return F.max(when(col("topic") == topic, col(column)))
