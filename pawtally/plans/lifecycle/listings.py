"""Listing lifecycle: version history, daily inventory and collection completeness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit

from pawtally.feeds.listings import (
    RECORD_ORDER,
    filter_records_with_id,
    with_city,
    with_publication_time,
)
from pawtally.functions.times import day_of
from pawtally.operators.calendar import fill_missing_days
from pawtally.operators.history import build_version_history
from pawtally.operators.pivot import pivot_counts
from pawtally.operators.versions import earliest_per_key
from pawtally.periods import Period
from pawtally.presets import ADOPTABLE, COLLECTION_PERIOD, TOPICS
from pawtally.schemas import LISTING_FEED
from pawtally.sources.tables import read_table
from pawtally.sources.versioned import overwrite_table
from pawtally.workspace import output_folder

TRACKED_FIELDS = ("species", "age", "gender", "city", "status", "published_at")


def listing_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each listing, with a validity interval per version.

    This preserves the values that a merge overwrites. Reverting to earlier values creates a new
    version.
    """
    records = with_city(
        filter_records_with_id(read_table(spark, data_dir, LISTING_FEED))
    )
    history = build_version_history(records, ["id"], RECORD_ORDER, TRACKED_FIELDS)
    return overwrite_table(history, f"{output_folder(spark, out_dir)}/listing_history")


def adoptable_stock_daily(
    spark: SparkSession,
    data_dir: str,
    period: Period = COLLECTION_PERIOD,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Count adoptable listings, arrivals and departures per topic and day.

    A listing counts from the first to the last day on which it was fetched as adoptable. Inventory
    is a running sum of arrival and departure events, so compute cost is independent of stay length.
    """
    adoptable_records = filter_records_with_id(
        read_table(spark, data_dir, LISTING_FEED)
    ).filter((col("status") == ADOPTABLE) & col("topic").isin(*topics))
    intervals = adoptable_records.groupBy("id", "topic").agg(
        F.min(day_of("fetched_at")).alias("arrived"),
        F.max(day_of("fetched_at")).alias("departed"),
    )

    # Clamp earlier events to the day before the period to form the opening balance.
    extended_period = period.widened(before=1)
    event_types = ["arrived", "departed"]
    events = intervals.unpivot("topic", event_types, "kind", "day").withColumn(
        "day", greatest("day", lit(extended_period.start))
    )
    daily_counts = pivot_counts(
        events, ["topic", "day"], {kind: col("kind") == kind for kind in event_types}
    )

    running_window = Window.partitionBy("topic").orderBy("day")
    closing_stock = F.sum(col("arrived") - col("departed")).over(running_window)
    return (
        fill_missing_days(daily_counts, extended_period, topic=topics)
        .select(
            "topic",
            "day",
            (closing_stock + col("departed")).alias("on_offer"),
            *event_types,
        )
        .filter(period.contains("day"))
    )


def report_completeness(
    spark: SparkSession, data_dir: str, delay_thresholds: Sequence[int] = (1, 3, 7)
) -> DataFrame:
    """Count each day's listings collected within each delay threshold, in days since publication.

    A listing's delay is measured from its first record with a parseable publication time.
    """
    records = (
        with_publication_time(
            filter_records_with_id(read_table(spark, data_dir, LISTING_FEED))
        )
        .filter(col("date_published").isNotNull())
        .select("id", "topic", *RECORD_ORDER, day_of("date_published").alias("day"))
    )
    first_seen = earliest_per_key(records, ["id", "topic"], RECORD_ORDER)
    delay_days = datediff(day_of("fetched_at"), "day")
    delay_conditions = {
        f"within_{days}": delay_days <= days for days in delay_thresholds
    }
    return pivot_counts(
        first_seen, ["topic", "day"], {"listings": lit(True), **delay_conditions}
    )
