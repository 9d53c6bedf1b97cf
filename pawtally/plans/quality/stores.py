"""Checks for data quality issues in the final tables that would silently propagate to reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    lower,
    min_by,
    regexp_replace,
    struct,
    trim,
)

from pawtally.feeds.listings import RECORD_ORDER, filter_records_with_id
from pawtally.operators.skew import join_lookup
from pawtally.operators.versions import latest_per_key
from pawtally.periods import Period
from pawtally.plans.reports.activity import read_activity, series_volumes
from pawtally.presets import ADOPTABLE, COLLECTION_PERIOD
from pawtally.schemas import LISTING_FEED, LISTING_STORE
from pawtally.sources.tables import read_table


def report_gaps(
    spark: SparkSession, data_dir: str, period: Period = COLLECTION_PERIOD
) -> DataFrame:
    """List ranges of consecutive zero-volume days for each report series.

    These usually indicate a collector outage, but look like low activity in the zero-filled report.
    """
    empty_days = series_volumes(read_activity(spark, data_dir), period).filter(
        col("volume") == 0
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("series").orderBy("day"))
    return (
        empty_days.withColumn("gap", date_sub("day", row_number))
        .groupBy("series", "gap")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("day_count"),
        )
        .drop("gap")
    )


def stale_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored listings whose latest feed status is no longer adoptable.

    Only adoptable records are loaded, so later status changes never reach the store.
    """
    key_cols = list(LISTING_STORE.key)
    records = filter_records_with_id(read_table(spark, data_dir, LISTING_FEED))
    statuses = records.filter(col("status").isNotNull()).select(
        *key_cols, *RECORD_ORDER, "status"
    )
    not_adoptable = latest_per_key(statuses, key_cols, RECORD_ORDER).filter(
        col("status") != ADOPTABLE
    )
    return (
        read_table(spark, data_dir, LISTING_STORE)
        .join(not_adoptable, key_cols)
        .select(
            *key_cols,
            "date_published",
            "status",
            col("fetched_at").alias("last_fetched_at"),
        )
    )


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map case and whitespace variants of each city name to its most frequent spelling.

    The city reports treat each spelling as a separate city; use this lookup to normalize them.
    """
    city_counts = (
        read_table(spark, data_dir, LISTING_STORE)
        .groupBy("city")
        .agg(count("*").alias("listings"))
    )
    normalized_city = lower(trim(regexp_replace("city", r"\s+", " ")))
    spellings = city_counts.withColumn("plain", normalized_city).filter(
        col("plain") != ""
    )
    frequency_order = struct(-col("listings"), "city")
    canonical_names = spellings.groupBy("plain").agg(
        min_by("city", frequency_order).alias("usual_city")
    )
    return (
        join_lookup(spellings, canonical_names, ["plain"])
        .filter(col("city") != col("usual_city"))
        .select("city", "usual_city", "listings")
    )
