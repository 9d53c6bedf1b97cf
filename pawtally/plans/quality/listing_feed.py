"""Data quality checks for the listing feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, when

from pawtally.feeds.listings import (
    LISTING_COLUMNS,
    RECORD_ORDER,
    validate_and_materialize_listings,
    with_city,
)
from pawtally.functions.times import month_start, seconds_between
from pawtally.operators.ordered import running_max, with_running_aggregates
from pawtally.operators.validation import ValidationResult
from pawtally.operators.versions import drop_copies
from pawtally.plans.quarantine import publish_validation_result
from pawtally.schemas import LISTING_FEED
from pawtally.sources.tables import read_table
from pawtally.workspace import output_folder

PROFILED_FIELDS = ("species", "age", "gender", "city", "published_at")


def listing_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the feed records that fail validation, with all their rejection reasons.

    Accepted and rejected records are written to separate tables. Rejected records retain their raw
    values.
    """
    accepted, rejected = validate_and_materialize_listings(
        read_table(spark, data_dir, LISTING_FEED)
    )
    typed = accepted.select(*RECORD_ORDER, "topic", *LISTING_COLUMNS)
    saved = publish_validation_result(
        ValidationResult(
            drop_copies(typed, LISTING_FEED.key),
            drop_copies(rejected, LISTING_FEED.key),
        ),
        f"{output_folder(spark, out_dir)}/listing_rejects",
    )
    return saved.rejected.select("record_id", "topic", "id", "reasons")


def listing_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's text fields per topic and month to detect drift before it causes rejects."""
    group_cols = ["topic", "fetch_month"]
    records = (
        with_city(read_table(spark, data_dir, LISTING_FEED))
        .withColumn("fetch_month", month_start("fetched_at"))
        .select("record_id", *group_cols, *PROFILED_FIELDS)
    )
    value_counts = (
        drop_copies(records, LISTING_FEED.key)
        .unpivot(group_cols, list(PROFILED_FIELDS), "field", "value")
        .groupBy(*group_cols, "field", "value")
        .agg(count("*").alias("uses"))
    )
    value, frequency = col("value"), col("uses")
    return value_counts.groupBy(*group_cols, "field").agg(
        F.sum(frequency).alias("record_count"),
        F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
        F.sum(when(value == "", frequency).otherwise(0)).alias("empty_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
    )


def listing_late_pulls(
    spark: SparkSession, data_dir: str, tolerance: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find pulls with late-arriving records and report their maximum lateness.

    Lateness is how far a record's fetch time lags the latest fetch time already ingested. The
    maximum indicates how long a daily report can still change.
    """
    feed = read_table(spark, data_dir, LISTING_FEED)
    records = feed.select("record_id", "pull_id", "fetched_at").distinct()
    with_high_watermark = with_running_aggregates(
        records, [], ["record_id"], newest_fetch=running_max("fetched_at")
    )
    lateness = seconds_between("fetched_at", "newest_fetch")
    return (
        with_high_watermark.groupBy("pull_id")
        .agg(
            count("*").alias("record_count"),
            count_if(lateness > tolerance.total_seconds()).alias("late_count"),
            F.max(lateness).cast("long").alias("max_late_seconds"),
        )
        .filter(col("late_count") > 0)
    )
