"""The daily report and related daily aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from pawtally.functions.text import map_labels
from pawtally.functions.times import day_of, format_iso_date
from pawtally.operators.calendar import fill_missing_days, fill_missing_days_per_group
from pawtally.operators.pivot import pivot_counts
from pawtally.periods import Period
from pawtally.plans.reports.activity import (
    countable_events,
    daily_series,
    read_activity,
    filter_reported_species,
    series_conditions,
)
from pawtally.presets import (
    LONG_RANGE,
    REPORT_SERIES,
    REPORT_WEEK,
    SEARCH_TYPE_BY_SOURCE,
    Series,
)
from pawtally.schemas import LISTING_STORE
from pawtally.sources.report_files import read_report_csv, write_report_csv
from pawtally.sources.tables import read_table
from pawtally.sources.versioned import overwrite_table
from pawtally.workspace import output_folder


def build_report(
    activity: DataFrame,
    period: Period,
    series: Series = REPORT_SERIES,
    *,
    distinct: bool = True,
    include_end_day: bool = True,
) -> DataFrame:
    """Return one row per ``date`` with a count for each series, filling gaps with 0.

    The period's end is exclusive, but by convention the report ends with a row of zeros for that
    day; ``include_end_day=False`` omits it. With ``distinct=False``, rows are counted instead of
    distinct timestamps.
    """
    output_period = period.widened(after=1) if include_end_day else period
    report = fill_missing_days(
        daily_series(activity, period, series, distinct), output_period
    )
    return report.select(format_iso_date("day").alias("date"), *series)


def build_report_from_counts(counts: DataFrame, period: Period) -> DataFrame:
    """Like `build_report`, but sum pre-aggregated ``count`` values by day, source and species."""
    totals = (
        F.sum(when(condition, col("count"))).alias(name)
        for name, condition in series_conditions(REPORT_SERIES).items()
    )
    daily_counts = counts.filter(period.contains("day")).groupBy("day").agg(*totals)
    report = fill_missing_days(daily_counts, period.widened(after=1))
    return report.select(format_iso_date("day").alias("date"), *REPORT_SERIES)


def daily_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = REPORT_WEEK,
    series: Series = REPORT_SERIES,
) -> DataFrame:
    """Write daily cat and dog listing and GIF volumes to one CSV file and return the report.

    Overwrites any existing report in ``out_dir``.
    """
    report = build_report(read_activity(spark, data_dir), period, series)
    return read_report_csv(
        spark, write_report_csv(report, output_folder(spark, out_dir)), series
    )


def daily_stats_long(
    spark: SparkSession,
    data_dir: str,
    period: Period = LONG_RANGE,
    distinct: bool = True,
) -> DataFrame:
    """Count activity per day, species and source, in long format.

    Species values are not filtered or normalized. A null species gets a row with a count of 0.
    """
    events = countable_events(read_activity(spark, data_dir), period, distinct)
    counts = events.groupBy("day", "species", "source").agg(
        count("species").alias("count")
    )
    return counts.orderBy("day", "species", "source").select(
        format_iso_date("day").alias("trending_post_date"),
        "count",
        "species",
        map_labels("source", SEARCH_TYPE_BY_SOURCE).alias("search_type"),
    )


def city_daily_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = LONG_RANGE,
) -> DataFrame:
    """Write and return the daily report's listing series for every city with listings.

    Overwrites any existing city report in ``out_dir``.
    """
    listings = filter_reported_species(read_table(spark, data_dir, LISTING_STORE))
    activity = listings.select("city", "species", col("date_published").alias("moment"))
    conditions = {
        name: col("species") == species
        for name, (source, species) in REPORT_SERIES.items()
        if source == "listing"
    }
    counts = pivot_counts(
        countable_events(activity, period), ["city", "day"], conditions
    )
    report = fill_missing_days_per_group(counts, ["city"], period.widened(after=1))
    return overwrite_table(report, f"{output_folder(spark, out_dir)}/city_daily_report")


def report_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per day that the report omits by counting only distinct timestamps."""
    activity = read_activity(spark, data_dir).filter(col("species").isNotNull())
    timestamp_counts = activity.groupBy("moment", "source", "species").agg(
        count("*").alias("rows")
    )
    return timestamp_counts.groupBy(
        day_of("moment").alias("day"), "source", "species"
    ).agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("time_count"),
        (F.sum("rows") - count("*")).alias("hidden"),
        F.max("rows").alias("largest_tie"),
    )
