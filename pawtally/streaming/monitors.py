"""Feed monitoring: saved search alerts and health metrics for the GIF collector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, window, zeroifnull

from pawtally.feeds.gifs import decode_search_pages
from pawtally.operators.merge import merge_aggregates
from pawtally.plans.searches.listings import match_searches, select_searchable_records
from pawtally.schemas import GIF_SEARCH_PAGES, LISTING_FEED, LISTING_SEARCHES
from pawtally.sources.tables import read_table, stream_table
from pawtally.sources.versioned import AppendOnlyTable, MergedTable
from pawtally.streaming.runner import Pace, stream_into_table
from pawtally.workspace import output_folder

_ALERT_KEY = ("search_id", "id")
_PERIOD_KEY = ("topic", "period_start")


def stream_search_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain a table with one alert per saved search and listing that has ever matched it.

    Alerts are never retracted, but a late-arriving record can move ``first_matched_at`` earlier.
    Saved searches are reloaded for each batch, so a new search applies from the next batch on.
    """
    folder = f"{output_folder(spark, out_dir)}/search_alerts"
    alert_log = AppendOnlyTable(
        spark, f"{folder}/raised", ["first_matched_at", *_ALERT_KEY]
    )
    alerts = MergedTable(
        f"{folder}/alerts", alert_log, _merge_alerts, ["id", "search_id"]
    )

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        matches = match_searches(
            batch_df, read_table(spark, data_dir, LISTING_SEARCHES)
        )
        return _get_first_match_per_alert(
            matches.withColumnRenamed("fetched_at", "first_matched_at")
        )

    stream_df = stream_table(spark, data_dir, LISTING_FEED, pace.files_per_batch)
    return stream_into_table(
        select_searchable_records(stream_df), build_alerts, alerts, pace
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count search feed pages, failures and records in 24-hour windows sliding every six hours.

    A page counts as failed if it has no data array; an empty array is a valid response. A
    redelivered page is counted once, however late it arrives.
    """
    folder = f"{output_folder(spark, out_dir)}/fetch_health"
    page_log = AppendOnlyTable(spark, f"{folder}/pages", GIF_SEARCH_PAGES.key)
    health = MergedTable(
        f"{folder}/periods",
        page_log,
        _merge_fetch_health,
        _PERIOD_KEY,
        _explode_periods,
        ["period_start"],
    )

    stream_df = stream_table(spark, data_dir, GIF_SEARCH_PAGES, pace.files_per_batch)
    pages = decode_search_pages(stream_df, ["id"]).select(
        "page_id", "topic", "fetched_at", array_size("records").alias("records")
    )
    return stream_into_table(pages, lambda batch_df: batch_df.distinct(), health, pace)


def _get_first_match_per_alert(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_ALERT_KEY).agg(
        F.min("first_matched_at").alias("first_matched_at")
    )


def _merge_alerts(alerts: DataFrame | None, raised: DataFrame) -> DataFrame:
    return merge_aggregates(alerts, raised, _ALERT_KEY, _get_first_match_per_alert)


def _explode_periods(pages: DataFrame) -> DataFrame:
    """Return one row per page for each sliding window that contains it."""
    windowed_df = pages.withColumn(
        "period", window("fetched_at", "24 hours", "6 hours")
    )
    return windowed_df.withColumn("period_start", col("period.start"))


def _merge_fetch_health(health: DataFrame | None, pages: DataFrame) -> DataFrame:
    metrics = {
        "page_count": lit(1),
        "failed_count": col("records").isNull().cast("int"),
        "record_count": zeroifnull("records"),
    }
    increments_df = (
        _explode_periods(pages).withColumns(metrics).select(*_PERIOD_KEY, *metrics)
    )

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(*_PERIOD_KEY).agg(
            *(F.sum(name).alias(name) for name in metrics)
        )

    return merge_aggregates(health, increments_df, _PERIOD_KEY, sum_metrics)
