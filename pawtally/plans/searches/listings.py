"""Saved listing searches by animal type, status, publication date and distance from a location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, lit

from pawtally.feeds.listings import (
    RECORD_ORDER,
    filter_records_with_id,
    with_publication_time,
)
from pawtally.functions.text import ascii_lower
from pawtally.functions.times import day_of
from pawtally.operators.cover import greedy_cover
from pawtally.operators.ordered import running_sum, with_running_aggregates
from pawtally.operators.ranking import (
    get_group_limit_threshold,
    filter_latest_days,
    top_per_group,
)
from pawtally.operators.spatial import join_within_radius
from pawtally.operators.versions import latest_per_key
from pawtally.schemas import LISTING_FEED, LISTING_SEARCHES
from pawtally.sources.tables import read_table
from pawtally.workspace import materialize

SEARCHED_COLUMNS = ("animal_type", "status", "published_at", "lat", "lon")


def select_searchable_records(feed: DataFrame) -> DataFrame:
    """Return feed records that have an id, with only the columns needed for searching."""
    return filter_records_with_id(feed).select("id", *RECORD_ORDER, *SEARCHED_COLUMNS)


def match_searches(records: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each record from `select_searchable_records` to every saved search it matches.

    The result has the columns of both inputs, plus ``date_published`` and ``distance_miles``.
    ``animal_type`` is lowercased.
    """
    areas = searches.withColumnsRenamed({"lat": "centre_lat", "lon": "centre_lon"})
    nearby = join_within_radius(
        records.withColumn("animal_type", ascii_lower("animal_type")),
        areas.drop("place").withColumn("animal_type", ascii_lower("animal_type")),
        on=["animal_type", "status"],
    )
    day = day_of("date_published")
    return with_publication_time(nearby).filter(
        (day >= col("after_date")) & (day < col("before_date"))
    )


def limit_to_requested_pages(
    matches: DataFrame, searches: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add a newest-first ``rank`` per ``group_keys`` and keep the matches on the requested pages.

    The strategy depends on each search's row limit. Small limits are applied within each task;
    for large limits, matches are pruned to the required days before sorting.
    """
    has_pages = (col("page_size") > 0) & (col("page_count") > 0)
    row_limit = col("page_size").cast("long") * col("page_count")
    threshold = get_group_limit_threshold(matches)
    newest_first = [desc("date_published"), "id"]
    is_small = has_pages & (row_limit <= threshold)
    is_large = has_pages & (row_limit > threshold)

    with_limit = matches.withColumn("wanted", row_limit)
    ranked = top_per_group(
        with_limit.filter(is_small), group_keys, newest_first, threshold, "rank"
    )
    if not searches.filter(is_large).isEmpty():
        pruned = filter_latest_days(
            materialize(with_limit.filter(is_large)),
            group_keys,
            "date_published",
            "wanted",
        )
        ranked = ranked.union(
            with_running_aggregates(
                pruned, group_keys, newest_first, rank=running_sum(lit(1))
            )
        )
    return ranked.filter(col("rank") <= col("wanted")).drop("wanted")


def listing_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested result pages for every saved search, newest listings first.

    Only the most recently fetched record of each listing is considered.
    """
    searches = read_table(spark, data_dir, LISTING_SEARCHES)
    records = latest_per_key(
        select_searchable_records(read_table(spark, data_dir, LISTING_FEED)),
        ["id"],
        RECORD_ORDER,
    )
    matches = match_searches(records, searches).select(
        "search_id", "page_size", "page_count", "id", "date_published", "distance_miles"
    )
    offset = col("rank") - 1
    page_size = col("page_size")
    return limit_to_requested_pages(matches, searches, ["search_id"]).select(
        "search_id",
        (floor(offset / page_size) + 1).cast("int").alias("page_no"),
        (offset % page_size + 1).cast("int").alias("pos"),
        "id",
        "distance_miles",
    )


def search_area_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that each saved search has ever matched, by publication date.

    Each listing is counted once per search, on the publication date of its latest matching record.
    """
    key = ["id", "search_id"]
    matches = _read_all_matches(spark, data_dir).select(
        *key, *RECORD_ORDER, day_of("date_published").alias("day")
    )
    daily_counts = (
        latest_per_key(matches, key, RECORD_ORDER)
        .groupBy("search_id", "day")
        .agg(count("*").alias("listings"))
    )
    cumulative_window = Window.partitionBy("search_id").orderBy("day")
    return daily_counts.withColumn(
        "running_total", F.sum("listings").over(cumulative_window)
    )


def search_cover_plan(
    spark: SparkSession, data_dir: str, budget: int = 10
) -> DataFrame:
    """Select the saved searches that cover the most listings within a collector's request budget.

    Selection is greedy: each round picks the search that adds the most uncovered listings.
    """
    plan = greedy_cover(_read_all_matches(spark, data_dir), "search_id", "id", budget)
    return plan.withColumnsRenamed(
        {"pick_no": "round_no", "added": "new_listings", "covered": "covered_listings"}
    )


def _read_all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_searches(
        select_searchable_records(read_table(spark, data_dir, LISTING_FEED)),
        read_table(spark, data_dir, LISTING_SEARCHES),
    )
