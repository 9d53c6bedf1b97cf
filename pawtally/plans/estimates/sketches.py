"""Approximate distinct counts, quantiles and frequent terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    percentile_approx,
    unix_date,
    xxhash64,
)

from pawtally.feeds.gifs import decode_trending_pages
from pawtally.feeds.listings import filter_records_with_id, with_publication_time
from pawtally.functions.text import slug_terms
from pawtally.functions.times import day_of, month_start, seconds_between
from pawtally.operators.versions import drop_copies
from pawtally.plans.reports.activity import read_activity, filter_reported_species
from pawtally.presets import ADOPTABLE
from pawtally.schemas import GIF_TRENDING_PAGES, LISTING_FEED
from pawtally.sources.tables import read_table
from pawtally.sources.versioned import overwrite_table
from pawtally.workspace import output_folder

# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def approx_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the report's daily counts over the full history, alongside exact row counts.

    Unlike the report, this shuffles one sketch per day and series instead of every timestamp.
    """
    activity = filter_reported_species(read_activity(spark, data_dir))
    # HLL sketches do not accept timestamps, so use a 64-bit hash, which is time zone independent.
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("moment"), _HLL_BITS))
    return activity.groupBy(day_of("moment").alias("day"), "source", "species").agg(
        count("*").alias("row_count"),
        least(estimate, count("*")).alias("time_estimate"),
    )


def approx_listing_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct listings fetched in the last 1, 7 and 28 days.

    Saves one sketch per topic and day, then queries them with `estimate_reach_from_sketches`.
    """
    records = filter_records_with_id(read_table(spark, data_dir, LISTING_FEED))
    sketches = records.groupBy(day_of("fetched_at").alias("day"), "topic").agg(
        hll_sketch_agg("id", _HLL_BITS).alias("ids")
    )
    saved = overwrite_table(
        sketches, f"{output_folder(spark, out_dir)}/listing_reach_summaries"
    )
    return estimate_reach_from_sketches(saved)


def estimate_reach_from_sketches(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct IDs over trailing windows for each saved day, without reading the feed."""
    window = Window.partitionBy("topic").orderBy(unix_date("day"))
    unions = {
        days: hll_union_agg("ids").over(window.rangeBetween(1 - days, 0))
        for days in window_days
    }
    return sketches.select(
        "topic",
        "day",
        *(
            hll_sketch_estimate(union).alias(f"seen_{days}")
            for days, union in unions.items()
        ),
    )


def approx_listing_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of adoptable listing age in hours at fetch time, per topic and month."""
    adoptable = read_table(spark, data_dir, LISTING_FEED).filter(
        col("status") == ADOPTABLE
    )
    age_hours = seconds_between("date_published", "fetched_at").cast("double") / 3600
    ages = (
        with_publication_time(adoptable)
        .filter(col("date_published").isNotNull())
        .withColumns({"fetch_month": month_start("fetched_at"), "hours": age_hours})
        .select("record_id", "topic", "fetch_month", "hours")
        .distinct()
    )
    quantiles = percentile_approx(
        "hours", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return ages.groupBy("topic", "fetch_month").agg(
        count("*").alias("record_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def approx_frequent_slug_terms(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent slug terms in the trending feed, as candidates for keyword rules.

    Returns terms with at least ``min_share`` of all term occurrences; a GIF counts each time it is
    listed. Despite the name, the counts are exact. Partial aggregation before the shuffle scales
    better than a frequent-items sketch, whose partial results would all be merged in one task.
    """
    pages = decode_trending_pages(read_table(spark, data_dir, GIF_TRENDING_PAGES))
    slugs = pages.select(
        "page_id", arrays_zip("records.id", "records.slug").alias("gifs")
    )
    term_counts = (
        drop_copies(slugs, GIF_TRENDING_PAGES.key)
        .select(inline("gifs"))
        .select(explode(slug_terms("slug", "id")).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("count_estimate"))
    )
    total = term_counts.agg(F.sum("count_estimate")).scalar()
    return term_counts.withColumn("total_terms", total).filter(
        col("count_estimate") / col("total_terms") >= min_share
    )
