"""Volume breakdowns by age and gender, city, slug term and individual GIF."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, desc, explode, grouping, lag, when

from pawtally.functions.text import slug_terms
from pawtally.functions.times import month_start, week_start
from pawtally.operators.ranking import top_per_group
from pawtally.operators.skew import join_lookup
from pawtally.operators.timeline import locate_among_events
from pawtally.schemas import GIF_STORE, LISTING_STORE
from pawtally.sources.tables import read_table

_TOPIC_MONTH = ("topic", "month_start")


def listing_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's monthly listing counts and shares by age, by gender and by both.

    ``breakdown`` distinguishes subtotal nulls from null ages or genders in the source data.
    """
    group_cols = [*_TOPIC_MONTH, "age", "gender"]
    levels = [
        group_cols,
        [*_TOPIC_MONTH, "age"],
        [*_TOPIC_MONTH, "gender"],
        list(_TOPIC_MONTH),
    ]
    by_age = grouping("age") == 0
    by_gender = grouping("gender") == 0
    breakdown = (
        when(by_age & by_gender, "age_gender")
        .when(by_age, "age")
        .when(by_gender, "gender")
        .otherwise("total")
    )

    # Pre-aggregate so that the grouping sets expand the counts rather than every listing row.
    counts = _read_dated_listings(spark, data_dir).groupBy(group_cols).count()
    grouped_counts = counts.groupingSets(levels, *group_cols).agg(
        breakdown.alias("breakdown"), F.sum("count").alias("listings")
    )
    totals = counts.groupBy(*_TOPIC_MONTH).agg(F.sum("count").alias("total"))
    return join_lookup(grouped_counts, totals, _TOPIC_MONTH).select(
        *_TOPIC_MONTH,
        "breakdown",
        "age",
        "gender",
        "listings",
        (col("listings") / col("total")).alias("share"),
    )


def top_cities_monthly(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the top cities by listing count per topic and month, with the previous month's count."""
    listings = _read_dated_listings(spark, data_dir).filter(col("city") != "")
    monthly_counts = listings.groupBy(*_TOPIC_MONTH, "city").agg(
        F.count("*").alias("listings")
    )

    city_window = Window.partitionBy("city", "topic").orderBy("month_start")
    is_consecutive = lag("month_start").over(city_window) == add_months(
        "month_start", -1
    )
    previous_count = when(is_consecutive, lag("listings").over(city_window)).otherwise(
        0
    )
    comparison = monthly_counts.withColumn("previous_listings", previous_count)

    top = top_per_group(
        comparison, _TOPIC_MONTH, [desc("listings"), "city"], count, "city_rank"
    )
    rank = col("city_rank").cast("int")
    return top.select(*_TOPIC_MONTH, rank, "city", "listings", "previous_listings")


def top_slug_terms_weekly(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the top slug terms by GIF count per species and week."""
    gifs = read_table(spark, data_dir, GIF_STORE).filter(
        col("trending_datetime").isNotNull()
    )
    group_cols = ["species", "week_start"]
    counts = (
        gifs.withColumn("week_start", week_start("trending_datetime"))
        .withColumn("term", explode(slug_terms("slug", "gif_id")))
        .groupBy(*group_cols, "term")
        .agg(F.count("*").alias("gif_count"))
    )
    top = top_per_group(
        counts, group_cols, [desc("gif_count"), "term"], count, "term_rank"
    )
    return top.select(*group_cols, col("term_rank").cast("int"), "term", "gif_count")


def gif_listing_response(
    spark: SparkSession, data_dir: str, span: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Count same-species listings within ``span`` before and after each GIF trended.

    ``span`` defaults to three days. ``next_published`` is the first listing timestamp at or after
    the GIF's trending time, even if it falls outside ``span``.
    """
    gifs = read_table(spark, data_dir, GIF_STORE).select(
        "gif_id", "species", col("trending_datetime").alias("time")
    )
    listings = read_table(spark, data_dir, LISTING_STORE).select(
        "species", col("date_published").alias("time")
    )
    offsets = {"start": -span, "now": timedelta(), "end": span}
    located = locate_among_events(
        gifs.dropna(), listings.dropna(), ["species"], "time", **offsets
    )
    return located.select(
        "gif_id",
        "species",
        col("time").alias("trending_datetime"),
        (col("now.earlier") - col("start.earlier")).alias("listings_before"),
        (col("end.earlier") - col("now.earlier")).alias("listings_after"),
        col("now.next_event").alias("next_published"),
    )


def _read_dated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = read_table(spark, data_dir, LISTING_STORE).filter(
        col("date_published").isNotNull()
    )
    return listings.withColumn("month_start", month_start("date_published"))
