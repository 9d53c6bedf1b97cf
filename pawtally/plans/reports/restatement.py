"""Restate published counts after merging late-arriving and updated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from pawtally.operators.merge import upsert
from pawtally.operators.validation import reject_null_keys
from pawtally.plans.reports.activity import (
    combine_activity,
    countable_events,
    filter_reported_species,
)
from pawtally.plans.staging.merges import STAGE_ORDER, searched_gifs
from pawtally.schemas import GIF_STAGE, GIF_STORE, LISTING_STAGE, LISTING_STORE
from pawtally.sources.tables import read_table
from pawtally.sources.versioned import overwrite_table
from pawtally.workspace import output_folder

_GROUP_KEY = ["day", "source", "species"]


def report_restatement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the daily counts before and after upserting staged rows, and return those that changed.

    Both versions are kept under ``daily_counts``. A day left with no rows stays in the restated
    version with a count of 0, so that its original count is explicitly retracted.
    """
    listings = read_table(spark, data_dir, LISTING_STORE).select(
        *LISTING_STORE.key, "species", "date_published"
    )
    gifs = read_table(spark, data_dir, GIF_STORE).select(
        *GIF_STORE.key, "trending_datetime"
    )
    folder = f"{output_folder(spark, out_dir)}/daily_counts"
    old_counts = overwrite_table(_daily_counts(listings, gifs), f"{folder}/original")

    staged_listings = reject_null_keys(
        read_table(spark, data_dir, LISTING_STAGE), "id"
    ).accepted
    staged_gifs = reject_null_keys(
        read_table(spark, data_dir, GIF_STAGE), "gif_id"
    ).accepted
    recomputed = _daily_counts(
        upsert(listings, staged_listings, LISTING_STORE.key, STAGE_ORDER),
        upsert(gifs, searched_gifs(staged_gifs), GIF_STORE.key, STAGE_ORDER),
    )
    zero_counts = old_counts.withColumn("count", lit(0))
    restated = (
        recomputed.union(zero_counts)
        .groupBy(_GROUP_KEY)
        .agg(F.max("count").alias("count"))
    )
    new_counts = overwrite_table(restated, f"{folder}/restated")

    return (
        new_counts.withColumnRenamed("count", "new_count")
        .join(old_counts, _GROUP_KEY, "left")
        .select(*_GROUP_KEY, zeroifnull("count").alias("old_count"), "new_count")
        .filter(col("old_count") != col("new_count"))
    )


def _daily_counts(listings: DataFrame, gifs: DataFrame) -> DataFrame:
    activity = filter_reported_species(combine_activity(listings, gifs))
    return countable_events(activity).groupBy(_GROUP_KEY).count()
