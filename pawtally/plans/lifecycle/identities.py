"""Entity resolution for animals and GIFs that appear under multiple IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pawtally.feeds.gifs import decode_search_pages, explode_raw_records
from pawtally.feeds.listings import filter_records_with_id
from pawtally.functions.times import day_of
from pawtally.operators.columns import union_by_name
from pawtally.operators.components import assign_component_ids
from pawtally.operators.skew import join_lookup
from pawtally.schemas import (
    GIF_SEARCH_PAGES,
    GIF_STAGE,
    GIF_STORE,
    LISTING_FEED,
    LISTING_STORE,
)
from pawtally.sources.tables import read_table
from pawtally.workspace import materialize


def relisting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings of the same animal, so that animals can be counted instead of listings.

    A relisted animal references its previous listing's ID in ``animal_id``. These references are
    followed transitively to any depth, including through listings that were never collected.
    """
    edges_df = union_by_name(
        filter_records_with_id(read_table(spark, data_dir, table)).select(
            "id", "animal_id"
        )
        for table in (LISTING_FEED, LISTING_STORE)
    )
    return assign_component_ids(edges_df.select("id").distinct(), edges_df)


def animal_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored listings and new animals per topic and day.

    An animal counts as new on its earliest dated listing within a topic. The rest are relistings.
    """
    listings_df = (
        read_table(spark, data_dir, LISTING_STORE)
        .filter(col("date_published").isNotNull())
        .select("id", "topic", day_of("date_published").alias("day"))
    )
    first_listed_df = (
        listings_df.join(relisting_groups(spark, data_dir), "id")
        .groupBy("group_id", "topic")
        .agg(F.min("day").alias("day"))
    )
    return (
        union_by_name([listings_df, first_listed_df])
        .groupBy("topic", "day")
        .agg(count("id").alias("listings"), count("group_id").alias("new_animals"))
    )


def gif_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find re-uploads by grouping GIF IDs that ever shared a short URL, directly or transitively."""
    source_dfs = [
        explode_raw_records(
            decode_search_pages(read_table(spark, data_dir, GIF_SEARCH_PAGES))
        ),
        read_table(spark, data_dir, GIF_STAGE),
        read_table(spark, data_dir, GIF_STORE),
    ]
    combined_df = union_by_name(df.select("gif_id", "gif_url") for df in source_dfs)
    id_url_pairs_df = materialize(
        combined_df.filter(col("gif_id").isNotNull()).distinct()
    )

    # Link each ID to the smallest ID for its URL to connect them without generating every pair.
    with_url_df = id_url_pairs_df.filter(col("gif_url") != "")
    shared_urls_df = (
        with_url_df.groupBy("gif_url")
        .agg(F.min("gif_id").alias("first_id"), count("*").alias("ids"))
        .filter(col("ids") > 1)
    )
    edges_df = join_lookup(with_url_df, shared_urls_df, ["gif_url"]).select(
        "gif_id", "first_id"
    )
    return assign_component_ids(id_url_pairs_df.select("gif_id").distinct(), edges_df)
