"""Jobs that land the feeds as JSON files, then read them back and flatten them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pawtally.feeds.gifs import (
    decode_search_pages,
    decode_trending_pages,
    explode_raw_records,
)
from pawtally.feeds.listings import LISTING_COLUMNS, flatten
from pawtally.functions.times import parse_trending_time
from pawtally.operators.columns import union_by_name
from pawtally.operators.versions import drop_copies
from pawtally.schemas import GIF_SEARCH_PAGES, GIF_TRENDING_PAGES, LISTING_FEED, Table
from pawtally.sources.landing import land_json_lines, read_json_lines
from pawtally.sources.tables import read_table
from pawtally.sources.versioned import overwrite_table
from pawtally.workspace import output_folder, run_concurrently


def listing_json_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the listing feed as nested JSON Lines and read it back flattened, key columns first.

    No rows are dropped: duplicates are kept, and unparseable publication timestamps become null.
    """
    records = _round_trip_through_landing(
        spark, data_dir, output_folder(spark, out_dir), LISTING_FEED
    )
    return flatten(records).select(*LISTING_COLUMNS, "topic", "record_id")


def gif_records_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land both GIF feeds as JSON and archive every raw record in one directory per feed.

    The archive includes records that the loaders drop, and stores both raw and parsed timestamps.
    """
    out_dir = output_folder(spark, out_dir)

    def archive_feed(
        feed: str, table: Table, decode: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        pages = decode(
            _round_trip_through_landing(spark, data_dir, out_dir, table)
        ).drop("raw_content")
        topic = col("topic") if "topic" in table.types else lit(None).cast("string")
        records = explode_raw_records(drop_copies(pages, table.key)).select(
            lit(feed).alias("feed"),
            "page_id",
            "pos",
            topic.alias("topic"),
            "gif_id",
            "slug",
            "gif_url",
            "raw_time",
            parse_trending_time(col("raw_time")).alias("trending_datetime"),
        )
        return overwrite_table(records, f"{out_dir}/gif_records_archive/{feed}")

    return union_by_name(
        run_concurrently(
            spark,
            lambda: archive_feed("search", GIF_SEARCH_PAGES, decode_search_pages),
            lambda: archive_feed("trending", GIF_TRENDING_PAGES, decode_trending_pages),
        )
    )


def _round_trip_through_landing(
    spark: SparkSession, data_dir: str, out_dir: str, table: Table
) -> DataFrame:
    landing_dir = land_json_lines(
        read_table(spark, data_dir, table), f"{out_dir}/landing/{table.name}"
    )
    return read_json_lines(spark, landing_dir, table)
