"""Streaming ingestion of the feeds into the final tables.

Each stream applies different rules from its feed's batch load, so it writes to separate tables
under ``streams`` in the output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawtally.plans.ingest.gifs import GifSearchLoader, TrendingLoader
from pawtally.plans.ingest.listings import ListingLoader
from pawtally.plans.ingest.loader import Loader
from pawtally.plans.ingest.responses import ResponseLoader
from pawtally.presets import GifSearch, ListingRequest
from pawtally.streaming.runner import Pace, run_stream
from pawtally.workspace import output_folder


def stream_gif_search_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    search: GifSearch = GifSearch(max_offset=None, quota=None),
) -> DataFrame:
    """Clean, stage and merge GIF search pages as they land, and return the GIF store.

    By default there is no quota. A late-arriving page never overwrites newer data.
    """
    return ingest_feed_stream(
        GifSearchLoader(spark, data_dir, _streams_folder(spark, out_dir), search), pace
    )


def stream_gif_response_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    search: GifSearch = GifSearch(),
    responses_dir: str | None = None,
) -> DataFrame:
    """Load raw GIF search responses as their files land, and return the GIF store.

    File, quota and quarantine rules match `gif_response_import`, so a late-arriving file can
    retract pages loaded by earlier batches. Each file must be written atomically and is read once.
    """
    streams_dir = _streams_folder(spark, out_dir)
    return ingest_feed_stream(
        ResponseLoader(spark, data_dir, streams_dir, search, responses_dir), pace
    )


def stream_listing_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    request: ListingRequest = ListingRequest(published=None),
) -> DataFrame:
    """Validate, stage and merge adoptable listings of any date as they land; return the store.

    A late-arriving record never overwrites newer data.
    """
    return ingest_feed_stream(
        ListingLoader(spark, data_dir, _streams_folder(spark, out_dir), request), pace
    )


def stream_trending_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Clean and stage trending pages as they land, and merge their pet GIFs into the shared table.

    The audit log records the table size after each batch. A late-arriving page never overwrites
    newer data, and an existing GIF keeps its species.
    """
    return ingest_feed_stream(
        TrendingLoader(spark, data_dir, _streams_folder(spark, out_dir)), pace
    )


def ingest_feed_stream(loader: Loader, pace: Pace = Pace()) -> DataFrame:
    """Run a loader on a file stream of its feed and return its final table.

    If the settings have changed since the last run, the stream reprocesses all files.
    """
    loader.adopt_settings()
    stream_df = loader.stream_input(pace.files_per_batch)
    run_stream(
        stream_df,
        loader.load,
        loader.final,
        pace,
        loader.input_lookout(pace.files_per_batch),
    )
    return loader.table()


def _streams_folder(spark: SparkSession, out_dir: str | None) -> str:
    return f"{output_folder(spark, out_dir)}/streams"
