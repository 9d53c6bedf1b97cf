"""Track trending sessions and search matches using a log of the GIF IDs on each page."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from pawtally.feeds.gifs import (
    decode_search_pages,
    decode_trending_pages,
    gif_ids_on_page,
)
from pawtally.functions.times import day_of
from pawtally.operators.merge import merge_aggregates, upsert
from pawtally.operators.skew import join_lookup
from pawtally.operators.spells import build_partial_sessions, unite_spells
from pawtally.operators.timeline import locate_among_events
from pawtally.operators.versions import drop_copies
from pawtally.periods import Period
from pawtally.schemas import GIF_SEARCH_PAGES, GIF_TRENDING_PAGES
from pawtally.sources.tables import stream_table
from pawtally.sources.versioned import AppendOnlyTable, MergedTable
from pawtally.streaming.runner import Pace, stream_into_table
from pawtally.workspace import materialize, output_folder

# The maximum gap within a session, and the maximum time between a search hit and a trending page.
SESSION_GAP = timedelta(days=1)
MATCH_WINDOW = timedelta(days=1)

_PAGE_KEY = ("fetched_at", "page_id", "feed")


def stream_trending_spells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Sessionize each GIF's appearances in the trending feed; a gap of over a day ends a session.

    Open sessions are included. A late-arriving page can merge two sessions into one.
    """
    stream_df = stream_table(spark, data_dir, GIF_TRENDING_PAGES, pace.files_per_batch)
    pages = _extract_page_gif_ids(decode_trending_pages(stream_df), "trending")
    folder = f"{output_folder(spark, out_dir)}/trending_spells"
    log = _open_page_log(spark, folder)
    sessions = MergedTable(
        f"{folder}/spells",
        log,
        _merge_sessions,
        ["gif_id"],
        _explode_gif_ids,
        ["first_seen"],
    )
    return stream_into_table(pages, _deduplicate_pages, sessions, pace)


def stream_search_trending_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Find search hits that appeared in the trending feed within a day of their fetch time.

    Each result includes the number of matching trending pages and the fetch time of the earliest.
    """
    search_df = stream_table(spark, data_dir, GIF_SEARCH_PAGES, pace.files_per_batch)
    trending_df = stream_table(
        spark, data_dir, GIF_TRENDING_PAGES, pace.files_per_batch
    )
    pages = _extract_page_gif_ids(
        decode_search_pages(search_df, ["id"]), "search"
    ).union(_extract_page_gif_ids(decode_trending_pages(trending_df), "trending"))
    folder = f"{output_folder(spark, out_dir)}/search_trending_matches"
    log = _open_page_log(spark, folder)
    refresh = partial(_refresh_matches, log)
    matches = MergedTable(
        f"{folder}/matches", log, refresh, ["gif_id"], _explode_gif_ids, ["page_id"]
    )
    return stream_into_table(pages, _deduplicate_pages, matches, pace)


def _extract_page_gif_ids(decoded_df: DataFrame, feed: str) -> DataFrame:
    return decoded_df.select(
        "fetched_at",
        "page_id",
        lit(feed).alias("feed"),
        "topic",
        gif_ids_on_page().alias("ids"),
    )


def _open_page_log(spark: SparkSession, folder: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{folder}/pages", _PAGE_KEY)


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    return drop_copies(pages, _PAGE_KEY)


def _explode_gif_ids(pages: DataFrame) -> DataFrame:
    return pages.withColumn("gif_id", explode("ids")).drop("ids")


def _merge_sessions(spells: DataFrame | None, new_pages: DataFrame) -> DataFrame:
    merge = partial(unite_spells, key=["gif_id"], gap=SESSION_GAP)
    new_sessions_df = build_partial_sessions(
        _explode_gif_ids(new_pages), ["gif_id"], "fetched_at", SESSION_GAP
    )
    return merge_aggregates(spells, new_sessions_df, ["gif_id"], merge)


def _refresh_matches(
    log: AppendOnlyTable, matches: DataFrame | None, new_pages: DataFrame
) -> DataFrame:
    """Recompute matches from the log for only the GIFs and days that the new pages can affect."""
    if matches is None:
        return _match_hits_to_trending(_explode_gif_ids(new_pages))

    day = day_of("fetched_at")
    first_day, last_day = new_pages.agg(F.min(day), F.max(day)).first()
    # A new page affects hits up to one match window away, and their counts need one more window.
    padding_days = (2 * MATCH_WINDOW).days
    scan_period = Period(first_day, last_day).widened(
        before=padding_days, after=padding_days + 1
    )
    affected_ids_df = _explode_gif_ids(new_pages).select("gif_id").distinct()
    events_df = _explode_gif_ids(log.read().filter(scan_period.contains("fetched_at")))
    updates_df = materialize(
        _match_hits_to_trending(
            join_lookup(events_df, affected_ids_df, ["gif_id"], "left_semi")
        )
    )
    # True counts never decrease, so keep the higher one if the scan missed part of a hit's window.
    return upsert(matches, updates_df, ["page_id", "gif_id"], ["trending_pages"])


def _match_hits_to_trending(events_df: DataFrame) -> DataFrame:
    day = day_of("fetched_at")
    search_df = events_df.filter(col("feed") == "search").withColumn("day", day)
    trending_df = events_df.filter(col("feed") == "trending")

    # Prefilter by day: most hits are far from any day their GIF trended and need no exact count.
    window_days = sequence(day - MATCH_WINDOW.days, day + MATCH_WINDOW.days)
    candidates_df = trending_df.select(
        "gif_id", explode(window_days).alias("day")
    ).distinct()
    hits_df = join_lookup(
        search_df, candidates_df, ["gif_id", "day"], "left_semi"
    ).drop("feed", "day")

    exclusive_end = MATCH_WINDOW + timedelta.resolution
    bounds_df = locate_among_events(
        hits_df,
        trending_df,
        ["gif_id"],
        "fetched_at",
        start=-MATCH_WINDOW,
        end=exclusive_end,
    )
    return bounds_df.select(
        "page_id",
        "gif_id",
        "topic",
        (col("end.earlier") - col("start.earlier")).alias("trending_pages"),
        col("start.next_event").alias("first_trending_at"),
    ).filter(col("trending_pages") > 0)
