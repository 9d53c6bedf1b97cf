"""GIF search across all records fetched by the collectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from pawtally.feeds.gifs import RECORD_ORDER, decode_search_pages, explode_raw_records
from pawtally.functions.text import ascii_lower
from pawtally.functions.times import parse_trending_time
from pawtally.operators.columns import with_column_evaluated_once
from pawtally.operators.ranking import filter_latest_days, paginate
from pawtally.operators.versions import latest_per_key
from pawtally.plans.searches.catalog import NEWEST_FIRST
from pawtally.presets import GifSearch
from pawtally.schemas import GIF_SEARCH_PAGES
from pawtally.sources.tables import read_table
from pawtally.workspace import materialize


def gif_search_results(
    spark: SparkSession, data_dir: str, search: GifSearch = GifSearch()
) -> DataFrame:
    """Return paginated cat and dog GIF search results, newest first, up to the offset limit.

    A GIF matches if its most recently fetched slug contains the term (case-insensitive), regardless
    of which search fetched it. All terms are processed in one pass. If there is no offset limit,
    all matches are returned.
    """
    matches = materialize(_find_matches(spark, data_dir, search))
    if search.max_offset is not None:
        with_limit = matches.withColumn("wanted", lit(search.max_offset))
        matches = filter_latest_days(
            with_limit, ["term"], "trending_datetime", "wanted"
        )
    ranked = paginate(
        matches, NEWEST_FIRST.sort_keys(), search.max_offset, group=["term"]
    )
    pos = col("place") % search.page_size
    return ranked.select(
        "term",
        (col("place") - pos).cast("int").alias("page_offset"),
        pos.cast("int").alias("pos"),
        "gif_id",
        "slug",
        "trending_datetime",
    )


def _find_matches(spark: SparkSession, data_dir: str, search: GifSearch) -> DataFrame:
    pages = read_table(spark, data_dir, GIF_SEARCH_PAGES).filter(
        (col("rating") == search.rating) & (col("lang") == search.lang)
    )
    records = explode_raw_records(decode_search_pages(pages)).filter(
        col("gif_id").isNotNull()
    )
    latest = latest_per_key(
        records.select("gif_id", "slug", "raw_time", *RECORD_ORDER),
        ["gif_id"],
        RECORD_ORDER,
    )
    terms = lit(list(search.species_by_topic)).cast("array<string>")
    matched_terms = F.filter(
        terms, lambda term: col("text").contains(ascii_lower(term))
    )
    return with_column_evaluated_once(latest, "text", ascii_lower("slug")).select(
        explode(matched_terms).alias("term"),
        "gif_id",
        "slug",
        parse_trending_time(col("raw_time")).alias("trending_datetime"),
    )
