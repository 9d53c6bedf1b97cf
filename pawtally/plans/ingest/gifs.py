"""Ingest jobs for the GIF search and trending feeds."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, zeroifnull

from pawtally.feeds.gifs import (
    PAGE_ORDER,
    RECORD_KEY,
    RECORD_ORDER,
    split_validated_records,
    decode_search_pages,
    decode_trending_pages,
    get_failed_pages,
    validate_pages,
)
from pawtally.functions.text import matches_any, map_labels
from pawtally.functions.times import day_of
from pawtally.operators.columns import union_by_name
from pawtally.operators.ranking import limit_pages_to_quota
from pawtally.operators.skew import join_lookup
from pawtally.operators.validation import NO_ERRORS
from pawtally.operators.versions import drop_copies, earliest_per_key
from pawtally.plans.ingest.loader import Loader
from pawtally.presets import EXCLUDE_RULES, TRENDING_TOPIC, GifSearch
from pawtally.schemas import (
    GIF_SEARCH_PAGES,
    GIF_STORE,
    GIF_TRENDING_PAGES,
    TRENDING_STORE,
)
from pawtally.sources.tables import read_table
from pawtally.workspace import materialize, run_concurrently

_RUN_KEY = ("run_id", "topic")


class _PageLoader(Loader):
    """Stages records from GIF pages, quarantining failed pages without stopping the load."""

    identity = RECORD_KEY
    order = RECORD_ORDER
    # Cluster by time: GIF IDs are random, but the GIFs that a batch refetches tend to be recent.
    filed_by = ("trending_datetime",)

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, out_dir)
        self.failures = self.open_log("quarantine/pages", self.feed.key)

    @abstractmethod
    def decode(self, pages: DataFrame) -> DataFrame:
        """Decode the pages, adding ``records`` and ``failure`` columns."""

    def pages_to_stage(self, validated: DataFrame) -> DataFrame:
        return validated

    def stage(self, requested: DataFrame) -> None:
        # Deduplicate after decoding to avoid shuffling the raw bodies of valid pages.
        validated = materialize(
            drop_copies(validate_pages(self.decode(requested)), self.feed.key)
        )
        accepted = split_validated_records(self.pages_to_stage(validated)).accepted
        run_concurrently(
            self.spark,
            lambda: self.staging.append(accepted),
            lambda: self.rejects.append(split_validated_records(validated).rejected),
            lambda: self.failures.append(get_failed_pages(validated)),
        )


class GifSearchLoader(_PageLoader):
    """Loads search results into the GIF store, tagged with the species that was searched for.

    A late-arriving page from earlier in a run can push already staged pages over the run's quota.
    Those pages are logged in the ``withdrawn`` table and their records are retracted from the
    target table, so the result always matches a single full load of all pages.
    """

    name = "gif_search"
    feed = GIF_SEARCH_PAGES
    store = GIF_STORE

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        search: GifSearch = GifSearch(),
    ) -> None:
        super().__init__(spark, data_dir, out_dir)
        self.search = search
        self.withdrawn = self.open_log("withdrawn", self.feed.key)

    def settings(self) -> str:
        return repr(self.search)

    def requested(self, landed: DataFrame) -> DataFrame:
        return landed.filter(is_requested(self.search))

    def decode(self, pages: DataFrame) -> DataFrame:
        return decode_search_pages(pages)

    def pages_to_stage(self, validated: DataFrame) -> DataFrame:
        if self.search.quota is None or not self.staging.last_load():
            return pages_within_quota(validated, self.search)
        staged_pages = self._staged_pages_of(validated)
        within_quota = pages_within_quota(
            validated.select(staged_pages.columns).union(staged_pages).distinct(),
            self.search,
        )
        return validated.join(materialize(within_quota), "page_id", "left_semi")

    def withdraw(self, waiting: DataFrame, version: int) -> DataFrame | None:
        if self.search.quota is None:
            return None
        pages = self._staged_pages_of(waiting)
        over_quota = pages.join(
            pages_within_quota(pages, self.search), "page_id", "left_anti"
        )
        self.withdrawn.append(
            materialize(over_quota.withColumn("version", lit(version)))
        )
        retracted = self.withdrawn.read().filter(col("version") == version)
        if retracted.isEmpty():
            return None
        return self.staging.read_around(retracted, "page_id").join(
            retracted, "page_id", "left_semi"
        )

    def staged(self) -> DataFrame:
        if not self.withdrawn.last_load():
            return self.staging.read()
        return self.staging.read().join(self.withdrawn.read(), "page_id", "left_anti")

    def _staged_pages_of(self, runs: DataFrame) -> DataFrame:
        """Return the accepted record count of every page ever staged for these runs.

        New pages can only move a run's quota cutoff earlier, so pages past it never qualify again.
        """
        records = self.staging.read_around(runs, "run_id")
        pages = records.groupBy(*_RUN_KEY, *PAGE_ORDER).agg(
            count("*").alias("accepted_count")
        )
        return join_lookup(
            pages, runs.select(*_RUN_KEY).distinct(), _RUN_KEY, "left_semi"
        )

    def as_changes(self, staged: DataFrame) -> DataFrame:
        return staged.withColumn(
            "species", map_labels("topic", self.search.species_by_topic)
        )

    def stored_topic(self) -> Column:
        return map_labels("species", self.search.topic_by_species)


class TrendingLoader(_PageLoader):
    """Stages all trending GIFs and upserts those matching a pet keyword into the shared table."""

    name = "gif_trending"
    feed = GIF_TRENDING_PAGES
    store = TRENDING_STORE
    keep = ("species",)
    rules = EXCLUDE_RULES

    def decode(self, pages: DataFrame) -> DataFrame:
        return decode_trending_pages(pages)

    def as_changes(self, staged: DataFrame) -> DataFrame:
        pet_gifs = staged.filter(matches_any(col("slug"), self.rules))
        return pet_gifs.withColumn("species", lit(None).cast("string"))

    def stored_topic(self) -> Column:
        return lit(TRENDING_TOPIC)


def gif_search_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    search: GifSearch = GifSearch(),
) -> DataFrame:
    """Load the cat and dog GIF searches, up to each run's quota, and return the GIF store.

    The most recently fetched record for each GIF is upserted. A GIF returned by both searches
    is stored under both species.
    """
    return GifSearchLoader(spark, data_dir, out_dir, search).run()


def trending_gif_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert pet GIFs from the trending feed into the shared GIF table and return the table.

    The feed has no species field, so inserted rows get a null species and updated rows keep theirs.
    """
    return TrendingLoader(spark, data_dir, out_dir).run()


def gif_run_audit(
    spark: SparkSession, data_dir: str, search: GifSearch = GifSearch()
) -> DataFrame:
    """Report the pages used and rows added by each collector run, without loading them.

    Failed and empty pages count as used. A GIF that is new to the store is attributed to the run
    that staged it first.
    """
    pages = read_loadable_pages(spark, data_dir, search)

    species = map_labels("topic", search.species_by_topic).alias("species")
    staged = pages.select(
        explode("gif_ids").alias("gif_id"), species, *_RUN_KEY, *PAGE_ORDER
    )
    first_staged = earliest_per_key(staged, GIF_STORE.key, PAGE_ORDER)
    new_gifs = first_staged.join(
        read_table(spark, data_dir, GIF_STORE), list(GIF_STORE.key), "anti"
    )

    return (
        union_by_name(
            [
                pages.select(*_RUN_KEY, "accepted_count"),
                new_gifs.select(*_RUN_KEY, "gif_id"),
            ]
        )
        .groupBy(*_RUN_KEY)
        .agg(
            count("accepted_count").alias("pages_used"),
            F.sum("accepted_count").alias("stage_added"),
            count("gif_id").alias("final_added"),
        )
    )


def gif_quota_waste(
    spark: SparkSession, data_dir: str, search: GifSearch = GifSearch()
) -> DataFrame:
    """Count the pages and valid records fetched after a run met its quota, per topic and day.

    These are never loaded, which means either the collector stops too late or the quota is too low.
    """
    pages = _accepted_ids_per_page(spark, data_dir, search)
    within_quota = pages_within_quota(pages, search).withColumnRenamed(
        "accepted_count", "used_count"
    )
    return (
        union_by_name([pages, within_quota])
        .groupBy("topic", day_of("fetched_at").alias("fetch_day"))
        .agg(
            count("accepted_count").alias("pages"),
            (count("accepted_count") - count("used_count")).alias("unused_pages"),
            (F.sum("accepted_count") - zeroifnull(F.sum("used_count"))).alias(
                "unused_records"
            ),
        )
    )


def read_loadable_pages(
    spark: SparkSession, data_dir: str, search: GifSearch
) -> DataFrame:
    """Return the pages that a full load would use, with the ``gif_ids`` it would stage."""
    return pages_within_quota(_accepted_ids_per_page(spark, data_dir, search), search)


def _accepted_ids_per_page(
    spark: SparkSession, data_dir: str, search: GifSearch
) -> DataFrame:
    """Return the deduplicated requested pages with the ``gif_ids`` of their valid records."""
    requested = read_table(spark, data_dir, GIF_SEARCH_PAGES).filter(
        is_requested(search)
    )
    validated = validate_pages(decode_search_pages(requested))
    accepted_ids = F.filter("records", lambda record: record["reasons"] == NO_ERRORS)[
        "gif_id"
    ]
    pages = validated.select(
        *_RUN_KEY, *PAGE_ORDER, "accepted_count", accepted_ids.alias("gif_ids")
    )
    return materialize(pages.distinct())


def is_requested(search: GifSearch) -> Column:
    """Check whether a page matches a configured search and is within the offset limit."""
    matches_search = (
        col("topic").isin(*search.species_by_topic)
        & (col("rating") == search.rating)
        & (col("lang") == search.lang)
    )
    if search.max_offset is None:
        return matches_search
    return matches_search & (col("page_offset") < search.max_offset)


def pages_within_quota(pages: DataFrame, search: GifSearch) -> DataFrame:
    """Filter distinct pages to those within their run's quota, based on ``accepted_count``."""
    if search.quota is None:
        return pages
    return limit_pages_to_quota(
        pages, _RUN_KEY, PAGE_ORDER, "accepted_count", search.quota
    )
