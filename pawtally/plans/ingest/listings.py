"""Ingestion jobs for the listing feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, struct, to_json, xxhash64

from pawtally.feeds.listings import (
    LISTING_COLUMNS,
    RECORD_ORDER,
    STAGED_COLUMNS,
    validate_and_materialize_listings,
)
from pawtally.functions.geo import great_circle_miles, is_valid_coordinate
from pawtally.operators.versions import drop_copies
from pawtally.plans.ingest.loader import Loader
from pawtally.plans.searches.listings import SEARCHED_COLUMNS, match_searches
from pawtally.presets import ListingRequest
from pawtally.schemas import (
    LISTING_FEED,
    LISTING_SEARCHES,
    LISTING_STAGE,
    LISTING_STORE,
)
from pawtally.sources.deliveries import FileLog
from pawtally.sources.landing import LINE, damaged_lines, filter_well_formed_rows
from pawtally.sources.tables import read_table
from pawtally.sources.versioned import AppendOnlyTable
from pawtally.workspace import output_folder, run_concurrently, scratch_scope


class _RecordLoader(Loader):
    """Base loader that validates listings once and stages the valid ones selected by `wanted`."""

    feed = LISTING_FEED
    store = LISTING_STORE
    identity = LISTING_FEED.key
    order = RECORD_ORDER
    # Extra feed columns that `wanted` needs for filtering. They are not staged.
    wanted_by: tuple[str, ...] = ()

    def wanted(self, valid_df: DataFrame) -> DataFrame:
        """Return the valid records to stage. The result may contain duplicates."""
        return valid_df

    def stage(self, requested_df: DataFrame) -> None:
        valid_df, rejected_df = validate_and_materialize_listings(
            requested_df, self.wanted_by
        )
        staged_df = self.wanted(valid_df).select(*STAGED_COLUMNS)
        run_concurrently(
            self.spark,
            lambda: self.staging.append(drop_copies(staged_df, self.identity)),
            lambda: self.rejects.append(drop_copies(rejected_df, self.identity)),
        )


class ListingLoader(_RecordLoader):
    """Loads listings into the listing store under their requested topic."""

    name = "listings"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        request: ListingRequest = ListingRequest(),
    ) -> None:
        super().__init__(spark, data_dir, out_dir)
        self.request = request

    def settings(self) -> str:
        return repr(self.request)

    def requested(self, raw_df: DataFrame) -> DataFrame:
        return filter_requested_records(raw_df, self.request)

    def wanted(self, valid_df: DataFrame) -> DataFrame:
        return filter_by_publish_period(valid_df, self.request)


class SavedSearchLoader(_RecordLoader):
    """Loads listings that match any saved search, using the animal type as the topic."""

    name = "saved_searches"
    wanted_by = SEARCHED_COLUMNS

    def settings(self) -> str:
        digest = bit_xor(xxhash64(to_json(struct("*"))))
        return str(self._searches().agg(digest).first()[0])

    def wanted(self, valid_df: DataFrame) -> DataFrame:
        return match_searches(valid_df, self._searches()).withColumn(
            "topic", col("animal_type")
        )

    def _searches(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, LISTING_SEARCHES)


def filter_requested_records(raw_df: DataFrame, request: ListingRequest) -> DataFrame:
    """Filter feed records by the requested topics, status, page limit and area."""
    records_df = raw_df.filter(
        col("topic").isin(*request.topics) & (col("status") == request.status)
    )
    if request.max_pages is not None:
        records_df = records_df.filter(col("page_no") <= request.max_pages)
    if request.area is None:
        return records_df
    lat, lon = col("lat"), col("lon")
    distance = great_circle_miles(
        lit(request.area.lat), lit(request.area.lon), lat, lon
    )
    return records_df.filter(
        is_valid_coordinate(lat, lon) & (distance <= request.area.miles)
    )


def filter_by_publish_period(valid_df: DataFrame, request: ListingRequest) -> DataFrame:
    period = request.published
    return valid_df.filter(period.contains("date_published")) if period else valid_df


def listing_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request: ListingRequest = ListingRequest(),
) -> DataFrame:
    """Load adoptable cats and dogs for the collection period and return the listing store.

    The most recently fetched record for a listing overwrites its entire row, including with nulls.
    """
    return ListingLoader(spark, data_dir, out_dir, request).run()


def saved_search_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load listings that match the saved searches and return the listing store.

    Each record is staged once, even if several searches match its type, status, dates and location.
    A listing's latest matching record is retained even if a newer record no longer matches.
    """
    return SavedSearchLoader(spark, data_dir, out_dir).run()


def listing_stage_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append existing staged listings and all valid feed records to a single staging table.

    New files from each source are appended as a separate load. ``origin`` and ``row_id`` record
    each row's lineage and serve as the deduplication key, making repeated loads idempotent.
    """
    job_dir = f"{output_folder(spark, out_dir)}/listing_stage_append"
    file_log = FileLog(spark, f"{job_dir}/files")
    staging = AppendOnlyTable(spark, f"{job_dir}/staging", ["row_id", "origin"])
    quarantine = AppendOnlyTable(spark, f"{job_dir}/quarantine", LISTING_FEED.key)
    malformed_lines = AppendOnlyTable(
        spark, f"{job_dir}/damaged_lines", ["file", "raw_line"]
    )

    def append_staged_records(existing_df: DataFrame) -> None:
        staging.append(_with_lineage(existing_df, "stage", "stage_id", "batch_id"))

    def append_feed_records(raw_df: DataFrame) -> None:
        if LINE in raw_df.columns:
            malformed_lines.append(damaged_lines(raw_df))
        valid_df, rejected_df = validate_and_materialize_listings(
            filter_well_formed_rows(raw_df)
        )
        records_df = _with_lineage(valid_df, "feed", "record_id", "pull_id")
        run_concurrently(
            spark,
            lambda: staging.append(drop_copies(records_df, ["row_id"])),
            lambda: quarantine.append(drop_copies(rejected_df, LISTING_FEED.key)),
        )

    with scratch_scope():
        file_log.load_new_files(data_dir, LISTING_STAGE, append_staged_records)
        file_log.load_new_files(data_dir, LISTING_FEED, append_feed_records)
    for table in (staging, quarantine, malformed_lines):
        table.compact()
    return staging.read()


def _with_lineage(
    df: DataFrame, origin: str, row_id_col: str, batch_id_col: str
) -> DataFrame:
    return df.select(
        lit(origin).alias("origin"),
        col(row_id_col).alias("row_id"),
        col(batch_id_col).alias("batch_id"),
        "topic",
        *LISTING_COLUMNS,
    )
