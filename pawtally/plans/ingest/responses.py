"""Ingestion of raw GIF search response files, with a load status report for every file."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, greatest, isnull, lit, when

from pawtally.feeds.gifs import PAGE_COLUMNS, split_validated_records, validate_pages
from pawtally.operators.columns import union_by_name
from pawtally.operators.versions import drop_copies, latest_per_key
from pawtally.plans.ingest.gifs import GifSearchLoader, is_requested, pages_within_quota
from pawtally.presets import GifSearch
from pawtally.sources.file_trees import FileTree
from pawtally.sources.responses import (
    REQUEST_TYPES,
    to_search_pages,
    list_responses,
    note_arrivals,
    read_response_contents,
    stream_responses,
)
from pawtally.sources.versioned import overwrite_table
from pawtally.workspace import materialize, run_concurrently, scratch_scope

_FILE_KEY = ["modified_at", "file"]


class ResponseLoader(GifSearchLoader):
    """A `GifSearchLoader` that reads response files and tags records with their source ``file``.

    Every file, requested or not, is parsed once and logged in ``receipts``. Files with no data
    array, or whose path does not identify a request, also go to ``quarantine/files``. In streaming
    mode, discovered files are tracked in ``arrivals``.
    """

    name = "gif_responses"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        search: GifSearch = GifSearch(),
        responses_dir: str | None = None,
    ) -> None:
        super().__init__(spark, data_dir, out_dir, search)
        self.responses_dir = responses_dir or f"{data_dir}/{self.name}"
        self.receipts = self.open_log("receipts", _FILE_KEY)
        self.failures = self.open_log("quarantine/files", _FILE_KEY)

    def load_new_input(self) -> None:
        def load_files(files_df: DataFrame) -> None:
            self.load(
                to_search_pages(read_response_contents(files_df, self.responses_dir))
            )

        with scratch_scope():
            self.files.load_new_contents(
                list_responses(self.spark, self.responses_dir), load_files
            )

    def input_lookout(self, files_per_batch: int | None) -> Callable[[], None] | None:
        if not self._arrivals:
            return None
        return partial(
            note_arrivals,
            self.spark,
            self.responses_dir,
            self._arrivals,
            files_per_batch,
        )

    def stream_input(self, files_per_batch: int | None) -> DataFrame:
        if poll_for_files := self.input_lookout(files_per_batch):
            poll_for_files()
        files_df = stream_responses(
            self.spark, self.responses_dir, files_per_batch, self._arrivals
        )
        return to_search_pages(files_df)

    @cached_property
    def _arrivals(self) -> str | None:
        is_reachable = FileTree.at(self.spark, self.responses_dir).is_reachable()
        return f"{self.folder}/arrivals" if is_reachable else None

    def requested(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.withColumn("is_wanted", is_requested(self.search))

    def stage(self, requested_df: DataFrame) -> None:
        has_invalid_path = greatest(*map(isnull, REQUEST_TYPES))
        reason = when(has_invalid_path, "bad_path").when(
            isnull("records"), col("failure")
        )
        pre_validation_cols = {"reason": reason, "record_count": array_size("records")}
        validated_df = materialize(
            validate_pages(self.decode(requested_df).withColumns(pre_validation_cols))
        )
        has_failed = col("reason").isNotNull()

        pages_df = validated_df.filter(col("is_wanted") & ~has_failed)
        split_records = split_validated_records(
            self.pages_to_stage(drop_copies(pages_df, self.feed.key)), "file"
        )
        rejected_df = drop_copies(
            split_validated_records(pages_df, "file").rejected, self.identity
        )
        metadata_cols = [*_FILE_KEY, *PAGE_COLUMNS, "reason"]
        metric_cols = ["body_bytes", "accepted_count", "record_count"]
        run_concurrently(
            self.spark,
            lambda: self.staging.append(split_records.accepted),
            lambda: self.rejects.append(rejected_df),
            lambda: self.failures.append(
                validated_df.filter(has_failed).select(*metadata_cols, "raw_content")
            ),
            lambda: self.receipts.append(
                validated_df.select(*metadata_cols, "is_wanted", *metric_cols)
            ),
        )

    def account(self) -> DataFrame:
        """Return each file's current load status and counts, which late pages can still change."""
        files_df = latest_per_key(self.receipts.read(), ["file"], ["modified_at"])
        is_valid = col("reason").isNull()
        pages_df = files_df.filter(is_valid & col("is_wanted")).select(
            *PAGE_COLUMNS, "accepted_count"
        )
        metric_dfs = {
            "is_used": pages_within_quota(pages_df.distinct(), self.search),
            "staged_rows": self.staged(),
            "winning_rows": self.final.read().filter(col("page_id").isNotNull()),
        }
        page_metrics_df = (
            union_by_name(
                df.select("page_id", lit(1).alias(name))
                for name, df in metric_dfs.items()
            )
            .groupBy("page_id")
            .agg(*(count(name).alias(name) for name in metric_dfs))
        )
        outcome = (
            when(~is_valid, "failed")
            .when(~col("is_wanted"), "unwanted")
            .when(col("is_used") > 0, "loaded")
            .otherwise("over_quota")
        )
        return files_df.join(page_metrics_df, "page_id", "left").select(
            *PAGE_COLUMNS,
            "body_bytes",
            outcome.alias("outcome"),
            when(is_valid, col("record_count"))
            .otherwise(0)
            .cast("long")
            .alias("record_count"),
            *(
                when(outcome == "loaded", col(name)).otherwise(0).alias(name)
                for name in ("staged_rows", "winning_rows")
            ),
            "file",
        )


def gif_response_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    search: GifSearch = GifSearch(),
    responses_dir: str | None = None,
) -> DataFrame:
    """Load GIF search responses, one per file, into the GIF store and return each file's status.

    Files are read from ``responses_dir`` (default: ``<data_dir>/gif_responses``), and each path
    encodes its request. A file's ``outcome`` is ``failed``, ``unwanted`` (not a requested search),
    ``over_quota`` or ``loaded``. Of its ``record_count`` records, ``staged_rows`` were staged and
    ``winning_rows`` are currently in the final table. Subsequent runs read only new files.
    """
    loader = ResponseLoader(spark, data_dir, out_dir, search, responses_dir)
    loader.run()
    return overwrite_table(loader.account(), f"{loader.folder}/account").drop("file")
