"""Incrementally update the weekly archive from staged rows, which may arrive out of order.

The archive contains only the store's columns, so it cannot distinguish a late, stale version of a
row from a correction. A separate keyed table tracks the latest staged row per key, and only that
row is applied.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from pawtally.operators.columns import union_by_name
from pawtally.operators.merge import merge_aggregates
from pawtally.operators.validation import reject_null_keys
from pawtally.operators.versions import latest_per_key
from pawtally.periods import Period
from pawtally.plans.staging.archive import WeeklyArchive, write_report_from_archive
from pawtally.plans.staging.merges import STAGE_ORDER, searched_gifs
from pawtally.presets import REPORT_WEEK
from pawtally.schemas import GIF_STAGE, LISTING_STAGE
from pawtally.sources.tables import read_table, stream_table
from pawtally.sources.versioned import AppendOnlyTable, KeyedTable
from pawtally.streaming.runner import Pace, run_stream
from pawtally.workspace import output_folder


def stream_weekly_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    period: Period = REPORT_WEEK,
) -> DataFrame:
    """Stream staged listings and GIFs into the weekly archive and return weekly counts.

    Each batch rewrites only the affected week partitions, then rebuilds the daily report for
    ``period`` from that period's weeks. Staged rows with a null key are quarantined. The result has
    the ``row_count`` and the distinct cat and dog timestamp counts per ``source`` and
    ``week_start``. It is independent of how staged rows are split into files and of arrival order.
    """
    folder = f"{output_folder(spark, out_dir)}/streams"
    streams = {
        "listing": stream_table(spark, data_dir, LISTING_STAGE, pace.files_per_batch),
        "gif": searched_gifs(
            stream_table(spark, data_dir, GIF_STAGE, pace.files_per_batch)
        ),
    }
    writers = [_ArchiveWriter(spark, data_dir, folder, source) for source in streams]

    def process_batch(batch_df: DataFrame) -> None:
        for writer in writers:
            writer.take_in(
                batch_df.dropna(subset=[writer.source]).select(f"{writer.source}.*")
            )
        write_report_from_archive(spark, folder, period)

    combined_df = union_by_name(
        [df.select(struct("*").alias(source)) for source, df in streams.items()]
    )
    run_stream(combined_df, process_batch, writers[0].newest, pace)
    return union_by_name([writer.volumes() for writer in writers])


class _ArchiveWriter:
    """Writes each batch to one source's archive before committing it to the latest-row table."""

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str, source: str
    ) -> None:
        self.source = source
        self.archive = WeeklyArchive(spark, folder, source)
        self.archive.start_from(read_table(spark, data_dir, self.archive.store))
        self._key = list(self.archive.store.key)
        self.arrived = AppendOnlyTable(
            spark, f"{self.archive.folder}_arrived", STAGE_ORDER
        )
        self.keyless = AppendOnlyTable(
            spark, f"{self.archive.folder}_quarantine", STAGE_ORDER
        )
        self.newest = KeyedTable(spark, f"{self.archive.folder}_newest", self._key)

    def take_in(self, staged_df: DataFrame) -> None:
        for table, df in zip(
            (self.arrived, self.keyless), reject_null_keys(staged_df, self._key[0])
        ):
            table.append(df)
        self._catch_up()
        self.arrived.compact()
        self.keyless.compact()

    def volumes(self) -> DataFrame:
        weekly_df = self.archive.volumes().withColumnRenamed("rows_after", "row_count")
        return weekly_df.select(lit(self.source).alias("source"), "*")

    def _catch_up(self) -> None:
        last_merged = self.newest.version()
        last_load = self.arrived.last_load()
        if last_merged == last_load:
            return
        pending_df = self.arrived.read(after=last_merged)
        keep_latest = partial(latest_per_key, key=self._key, order=STAGE_ORDER)
        self.newest.update(
            last_load,
            lambda df: merge_aggregates(df, pending_df, self._key, keep_latest),
            pending_df,
            lambda _, after_df: self.archive.apply(
                after_df.join(pending_df, self._key, "left_semi")
            ),
            self.arrived.size_in_bytes(last_merged),
        )
