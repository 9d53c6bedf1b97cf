"""Archive of the final tables, partitioned by week so reports read only the weeks they need."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    greatest,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from pawtally.functions.times import day_of
from pawtally.operators.columns import union_by_name
from pawtally.operators.skew import get_shuffle_partitions
from pawtally.operators.validation import reject_null_keys
from pawtally.operators.versions import latest_per_key
from pawtally.periods import Period
from pawtally.plans.reports.activity import combine_activity
from pawtally.plans.reports.daily import build_report
from pawtally.plans.staging.merges import STAGE_ORDER, searched_gifs
from pawtally.presets import REPORT_WEEK, SPECIES_BY_TOPIC
from pawtally.schemas import GIF_STAGE, GIF_STORE, LISTING_STAGE, LISTING_STORE
from pawtally.sources.report_files import read_report_csv, write_report_csv
from pawtally.sources.tables import read_table
from pawtally.sources.versioned import PartitionedTable, overwrite_table
from pawtally.workspace import materialize, output_folder, run_concurrently

WEEK = "week_start"

# Each source's final table and event-time column.
_SOURCES = {
    "listing": (LISTING_STORE, "date_published"),
    "gif": (GIF_STORE, "trending_datetime"),
}
_CHANGE_METRICS = ("rows_before", "inserted", "moved_in", "moved_out", "updated")


class WeeklyArchive(PartitionedTable):
    """One source's rows partitioned by week, with a separate partition for null timestamps.

    Weeks start on the same weekday as the main report, so that report reads a single partition.
    """

    def __init__(self, spark: SparkSession, out_dir: str, source: str) -> None:
        self.store, self._time = _SOURCES[source]
        folder = f"{out_dir}/weekly_archive/{source}"
        super().__init__(spark, folder, f"{self.store.ddl}, {WEEK} date", WEEK)

    def start_from(self, df: DataFrame) -> None:
        """Initialize the archive from a final table, unless it already exists."""
        if not self.exists():
            self.create(self._spread(self._with_week(df)))

    def read_period(self, period: Period) -> DataFrame:
        """Read the weekly partitions that overlap ``period``, without listing any others."""
        first_week = period.start - timedelta(
            (period.start - REPORT_WEEK.start).days % 7
        )
        offsets = range(0, (period.end - first_week).days, 7)
        return self.read_partitions(
            [str(first_week + timedelta(days)) for days in offsets]
        )

    def apply(self, staged: DataFrame) -> DataFrame:
        """Upsert staged rows, rewriting only changed partitions, and return change counts per week.

        A row with a corrected timestamp moves from its old week to its new one in the same update.
        """
        key, archived = list(self.store.key), self.read()
        latest = materialize(self._with_week(latest_per_key(staged, key, STAGE_ORDER)))
        # Scan only the key columns of the full archive to find the partitions with staged keys.
        in_matched_weeks = _is_in_weeks(
            _collect_weeks(archived.join(latest, key, "left_semi"))
        )
        existing = archived.filter(in_matched_weeks).select(
            *key, struct("*").alias("old")
        )
        is_changed = ~struct(*archived.columns).eqNullSafe(col("old"))
        changes = materialize(latest.join(existing, key, "left").filter(is_changed))

        change_counts = materialize(_count_weekly_changes(archived, changes))
        changed_weeks = _collect_weeks(
            change_counts.filter(greatest(*_CHANGE_METRICS[1:]) > 0)
        )
        if changed_weeks:
            unchanged = archived.filter(_is_in_weeks(changed_weeks)).join(
                changes, key, "left_anti"
            )
            merged = changes.select(archived.columns).unionByName(unchanged)
            self.replace_partitions(self._spread(merged), changed_weeks)
        return change_counts

    def volumes(self) -> DataFrame:
        """Return weekly ``rows_after`` and, as in the report, distinct timestamp counts per topic."""
        timestamp_counts = self.read().groupBy(self._time, WEEK, "species").count()
        topic_counts = (
            count(when(col("species") == species, col(self._time))).alias(
                f"{topic}_count"
            )
            for topic, species in SPECIES_BY_TOPIC.items()
        )
        return timestamp_counts.groupBy(WEEK).agg(
            F.sum("count").alias("rows_after"), *topic_counts
        )

    def _with_week(self, df: DataFrame) -> DataFrame:
        day = day_of(self._time)
        week = date_sub(day, pmod(datediff(day, lit(REPORT_WEEK.start)), lit(7)))
        return df.select(*self.store.columns, week.alias(WEEK))

    def _spread(self, df: DataFrame) -> DataFrame:
        """Range-partition into balanced tasks that each write few weeks, splitting large weeks."""
        sort_keys = [WEEK, *self.store.key]
        return df.repartitionByRange(
            get_shuffle_partitions(df), *sort_keys
        ).sortWithinPartitions(sort_keys)


def weekly_archive_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = REPORT_WEEK,
) -> DataFrame:
    """Upsert staged listings and GIFs into the weekly archive and return change metrics per week.

    The first run archives the final tables. For each source and week, ``rows_after`` equals
    ``rows_before + inserted + moved_in - moved_out``; ``updated`` counts rows that changed but
    stayed in the same week. Staged rows with a null key are quarantined. The daily report for
    ``period`` is then written from the archive.
    """
    out_dir = output_folder(spark, out_dir)
    staging = {
        "listing": read_table(spark, data_dir, LISTING_STAGE),
        "gif": searched_gifs(read_table(spark, data_dir, GIF_STAGE)),
    }

    def update_archive(source: str) -> DataFrame:
        archive = WeeklyArchive(spark, out_dir, source)
        archive.start_from(read_table(spark, data_dir, archive.store))
        accepted, rejected = reject_null_keys(staging[source], archive.store.key[0])
        overwrite_table(rejected, f"{archive.folder}_quarantine")
        weekly_metrics = union_by_name([archive.apply(accepted), archive.volumes()])
        totals = (
            zeroifnull(F.sum(name)).alias(name)
            for name in weekly_metrics.drop(WEEK).columns
        )
        return materialize(
            weekly_metrics.groupBy(lit(source).alias("source"), WEEK).agg(*totals)
        )

    metrics = union_by_name(
        run_concurrently(
            spark, *(partial(update_archive, source) for source in staging)
        )
    )
    write_report_from_archive(spark, out_dir, period)
    return metrics


def write_report_from_archive(
    spark: SparkSession, out_dir: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Write the daily report as CSV and return it, reading only the partitions for ``period``."""
    source_dfs = (
        WeeklyArchive(spark, out_dir, source).read_period(period) for source in _SOURCES
    )
    report = build_report(combine_activity(*source_dfs), period)
    return read_report_csv(spark, write_report_csv(report, f"{out_dir}/weekly_archive"))


def _count_weekly_changes(archived: DataFrame, changes: DataFrame) -> DataFrame:
    """Count archived rows and changes per week, classifying each change against its ``old`` row."""
    is_new = col("old").isNull()
    old_week = col(f"old.{WEEK}")
    is_same_week = old_week.eqNullSafe(col(WEEK))
    change_type = (
        when(is_new, "inserted").when(is_same_week, "updated").otherwise("moved_in")
    )
    events = (
        archived.select(WEEK, lit("rows_before").alias("event"))
        .union(changes.select(WEEK, change_type))
        .union(
            changes.filter(~is_new & ~is_same_week).select(old_week, lit("moved_out"))
        )
    )
    counts = (count_if(col("event") == name).alias(name) for name in _CHANGE_METRICS)
    return events.groupBy(WEEK).agg(*counts)


def _collect_weeks(df: DataFrame) -> list[str | None]:
    """Collect the distinct weeks to the driver. The result is bounded at one value per partition."""
    return [
        week for (week,) in df.select(col(WEEK).cast("string")).distinct().collect()
    ]


def _is_in_weeks(weeks: Sequence[str | None]) -> Column:
    matches_week = col(WEEK).cast("string").isin([week for week in weeks if week])
    return matches_week | col(WEEK).isNull() if None in weeks else matches_week
