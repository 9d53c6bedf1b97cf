"""Incrementally update the daily report as staged rows arrive.

A staged row can move a listing or GIF to another day, and the report counts distinct timestamps,
so the counts are not additive. Changes propagate incrementally through three tables:

* ``activity``: the species and timestamp of every listing and GIF;
* ``moments``: the number of activity rows per timestamp;
* ``day_changes``: each batch's net change to the distinct timestamp count per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pawtally.functions.times import day_of
from pawtally.operators.merge import (
    merge_aggregates,
    net_changes,
    upsert,
    with_null_order_columns,
)
from pawtally.periods import Period
from pawtally.plans.reports.daily import build_report_from_counts
from pawtally.plans.staging.merges import STAGE_ORDER, searched_gifs
from pawtally.presets import LONG_RANGE
from pawtally.schemas import GIF_STAGE, GIF_STORE, LISTING_STAGE, LISTING_STORE
from pawtally.sources.report_files import read_report_csv, report_path, write_report_csv
from pawtally.sources.tables import read_table, stream_table, table_size_bytes
from pawtally.sources.versioned import AppendOnlyTable, KeyedTable
from pawtally.streaming.runner import Pace, run_stream
from pawtally.workspace import materialize, output_folder

_STORES = (LISTING_STORE, GIF_STORE)
_ACTIVITY_KEY = ("record_key", "source", "filed_under")
_DAILY_COUNT_KEY = ("day", "source", "species")
_TIMESTAMP_COUNT_KEY = ("moment", *_DAILY_COUNT_KEY)


def stream_daily_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    period: Period = LONG_RANGE,
) -> DataFrame:
    """Rewrite the daily report after each batch of staged listings and GIFs, and return it.

    A corrected row's previous contribution is retracted. Daily counts are never fully recomputed.
    """
    folder = f"{output_folder(spark, out_dir)}/stream_daily_report"
    aggregator = _DailyCountAggregator(spark, data_dir, folder)

    def process_batch(batch_df: DataFrame) -> None:
        aggregator.take_in(batch_df)
        counts_df = aggregator.day_changes.read().withColumnRenamed("change", "count")
        write_report_csv(build_report_from_counts(counts_df, period), folder)

    staged_df = _build_keyed_activity(
        stream_table(spark, data_dir, LISTING_STAGE, pace.files_per_batch),
        searched_gifs(stream_table(spark, data_dir, GIF_STAGE, pace.files_per_batch)),
        *STAGE_ORDER,
    )
    run_stream(staged_df, process_batch, aggregator.activity, pace)
    return read_report_csv(spark, report_path(folder))


class _DailyCountAggregator:
    """Maintains the report's state tables. Each commits a version before its upstream table."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str) -> None:
        self._spark, self._data_dir = spark, data_dir
        self.arrived = AppendOnlyTable(
            spark, f"{folder}/arrived", [*STAGE_ORDER, "source"]
        )
        self.activity = KeyedTable(
            spark, f"{folder}/activity", _ACTIVITY_KEY, order=["moment"]
        )
        self.moments = KeyedTable(spark, f"{folder}/moments", _TIMESTAMP_COUNT_KEY)
        self.day_changes = AppendOnlyTable(
            spark, f"{folder}/day_changes", ["version", *_DAILY_COUNT_KEY]
        )

    def take_in(self, batch_df: DataFrame) -> None:
        # Complete any interrupted update under its original version before starting another.
        self._catch_up()
        self.arrived.append(batch_df)
        self._catch_up()
        self.arrived.compact()
        self.day_changes.compact()

    def _catch_up(self) -> None:
        last_merged = self.activity.version()
        last_load = self.arrived.last_load()
        if last_merged == last_load:
            return
        pending_df = self.arrived.read(after=last_merged)

        def merge(current_df: DataFrame | None) -> DataFrame:
            if current_df is None:
                store_dfs = (
                    read_table(self._spark, self._data_dir, store) for store in _STORES
                )
                current_df = with_null_order_columns(
                    _build_keyed_activity(*store_dfs), pending_df, STAGE_ORDER
                )
            return upsert(current_df, pending_df, _ACTIVITY_KEY, STAGE_ORDER)

        self.activity.update(
            last_load, merge, pending_df, self._count_moments, self._added_bytes()
        )

    def _added_bytes(self) -> int:
        last_merged = self.activity.version()
        stores = () if last_merged else _STORES
        store_bytes = sum(
            table_size_bytes(self._spark, self._data_dir, store) for store in stores
        )
        return store_bytes + self.arrived.size_in_bytes(last_merged)

    def _count_moments(self, before_df: DataFrame | None, after_df: DataFrame) -> None:
        deltas_df = materialize(
            net_changes(before_df, after_df, _TIMESTAMP_COUNT_KEY)
            .dropna()
            .toDF(*_TIMESTAMP_COUNT_KEY, "rows")
        )

        def sum_counts(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(*_TIMESTAMP_COUNT_KEY)
                .agg(F.sum("rows").alias("rows"))
                .filter(col("rows") > 0)
            )

        self.moments.update(
            self.arrived.last_load(),
            lambda counts_df: merge_aggregates(
                counts_df, deltas_df, _TIMESTAMP_COUNT_KEY, sum_counts
            ),
            deltas_df,
            self._count_days,
            self._added_bytes(),
        )

    def _count_days(self, before_df: DataFrame | None, after_df: DataFrame) -> None:
        deltas_df = net_changes(before_df, after_df, _DAILY_COUNT_KEY)
        self.day_changes.append(
            deltas_df.withColumn("version", lit(self.arrived.last_load()))
        )


def _build_keyed_activity(
    listings_df: DataFrame, gifs_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union listings and GIFs under a common key, keeping the columns the report needs."""

    def align_schema(
        df: DataFrame, source: str, key: tuple[str, ...], time_column: str
    ) -> DataFrame:
        id_column, secondary_key = key
        return df.filter(col(id_column).isNotNull()).select(
            col(id_column).cast("string").alias("record_key"),
            lit(source).alias("source"),
            col(secondary_key).alias("filed_under"),
            "species",
            col(time_column).alias("moment"),
            day_of(time_column).alias("day"),
            *extra_columns,
        )

    return align_schema(
        listings_df, "listing", LISTING_STORE.key, "date_published"
    ).union(align_schema(gifs_df, "gif", GIF_STORE.key, "trending_datetime"))
