"""End-to-end pipelines, from raw feeds to reports."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, zeroifnull

from pawtally.operators.columns import union_by_name
from pawtally.periods import Period
from pawtally.plans.ingest.gifs import GifSearchLoader
from pawtally.plans.ingest.ledger import record_run
from pawtally.plans.ingest.listings import ListingLoader
from pawtally.plans.ingest.loader import TABLE_METRICS, Loader
from pawtally.plans.reports.activity import combine_activity
from pawtally.plans.reports.charts import build_chart_geometry
from pawtally.plans.reports.daily import build_report
from pawtally.presets import (
    COLLECTION_PERIOD,
    REPORT_WEEK,
    GifSearch,
    ListingRequest,
    report_series,
)
from pawtally.sources.report_files import read_report_csv, write_report_csv
from pawtally.sources.versioned import overwrite_table
from pawtally.workspace import output_folder, run_concurrently

log = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = REPORT_WEEK,
    search: GifSearch = GifSearch(),
    request: ListingRequest = ListingRequest(),
) -> DataFrame:
    """Load GIFs and listings, then rebuild the daily report and its chart data.

    Returns the report as read from its CSV file, with a column for each topic in ``search`` and
    ``request``. Pass dates as ``Period.parse(start, end)``, which rejects invalid or reversed
    dates before anything is written. If the job is interrupted, rerun it with the same
    ``out_dir``: the loaders resume from their last completed step.
    """
    out_dir = output_folder(spark, out_dir)
    if request.published and not request.published.covers(period):
        log.warning(
            "reporting on %s, but loading only listings of %s",
            period,
            request.published,
        )

    listings_df, gifs_df = run_concurrently(
        spark,
        ListingLoader(spark, data_dir, out_dir, request).run,
        GifSearchLoader(spark, data_dir, out_dir, search).run,
    )
    series = report_series(search, request)
    report_df = build_report(combine_activity(listings_df, gifs_df), period, series)
    saved_report_df = read_report_csv(
        spark, write_report_csv(report_df, out_dir), series
    )
    line_series = [name for name, (source, _) in series.items() if source == "listing"]
    bar_series = [name for name in reversed(series) if name not in line_series]
    overwrite_table(
        build_chart_geometry(saved_report_df, line_series, bar_series),
        f"{out_dir}/chart_data",
    )
    return saved_report_df


def scheduled_collection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    search: GifSearch = GifSearch(),
    request: ListingRequest = ListingRequest(),
) -> DataFrame:
    """Run one incremental collection and return metrics for all runs so far.

    Call on a schedule with the same ``out_dir``. Each run loads new files, reports on the
    requested dates, and records the current ``staged_rows`` and ``final_rows`` and the
    ``changed_keys`` from its merges, per source and topic.
    """
    out_dir = output_folder(spark, out_dir)
    full_refresh(
        spark,
        data_dir,
        out_dir,
        request.published or COLLECTION_PERIOD,
        search,
        request,
    )

    gif_loader = GifSearchLoader(spark, data_dir, out_dir, search)
    listing_loader = ListingLoader(spark, data_dir, out_dir, request)
    totals_df = _compute_totals("gif", gif_loader, search.species_by_topic).union(
        _compute_totals("listing", listing_loader, request.topics)
    )
    return record_run(
        totals_df, f"{out_dir}/runs", ["source", "topic"], ["changed_keys"]
    )


def _compute_totals(source: str, loader: Loader, topics: Iterable[str]) -> DataFrame:
    single_row_df = loader.spark.range(1, numPartitions=1)
    topics_df = single_row_df.select(explode(lit(list(topics))).alias("topic"))
    metrics_df = union_by_name(
        [topics_df, loader.table_figures().filter(col("topic").isin(*topics))]
    )
    return metrics_df.groupBy(lit(source).alias("source"), "topic").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in TABLE_METRICS),
        lit(loader.build()).alias("build"),
    )
