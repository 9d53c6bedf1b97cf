"""Ingestion that tolerates malformed lines and tracks them in per-run metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from pawtally.operators.columns import union_by_name
from pawtally.plans.ingest.gifs import TrendingLoader
from pawtally.plans.ingest.ledger import record_run
from pawtally.plans.ingest.listings import ListingLoader
from pawtally.plans.ingest.loader import TABLE_METRICS, Loader
from pawtally.presets import ListingRequest
from pawtally.workspace import output_folder, run_concurrently

_LINE_METRICS = ("line_count", "damaged_lines")


def damaged_delivery_recovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request: ListingRequest = ListingRequest(),
) -> DataFrame:
    """Load new listings and trending GIFs, skip malformed lines, and return metrics for all runs.

    Call after each delivery with the same ``out_dir``. Malformed lines are written to
    ``quarantine/lines`` with their file name, and the source file is left unchanged. Once they are
    redelivered intact, the tables match those of a clean load. For each source, a run reports
    ``line_count`` and ``damaged_lines`` for its new files, the resulting ``staged_rows`` and
    ``final_rows``, and its ``changed_keys``.
    """
    out_dir = output_folder(spark, out_dir)
    loaders = {
        "listing": ListingLoader(spark, data_dir, out_dir, request),
        "trending": TrendingLoader(spark, data_dir, out_dir),
    }
    run_concurrently(spark, *(loader.run for loader in loaders.values()))
    totals_df = union_by_name(
        _compute_totals(source, loader) for source, loader in loaders.items()
    )
    cumulative_cols = [*_LINE_METRICS, "changed_keys"]
    return record_run(
        totals_df, f"{out_dir}/delivery_runs", ["source"], cumulative_cols
    )


def _compute_totals(source: str, loader: Loader) -> DataFrame:
    metric_dfs = [
        loader.table_figures().withColumns(dict.fromkeys(_LINE_METRICS, lit(0)))
    ]
    if loader.lines.last_load():
        metric_dfs.append(loader.lines.read())
    return union_by_name(metric_dfs).agg(
        lit(source).alias("source"),
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in (*_LINE_METRICS, *TABLE_METRICS)
        ),
        lit(loader.build()).alias("build"),
    )
