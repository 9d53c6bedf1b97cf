"""Maintenance jobs for staging tables that are never truncated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pawtally.feeds.listings import LISTING_COLUMNS
from pawtally.operators.versions import find_conflicting_keys, distinct_versions
from pawtally.schemas import GIF_STAGE, LISTING_STAGE
from pawtally.sources.tables import read_table
from pawtally.sources.versioned import overwrite_table
from pawtally.workspace import output_folder


def stage_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings and GIFs whose conflicting staged versions would fail a strict merge."""
    listings = _find_conflicts(
        read_table(spark, data_dir, LISTING_STAGE), "listing", "id"
    )
    gifs = _find_conflicts(read_table(spark, data_dir, GIF_STAGE), "gif", "gif_id")
    return listings.union(gifs)


def listing_stage_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated listing staging table, with the number of copies of each row.

    Each row keeps its highest ``stage_id``, so merging the compacted table by
    ``last_stage_id`` gives the same result as merging the original.
    """
    staged = read_table(spark, data_dir, LISTING_STAGE)
    columns = ["topic", *LISTING_COLUMNS]
    compacted = distinct_versions(staged, columns, "stage_id")
    return overwrite_table(
        compacted.select("last_stage_id", *columns, "copies"),
        f"{output_folder(spark, out_dir)}/listing_stage_compaction",
    )


def _find_conflicts(staged: DataFrame, source: str, id_column: str) -> DataFrame:
    key = [id_column, "topic"]
    value_columns = staged.drop(*key, "stage_id", "batch_id").columns
    rows_with_id = staged.filter(col(id_column).isNotNull())
    return find_conflicting_keys(rows_with_id, key, value_columns, "stage_id").select(
        lit(source).alias("source"),
        "topic",
        col(id_column).cast("string").alias("record_key"),
        "versions",
        col("row_count").alias("staged_rows"),
        "last_stage_id",
    )
