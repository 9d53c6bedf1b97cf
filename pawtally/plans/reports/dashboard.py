"""Row-level extract of the daily report's source data, for dashboard tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from pawtally.feeds.listings import RECORD_ORDER, filter_records_with_id
from pawtally.functions.times import day_of
from pawtally.operators.columns import union_by_name
from pawtally.operators.versions import latest_per_key
from pawtally.plans.reports.activity import filter_reported_species
from pawtally.schemas import GIF_STORE, LISTING_FEED, LISTING_STORE
from pawtally.sources.tables import read_table
from pawtally.sources.versioned import overwrite_table
from pawtally.workspace import output_folder

_FEED_COLUMNS = ("status", "lat", "lon")


def dashboard_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one row per stored listing and GIF, for maps and drill-downs into the daily counts.

    Listings take their status and coordinates from their latest feed record. ``report_weight`` is
    1 for exactly one cat or dog row per source, species and timestamp, so it sums to the daily
    report's counts. Overwrites any existing extract in ``out_dir``.
    """
    records = filter_records_with_id(read_table(spark, data_dir, LISTING_FEED))
    latest_records = latest_per_key(
        records.select("id", *RECORD_ORDER, *_FEED_COLUMNS), ["id"], RECORD_ORDER
    )
    listings = _with_weights(
        read_table(spark, data_dir, LISTING_STORE), "id", "date_published"
    )
    gifs = read_table(spark, data_dir, GIF_STORE).withColumn(
        "topic", lit(None).cast("string")
    )
    extract = union_by_name(
        [
            listings.join(latest_records, "id", "left").withColumn(
                "source", lit("listing")
            ),
            _with_weights(gifs, "gif_id", "trending_datetime").withColumn(
                "source", lit("gif")
            ),
        ]
    ).select(
        "source",
        "record_key",
        "topic",
        "species",
        "event_time",
        day_of("event_time").alias("day"),
        "age",
        "gender",
        "city",
        *_FEED_COLUMNS,
        "slug",
        "gif_url",
        "report_weight",
    )
    return overwrite_table(
        extract, f"{output_folder(spark, out_dir)}/dashboard_extract"
    )


def _with_weights(df: DataFrame, id_column: str, time_column: str) -> DataFrame:
    """Add ``report_weight``, joining on the row key to avoid skew from frequent timestamps."""
    keyed_rows = df.withColumns(
        {"record_key": col(id_column).cast("string"), "event_time": col(time_column)}
    ).withColumn("row_key", struct("record_key", "topic", "species"))
    weights = (
        filter_reported_species(keyed_rows.filter(col("event_time").isNotNull()))
        .groupBy("event_time", "species")
        .agg(F.min("row_key").alias("row_key"))
        .select("row_key", lit(1).alias("report_weight"))
    )
    return keyed_rows.join(weights, "row_key", "left").fillna({"report_weight": 0})
