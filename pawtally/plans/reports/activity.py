"""Combine listings and GIFs into activity events and aggregate them into daily series.

The reports count distinct timestamps per source and species rather than rows, so a litter of
kittens listed in the same second counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pawtally.functions.times import day_of
from pawtally.operators.calendar import fill_missing_days
from pawtally.operators.pivot import pivot_counts
from pawtally.periods import Period
from pawtally.presets import REPORT_SERIES, SPECIES, Series
from pawtally.schemas import GIF_STORE, LISTING_STORE
from pawtally.sources.tables import read_table


def combine_activity(listings: DataFrame, gifs: DataFrame) -> DataFrame:
    """Union listings and GIFs as ``source``, ``species`` and ``moment``, dropping null timestamps."""

    def to_events(df: DataFrame, source: str, timestamp_col: str) -> DataFrame:
        return df.select(
            lit(source).alias("source"), "species", col(timestamp_col).alias("moment")
        )

    events = to_events(listings, "listing", "date_published").union(
        to_events(gifs, "gif", "trending_datetime")
    )
    return events.filter(col("moment").isNotNull())


def read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine_activity(
        read_table(spark, data_dir, LISTING_STORE),
        read_table(spark, data_dir, GIF_STORE),
    )


def filter_reported_species(df: DataFrame) -> DataFrame:
    """Keep the rows whose species exactly matches one of the reported species."""
    return df.filter(col("species").isin(*SPECIES))


def countable_events(
    activity: DataFrame, period: Period | None = None, distinct: bool = True
) -> DataFrame:
    """Filter events to ``period`` if given, deduplicate if ``distinct`` is set, and add ``day``."""
    if period:
        activity = activity.filter(period.contains("moment"))
    return (activity.distinct() if distinct else activity).withColumn(
        "day", day_of("moment")
    )


def series_conditions(series: Series) -> dict[str, Column]:
    """Map each series name to the predicate that selects its rows."""
    return {
        name: (col("source") == source) & (col("species") == species)
        for name, (source, species) in series.items()
    }


def daily_series(
    activity: DataFrame,
    period: Period | None = None,
    series: Series = REPORT_SERIES,
    distinct: bool = True,
) -> DataFrame:
    """Count events per ``day``, with one column per series.

    Only days with activity for at least one of the series' species are included.
    """
    species_activity = activity.filter(
        col("species").isin([species for _, species in series.values()])
    )
    return pivot_counts(
        countable_events(species_activity, period, distinct),
        ["day"],
        series_conditions(series),
    )


def series_volumes(activity: DataFrame, period: Period) -> DataFrame:
    """Return the ``volume`` of each report ``series`` for every ``day`` of the period."""
    daily_counts = fill_missing_days(daily_series(activity, period), period)
    return daily_counts.unpivot("day", list(REPORT_SERIES), "series", "volume")


def species_series(activity: DataFrame, period: Period) -> DataFrame:
    """Count ``listings`` and ``gifs`` for every ``species`` and ``day`` of the period."""
    source_conditions = {
        "listings": col("source") == "listing",
        "gifs": col("source") == "gif",
    }
    events = countable_events(filter_reported_species(activity), period)
    return fill_missing_days(
        pivot_counts(events, ["species", "day"], source_conditions),
        period,
        species=SPECIES,
    )
