"""Models of daily listing volume, fitted on daily counts that Spark aggregates from the stores."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    median,
    try_divide,
    weekday,
    when,
)

from pawtally.functions.times import day_of
from pawtally.operators.calendar import fill_missing_days
from pawtally.operators.kernels import least_squares
from pawtally.periods import Period
from pawtally.plans.reports.activity import read_activity, species_series
from pawtally.presets import COLLECTION_PERIOD, SPECIES
from pawtally.schemas import LISTING_STORE
from pawtally.sources.tables import read_table

FORECAST_PERIOD = Period(date(2021, 7, 27), date(2021, 8, 24))
WEEKDAY_HISTORY_DAYS = 182
LEVEL_HISTORY_DAYS = 56


def listing_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    period: Period = FORECAST_PERIOD,
    weekday_history_days: int = WEEKDAY_HISTORY_DAYS,
    level_history_days: int = LEVEL_HISTORY_DAYS,
) -> DataFrame:
    """Return forecast and actual daily listing counts per species for a period.

    The forecast is a weekday baseline from the ``weekday_history_days`` before the period, scaled
    by the actual-to-baseline ratio over the last ``level_history_days``. Both are medians, which
    makes the forecast robust to missing days and one-off spikes.
    """
    extended_period = period.widened(before=weekday_history_days)
    daily_counts = (
        read_table(spark, data_dir, LISTING_STORE)
        .filter(extended_period.contains("date_published"))
        .groupBy("species", day_of("date_published").alias("day"))
        .agg(count("*").alias("actual"))
    )

    is_past = col("day") < period.start
    is_recent = is_past & (
        col("day") >= period.start - timedelta(days=level_history_days)
    )
    baseline = median(when(is_past, col("actual")))
    level = median(when(is_recent, try_divide("actual", "usual")))
    return (
        fill_missing_days(daily_counts, extended_period, species=SPECIES)
        .withColumn(
            "usual", baseline.over(Window.partitionBy("species", weekday("day")))
        )
        .withColumn(
            "level", coalesce(level.over(Window.partitionBy("species")), lit(1.0))
        )
        .filter(~is_past)
        .select(
            "species", "day", "actual", (col("usual") * col("level")).alias("forecast")
        )
    )


def gif_effect_regression(
    spark: SparkSession,
    data_dir: str,
    period: Period = COLLECTION_PERIOD,
    lags: int = 3,
) -> DataFrame:
    """Regress daily listing counts on trending GIF counts lagged by 1 to ``lags`` days.

    Fits ordinary least squares per species, with an intercept and a weekend term. A species'
    coefficients are null if its fit has no unique solution.
    """
    species_window = Window.partitionBy("species").orderBy("day")
    terms = {
        "intercept": lit(1),
        "weekend": (weekday("day") >= 5).cast("int"),
        **{
            f"gifs_{lag}": F.lag("gifs", lag).over(species_window)
            for lag in range(1, lags + 1)
        },
    }
    term_names = list(terms)
    series = species_series(read_activity(spark, data_dir), period.widened(before=lags))
    observations = series.withColumns(terms).filter(period.contains("day"))

    def fit_ols(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        coefficients = least_squares(group, "listings", term_names)
        species = pa.repeat(key[0], len(term_names))
        return pa.table(
            {"species": species, "term": term_names, "coefficient": coefficients}
        )

    return observations.groupBy("species").applyInArrow(
        fit_ols, "species string, term string, coefficient double"
    )
