"""Sessionization: group sightings into sessions (spells) separated by gaps of inactivity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit

from pawtally.functions.times import midnight


def build_partial_sessions(
    sightings: DataFrame, key: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate sightings into partial sessions: ``first_seen``, ``last_seen`` and ``sightings``.

    Timestamps are bucketed into intervals of length ``gap``. Sightings in the same bucket always
    share a session, so each key produces at most one row per bucket, however often it is seen.
    """
    seconds = (col(time_col) - midnight(date.min)).cast("long")
    time_bucket = floor(seconds / gap.total_seconds()).alias("step")
    return (
        sightings.groupBy(*key, time_bucket)
        .agg(
            F.min(time_col).alias("first_seen"),
            F.max(time_col).alias("last_seen"),
            count("*").alias("sightings"),
        )
        .drop("step")
    )


def unite_spells(spells: DataFrame, key: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's complete or partial sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*key).orderBy("first_seen", "last_seen")
    previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn("after_absence", col("first_seen") > previous_end + lit(gap))
        .withColumn("spell_no", count_if("after_absence").over(window))
        .groupBy(*key, "spell_no")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
        )
        .drop("spell_no")
    )
