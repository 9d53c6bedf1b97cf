"""SCD Type 2 version histories built from repeated observations of the same keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from pawtally.operators.ordered import SLICE, repartition_by_slice, assign_range_slices
from pawtally.operators.skew import split_skewed_keys
from pawtally.operators.versions import drop_copies
from pawtally.workspace import materialize


def build_version_history(
    df: DataFrame, key: Sequence[str], order: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one version for each run of a key's consecutive rows with equal ``tracked_cols``.

    The first ``order`` column is the observation time. Rows are deduplicated on key and order.
    Each version has a ``version_no``, an observation count (``sightings``), ``valid_from`` and
    ``valid_to`` (the next version's start, or null). Keys and times must not be null.

    Non-skewed keys need one shuffle. Keys too large for one task are split across multiple tasks.
    """
    observations = df.select(*key, *order, struct(*tracked_cols).alias("state"))
    non_skewed_df, skewed_df = split_skewed_keys(observations, key)
    dedup_cols = [*key, *order]

    deduplicated_df = drop_copies(non_skewed_df.repartition(*key), dedup_cols)
    versions = _find_state_runs(deduplicated_df, key, order).withColumnRenamed(
        "stretch_no", "version_no"
    )
    if skewed_df is not None:
        versions = versions.unionByName(
            _build_history_in_partitions(drop_copies(skewed_df, dedup_cols), key, order)
        )
    return versions.select(
        *key, "version_no", "state.*", "valid_from", "valid_to", "sightings"
    )


def _build_history_in_partitions(
    observations: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Find runs within evenly sized range slices, then merge them across slice boundaries.

    Only a key's first and last run in each slice are shuffled together, to merge runs that span a
    boundary and to assign version numbers.
    """
    sliced_df = repartition_by_slice(assign_range_slices(observations, key, order))
    runs = materialize(_find_state_runs(sliced_df, [*key, SLICE], order))

    is_boundary = (col("stretch_no") == 1) | col("valid_to").isNull()
    boundary_runs = _number_boundary_runs(runs.filter(is_boundary), key)
    merged_runs = boundary_runs.groupBy(*key, "version_no", "state").agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", SLICE).alias("valid_to"),
        F.sum("sightings").alias("sightings"),
    )

    # At most one row per slice: only a key that spans a boundary can start a slice past version 1.
    offsets = boundary_runs.filter(
        (col("stretch_no") == 1) & (col("version_no") > 1)
    ).select(*key, SLICE, (col("version_no") - 1).alias("offset"))
    interior_runs = (
        runs.filter(~is_boundary)
        .join(broadcast(offsets), [*key, SLICE], "left")
        .withColumn("version_no", col("stretch_no") + zeroifnull("offset"))
    )
    return merged_runs.union(interior_runs.select(merged_runs.columns))


def _find_state_runs(
    observations: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the runs of consecutive rows with equal ``state`` in each group, numbered from 1."""
    ordered_window = Window.partitionBy(*group_cols).orderBy(*order)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = observations.withColumns(
        {
            "position": row_number().over(ordered_window),
            "past_end": count("*").over(unbounded_window) + 1,
            "unchanged": col("state").eqNullSafe(lag("state").over(ordered_window)),
        }
    ).filter(~col("unchanged"))

    next_position = coalesce(lead("position").over(ordered_window), "past_end")
    return run_starts.select(
        *group_cols,
        "state",
        row_number().over(ordered_window).cast("long").alias("stretch_no"),
        col(order[0]).alias("valid_from"),
        lead(order[0]).over(ordered_window).alias("valid_to"),
        (next_position - col("position")).alias("sightings"),
    )


def _number_boundary_runs(boundary_runs: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``version_no`` and close each slice's last run at the start of the next slice.

    All parts of a run that spans slice boundaries get the same version number.
    """
    key_window = Window.partitionBy(*key).orderBy(SLICE, "stretch_no")
    version_increment = (
        when(col("stretch_no") > 1, col("stretch_no") - 1)
        .when(col("state").eqNullSafe(lag("state").over(key_window)), 0)
        .otherwise(1)
    )
    valid_to = coalesce("valid_to", lead("valid_from").over(key_window))
    runs_with_increments = boundary_runs.withColumns(
        {"versions_passed": version_increment, "valid_to": valid_to}
    )
    return runs_with_increments.withColumn(
        "version_no", F.sum("versions_passed").over(key_window)
    )
