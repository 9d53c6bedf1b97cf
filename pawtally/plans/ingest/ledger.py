"""Persisted per-run metrics for recurring jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from pawtally.sources.versioned import AppendOnlyTable


def record_run(
    metrics: DataFrame, path: str, key: Sequence[str], cumulative_columns: Sequence[str]
) -> DataFrame:
    """Append the metrics under the next ``run_no`` and return the metrics for all runs.

    The ``cumulative_columns`` hold totals since the start of their tables' ``build``. Each run
    stores the delta from what earlier runs recorded, so the work of an interrupted run is
    attributed to the next one.
    """
    runs = AppendOnlyTable(metrics.sparkSession, path, ["run_no", *key])
    if runs.last_load():
        totals = struct(*(F.sum(name).alias(name) for name in cumulative_columns))
        previous_totals = (
            runs.read().groupBy(*key, "build").agg(totals.alias("credited"))
        )
        deltas = {
            name: col(name) - zeroifnull(f"credited.{name}")
            for name in cumulative_columns
        }
        with_deltas = metrics.join(
            previous_totals, [*key, "build"], "left"
        ).withColumns(deltas)
        metrics = with_deltas.select(metrics.columns)
    run_metrics = metrics.select(lit(runs.last_load() + 1).alias("run_no"), "*")
    runs.append(run_metrics, may_repeat=lit(False))
    runs.compact()
    return runs.read().drop("build")
