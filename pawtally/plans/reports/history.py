"""Consolidate a folder of saved report files into a daily history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    max_by,
    sequence,
    struct,
    zeroifnull,
)

from pawtally.functions.times import format_iso_date
from pawtally.operators.versions import latest_per_key
from pawtally.plans.reports.charts import (
    STACKED_BAR_SERIES,
    build_chart_geometry,
    validate_report_lines,
)
from pawtally.presets import REPORT_SERIES
from pawtally.sources.report_files import (
    read_report_csv,
    read_report_folder,
    write_report_csv,
)
from pawtally.sources.versioned import overwrite_table
from pawtally.workspace import output_folder, run_concurrently


def report_folder_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the report CSV files in ``data_dir`` into one daily history and its chart data.

    Each date uses its last valid line from the file with the highest number in its name. Every
    date from the earliest to the latest has a row: ``file_count`` is 0 for missing dates, and
    ``version_count`` exceeds 1 where files conflict. The history is also written as a single
    report file, and invalid lines are quarantined with their source file name.
    """
    folder = f"{output_folder(spark, out_dir)}/report_folder_history"
    valid, invalid = validate_report_lines(read_report_folder(spark, data_dir))
    history, _ = run_concurrently(
        spark,
        lambda: overwrite_table(_build_daily_history(valid), f"{folder}/history"),
        lambda: overwrite_table(invalid.drop("line_order"), f"{folder}/quarantine"),
    )
    report = history.select(format_iso_date("date").alias("date"), *REPORT_SERIES)
    saved_report = read_report_csv(spark, write_report_csv(report, folder))
    overwrite_table(build_chart_geometry(saved_report), f"{folder}/chart_data")
    return history


def _build_daily_history(lines: DataFrame) -> DataFrame:
    latest_entries = latest_per_key(
        lines.drop("line_text"), ["file", "date"], ["line_order"]
    )
    daily_entries = (
        latest_entries.groupBy("date", *REPORT_SERIES)
        .agg(
            count("*").alias("files"),
            F.max(struct("file_id", "file")).alias("last_file"),
        )
        .groupBy("date")
        .agg(
            F.sum("files").alias("file_count"),
            count("*").alias("version_count"),
            max_by(struct("last_file.file_id", *REPORT_SERIES), "last_file").alias(
                "entry"
            ),
        )
    )
    date_range = daily_entries.agg(
        sequence(F.min("date"), F.max("date")).alias("dates")
    )
    count_cols = ("file_count", "version_count", *REPORT_SERIES)
    return (
        date_range.select(explode("dates").alias("date"))
        .join(daily_entries.select("*", "entry.*"), "date", "left")
        .select(
            "date", "file_id", *(zeroifnull(name).alias(name) for name in count_cols)
        )
        .withColumn("post_top", sum(map(col, STACKED_BAR_SERIES)))
    )
