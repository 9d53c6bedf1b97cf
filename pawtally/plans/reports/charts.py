"""Build report chart data and import manually maintained report files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from pawtally.functions.times import parse_report_date
from pawtally.operators.columns import with_column_evaluated_once
from pawtally.operators.validation import ValidationResult
from pawtally.operators.versions import latest_per_key
from pawtally.periods import Period
from pawtally.plans.quarantine import publish_validation_result
from pawtally.plans.reports.activity import read_activity
from pawtally.plans.reports.daily import build_report
from pawtally.presets import LONG_RANGE, REPORT_SERIES
from pawtally.schemas import REPORT_LINES
from pawtally.sources.report_files import HEADER, parse_report_lines
from pawtally.sources.tables import read_table
from pawtally.workspace import output_folder

LINE_SERIES = ("cat_adoption", "dog_adoption")
STACKED_BAR_SERIES = ("dog_post", "cat_post")


def build_chart_geometry(
    report: DataFrame,
    lines: Sequence[str] = LINE_SERIES,
    bars: Sequence[str] = STACKED_BAR_SERIES,
) -> DataFrame:
    """Unpivot the report into ``series``, ``kind``, ``value``, ``bottom`` and ``top`` columns.

    Lines have a baseline of 0, and bars are stacked in order. Other columns are passed through.
    """

    def build_mark(series: str, kind: str, series_below: Sequence[str]) -> Column:
        bottom = sum(map(col, series_below), lit(0).cast("long"))
        return struct(
            lit(series).alias("series"),
            lit(kind).alias("kind"),
            col(series).alias("value"),
            bottom.alias("bottom"),
            (bottom + col(series)).alias("top"),
        )

    marks = [build_mark(series, "line", ()) for series in lines]
    marks += [build_mark(series, "bar", bars[:i]) for i, series in enumerate(bars)]
    return report.select(*report.drop(*lines, *bars).columns, inline(array(*marks)))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert saved reports to chart data: line series for listings and stacked bars for GIFs.

    Dates are only used as labels, so they are not parsed. Malformed lines are skipped.
    """
    lines = parse_report_lines(read_table(spark, data_dir, REPORT_LINES))
    return build_chart_geometry(lines.filter(col("date").isNotNull()).drop("line_text"))


def report_csv_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import saved reports with mixed date formats into one typed table.

    Rows are deduplicated by file and date, keeping the last line. Invalid lines other than headers
    are quarantined as ``bad_line`` or ``bad_date``.
    """
    valid, invalid = validate_report_lines(read_table(spark, data_dir, REPORT_LINES))
    entries = valid.select("file_id", "date", "line_no", *REPORT_SERIES)
    result = ValidationResult(
        latest_per_key(entries, ["file_id", "date"], ["line_no"]), invalid
    )
    return publish_validation_result(
        result, f"{output_folder(spark, out_dir)}/report_csv_import"
    ).accepted


def validate_report_lines(lines: DataFrame) -> ValidationResult:
    """Split lines into parsed valid rows and rejected rows with ``reasons``, dropping headers."""
    parsed = with_column_evaluated_once(
        parse_report_lines(lines), "day", parse_report_date(col("date"))
    )
    valid = (
        parsed.filter(col("day").isNotNull()).withColumn("date", col("day")).drop("day")
    )
    invalid = parsed.filter(col("day").isNull() & ~col("line_text").eqNullSafe(HEADER))
    reasons = when(col("date").isNull(), "bad_line").otherwise("bad_date")
    return ValidationResult(
        valid, invalid.select(*lines.columns, reasons.alias("reasons"))
    )


def report_day_groups(
    spark: SparkSession, data_dir: str, period: Period = LONG_RANGE
) -> DataFrame:
    """Group the report's days by their cat and dog listing counts, for one chart per group.

    Each group lists its dates and GIF counts in date order. List size is bounded by the period.
    """

    def concat_field(field: str) -> Column:
        return array_join(col("days")[field].cast("array<string>"), ",")

    report = build_report(read_activity(spark, data_dir), period)
    days = sort_array(collect_list(struct("date", "cat_post", "dog_post")))
    groups = report.groupBy(*LINE_SERIES).agg(
        count("*").alias("day_count"), days.alias("days")
    )
    return groups.select(
        *LINE_SERIES,
        "day_count",
        concat_field("date").alias("dates"),
        concat_field("cat_post").alias("cat_posts"),
        concat_field("dog_post").alias("dog_posts"),
    )
