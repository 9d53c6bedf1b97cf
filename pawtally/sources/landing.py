"""Read and write the collectors' JSON Lines landing files, with one page or record per line.

A failed request still produces a well-formed line. A line that fails to parse was corrupted in
transit, typically by truncation. The whole line is rejected, and other lines are unaffected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    replace,
    struct,
    to_json,
    unix_millis,
    url_decode,
    when,
)

from pawtally.functions.json_text import is_json_object, parse_object
from pawtally.operators.columns import with_column_evaluated_once
from pawtally.schemas import Table
from pawtally.sources import folders

# Name of the struct column holding a parsed row's source file and parse error, if any.
LINE = "landed_line"

# Spark's default format would truncate timestamps to milliseconds.
_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

LINES_PER_FILE = 200_000


def json_line() -> Column:
    """Serialize the whole row as a JSON line in the collectors' format."""
    return to_json(struct("*"), _TIME_FORMAT)


def land_json_lines(df: DataFrame, landing_dir: str) -> str:
    """Write one delivery into a new folder under ``landing_dir`` and return that folder.

    The compressed files are not splittable. Each holds one task's output, so one task can read it.
    """
    folder = folders.unused(landing_dir, "delivery-")
    df.write.options(compression="snappy", **_TIME_FORMAT).json(folder)
    return folder


def append_lines(lines_df: DataFrame, folder: str) -> None:
    """Append a string column to a folder as compressed files, each small enough for one task."""
    writer = lines_df.write.options(
        compression="snappy", maxRecordsPerFile=LINES_PER_FILE
    )
    writer.mode("append").text(folder)


def read_json_lines(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a folder of JSON Lines files, skipping malformed lines."""
    return filter_well_formed_rows(parse_lines(spark.read.text(folder), table))


def parse_lines(scan_df: DataFrame, table: Table) -> DataFrame:
    """Parse a batch or streaming text scan into the table's columns plus the `LINE` struct.

    The struct holds the source ``file`` and its ``modified_at``. For a malformed line, the table's
    columns are null and the struct also holds ``raw_line`` and ``damage``: ``not_json`` if the line
    is not exactly one JSON object, otherwise ``wrong_type``. Spark's built-in JSON reader would
    keep the first of two concatenated objects.
    """
    line = col("value")
    # Non-finite numbers are valid JSON only when quoted, which the typed parser cannot check.
    may_have_non_finite = (
        line.contains("NaN") | line.contains("Inf") | line.contains("INF")
    )
    should_parse = is_valid_utf8(line) & (~may_have_non_finite | is_json_object(line))
    lines_df = scan_df.select(
        line,
        decoded_path("_metadata.file_path").alias("file"),
        unix_millis("_metadata.file_modification_time").alias("modified_at"),
    )
    parsed_row = when(should_parse, parse_object(line, table.ddl, non_finite=True))
    is_malformed = col("row").isNull()
    error_type = when(is_valid_utf8(line) & is_json_object(line), "wrong_type")
    return with_column_evaluated_once(lines_df, "row", parsed_row).select(
        "row.*",
        struct(
            "file",
            "modified_at",
            when(is_malformed, make_valid_utf8(line)).alias("raw_line"),
            when(is_malformed, error_type.otherwise("not_json")).alias("damage"),
        ).alias(LINE),
    )


def filter_well_formed_rows(df: DataFrame) -> DataFrame:
    """Drop malformed rows and the `LINE` column. Input without `LINE` is returned unchanged."""
    if LINE not in df.columns:
        return df
    return df.filter(col(LINE).damage.isNull()).drop(LINE)


def damaged_lines(parsed_df: DataFrame) -> DataFrame:
    """Return distinct malformed lines per ``file``, with their ``damage`` and ``copies`` count."""
    malformed_df = parsed_df.select(f"{LINE}.*").filter(col("damage").isNotNull())
    return malformed_df.groupBy("file", "raw_line", "damage").agg(
        count("*").alias("copies")
    )


def line_counts(parsed_df: DataFrame) -> DataFrame:
    """Count total lines (``line_count``) and malformed lines (``damaged_lines``) per file."""
    return (
        parsed_df.select(f"{LINE}.*")
        .groupBy("modified_at", "file")
        .agg(count("*").alias("line_count"), count("damage").alias("damaged_lines"))
    )


def decoded_path(uri_column: str) -> Column:
    """Decode Spark's URI-encoded file path or name, in which a plus sign is not a space."""
    return url_decode(replace(uri_column, lit("+"), lit("%2B")))
