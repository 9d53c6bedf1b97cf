"""Read and write CSV reports, and parse the lines of saved reports."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    encode,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    startswith,
    struct,
    when,
)

from pawtally.presets import REPORT_SERIES
from pawtally.schemas import DAILY_REPORT
from pawtally.sources import folders
from pawtally.sources.landing import decoded_path
from pawtally.workspace import materialize, create_scratch_folder, session_settings

HEADER = ",".join(DAILY_REPORT.columns)

# A label followed by four counts of one to nine digits each.
_DATA_LINE_PATTERN = r"\A[^,]+(?:,\d{1,9}){4}\z"

_BYTE_ORDER_MARK = "\ufeff".encode()
_LINE_END_PATTERN = r"\r\n?|\n"

# Maps each byte to one character, so non-UTF-8 text can be split into lines losslessly.
_SINGLE_BYTE_ENCODING = "ISO-8859-1"

# Files up to this size are read whole.
SMALL_FILE_BYTES = 1 << 20

# With the default 4 MB file open cost, Spark would launch a task for every few reports.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "16k"}


def report_path(out_dir: str) -> str:
    return f"{out_dir}/{DAILY_REPORT.name}.csv"


def write_report_csv(report_df: DataFrame, out_dir: str) -> str:
    """Write ``daily_report.csv`` in ``out_dir``, with a header, and return the file's path.

    An earlier report is replaced only once the new one is complete. A report has one row per day,
    so a single file stays small however large its sources are.
    """
    spark = report_df.sparkSession
    temp_dir = f"{create_scratch_folder(spark)}/report"
    sorted_df = report_df.coalesce(1).sortWithinPartitions("date")
    sorted_df.write.csv(temp_dir, header=True)
    (part_file,) = folders.glob_paths(spark, temp_dir, "part-*")
    folders.replace_file(spark, part_file, report_path(out_dir))
    return report_path(out_dir)


def read_report_csv(
    spark: SparkSession, path: str, series: Iterable[str] = REPORT_SERIES
) -> DataFrame:
    """Read reports written by this library, failing on a mismatched header or malformed line."""
    schema = ", ".join(["date string", *(f"`{name}` bigint" for name in series)])
    return spark.read.csv(
        path, schema=schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def land_report_files(lines_df: DataFrame, folder: str) -> None:
    """Write the ``line_text`` for each ``file_id`` to ``<file_id>.csv``, ordered by ``line_no``.

    Text that is null or contains a line break is written as an empty line. Tasks write through
    Arrow because Spark's writers cannot set file names and commit their files sequentially. Each
    file is written atomically, and task retries are idempotent.
    """
    spark = lines_df.sparkSession
    file_system, path = folders.resolve_path(spark, folder)
    file_system.mkdirs(path)
    uri = folders.as_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for name, file_rows in groupby(rows, itemgetter(0)):
            temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
            with arrow_fs.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
                stream.writelines(line + b"\n" for _, line in file_rows)
            arrow_fs.move(temp_path, f"{root}/{name}.csv")
        yield from ()

    text = col("line_text")
    name = coalesce(col("file_id").cast("string"), lit("unnumbered")).alias("name")
    line = (
        when(~text.rlike(_LINE_END_PATTERN), text)
        .otherwise("")
        .cast("binary")
        .alias("line")
    )
    repartitioned_df = lines_df.repartition(
        spark.sparkContext.defaultParallelism, "file_id"
    )
    output_df = repartitioned_df.sortWithinPartitions("file_id", "line_no").select(
        name, line
    )
    output_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def read_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's CSV files as ``line_text`` rows with their ``file`` name and ``line_order``.

    ``file_id`` is the last number in the file name, or null. Small files are read once, many per
    task, and their lines are materialized in a scratch table. Large files are split across tasks.
    Lines are returned verbatim, including any byte-order mark (BOM). Spark's text reader would
    strip the BOM, so files that start with one are read whole and split here, like small files.
    """
    file_name = decoded_path("_metadata.file_name").alias("file")
    pattern = "*.[cC][sS][vV]"
    size = col("_metadata.file_size")
    is_large = size > SMALL_FILE_BYTES
    files_df = spark.read.load(folder, "binaryFile", pathGlobFilter=pattern)
    small_files_df = files_df.filter((size > 0) & ~is_large).select(
        file_name, "content"
    )
    large_files_df = files_df.filter(is_large).select(file_name, "content")
    bom_files_df = large_files_df.filter(startswith("content", lit(_BYTE_ORDER_MARK)))

    content = regexp_replace(
        decode("content", _SINGLE_BYTE_ENCODING), rf"(?:{_LINE_END_PATTERN})\z", ""
    )
    exploded_lines = posexplode(split(content, _LINE_END_PATTERN)).alias("id", "value")
    split_df = small_files_df.union(bom_files_df).select(
        "file", lit(0).alias("split"), exploded_lines
    )
    split_df = split_df.withColumn(
        "value", encode("value", _SINGLE_BYTE_ENCODING).cast("string")
    )
    # Within a file split, the ids increase in line order.
    text_scan_df = (
        spark.read.text(folder, pathGlobFilter=pattern)
        .filter(is_large)
        .select(
            file_name,
            "_metadata.file_block_start",
            monotonically_increasing_id(),
            "value",
        )
    )
    lines_df = split_df.union(
        text_scan_df.join(bom_files_df, "file", "left_anti")
    ).select(
        "file",
        regexp_extract("file", r"((?:\A-)?\d+)\D*\z", 1)
        .try_cast("long")
        .alias("file_id"),
        struct("split", "id").alias("line_order"),
        col("value").alias("line_text"),
    )
    with session_settings(spark, _SMALL_FILE_SETTINGS):
        return materialize(lines_df)


def parse_report_lines(lines_df: DataFrame) -> DataFrame:
    """Add the report columns parsed from ``line_text``. They are null for non-data lines.

    ``date`` is the line's label, verbatim. Hand-edited lines are interpreted literally, so they are
    split on commas: ``from_csv`` would drop a blank label and shift the counts to the left.
    """
    is_data_line = col("line_text").rlike(_DATA_LINE_PATTERN)
    split_df = lines_df.withColumn(
        "fields", when(is_data_line, split("line_text", ","))
    )
    report_columns = [
        col("fields")[position].cast(data_type).alias(column)
        for position, (column, data_type) in enumerate(DAILY_REPORT.types.items())
    ]
    return split_df.select(*lines_df.columns, *report_columns)
