"""Batch and streaming readers for input tables, using their declared schemas.

The data folder stores each table as ``NAME.parquet`` or, for JSON Lines, as ``NAME.json``. Either
may be a single file or a folder of files.

Malformed lines remain in a feed's files permanently, so jobs skip them and the loaders quarantine
them. In any other table, a malformed line is an error.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pawtally.schemas import FEEDS, Table
from pawtally.sources import folders
from pawtally.sources.landing import filter_well_formed_rows, parse_lines

log = logging.getLogger(__name__)

_OPTIONS_BY_FORMAT = {"parquet": {}, "json": {"mode": "FAILFAST"}}

# By default, a stream ignores new files that are over a week older than the latest it has seen.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir``, raising ``FileNotFoundError`` if it does not exist."""
    file_format = _detect_format(spark, data_dir, table)
    path = f"{data_dir}/{table.name}.{file_format}"
    return filter_well_formed_rows(_load_files(spark.read, path, file_format, table))


def read_table_or_empty(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing, as in a new installation."""
    try:
        return read_table(spark, data_dir, table)
    except FileNotFoundError as error:
        log.warning("%s; taking it to be empty", error)
        return create_empty_df(spark, table.ddl)


def table_size_bytes(spark: SparkSession, data_dir: str, table: Table) -> int:
    """Return the total size of a table's files, or 0 if it does not exist."""
    paths = folders.glob_paths(
        spark, data_dir, f"{table.name}.{{{','.join(_OPTIONS_BY_FORMAT)}}}"
    )
    return sum(folders.size_in_bytes(spark, path) for path in paths)


def list_files(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """List a table's current files, with the columns from `get_file_metadata`."""
    path = f"{data_dir}/{table.name}.{_detect_format(spark, data_dir, table)}"
    return get_file_metadata(spark.read.load(path, "binaryFile"))


def get_file_metadata(scan_df: DataFrame) -> DataFrame:
    """Return each file's ``path``, ``length`` and ``modified_at`` without opening it."""
    return scan_df.select(
        "path", "length", unix_millis("modificationTime").alias("modified_at")
    )


def read_files(
    spark: SparkSession, data_dir: str, table: Table, paths: Sequence[str]
) -> DataFrame:
    """Read a subset of the files from `list_files`. JSON feeds are parsed with `parse_lines`."""
    if not paths:
        return create_empty_df(spark, table.ddl)
    patterns = [folders.escape_glob(path) for path in paths]
    reader = spark.read.option("basePath", data_dir)
    return _load_files(reader, patterns, _detect_format(spark, data_dir, table), table)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that, unlike ``createDataFrame([])``, needs no Python worker."""
    return spark.read.schema(schema).parquet()


def stream_files(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of `read_files`. By default, all pending files form one micro-batch."""
    file_format = _detect_format(spark, data_dir, table)
    # The file source rejects a path to a single file, but accepts a glob pattern that matches one.
    pattern = f"{data_dir}/{{{table.name}}}.{file_format}"
    return _load_files(
        file_stream_reader(spark, files_per_batch), pattern, file_format, table
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of its age."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Return the well-formed rows from `stream_files`."""
    return filter_well_formed_rows(
        stream_files(spark, data_dir, table, files_per_batch)
    )


def _load_files(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    file_format: str,
    table: Table,
) -> DataFrame:
    if file_format == "json" and table in FEEDS:
        return parse_lines(reader.load(path, "text"), table)
    return reader.load(path, file_format, table.ddl, **_OPTIONS_BY_FORMAT[file_format])


def _detect_format(spark: SparkSession, data_dir: str, table: Table) -> str:
    for file_format in _OPTIONS_BY_FORMAT:
        if folders.exists(spark, f"{data_dir}/{table.name}.{file_format}"):
            return file_format
    raise FileNotFoundError(
        f"{data_dir} holds neither {table.name}.parquet nor {table.name}.json"
    )
