"""Raw GIF search responses, stored one per file with the request parameters in the path.

Each parameter appears in the path as a URL-encoded ``name=value`` pair. Pairs are separated by
``&`` or ``/`` and may come in any order, so both of these are valid::

    2021-04-02/page_id=7&run_id=1&topic=cat&...&fetched_at=2021-04-02+12%3A00%3A00.json
    topic=cat/rating=g/.../page_id=7.json

A name that is too long for the file system continues in a subfolder, with ``~`` on both sides of
the path separator.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_element_at,
    try_url_decode,
    try_validate_utf8,
    unix_millis,
    url_encode,
)

from pawtally.functions.times import format_iso_date
from pawtally.operators.versions import drop_copies
from pawtally.schemas import GIF_SEARCH_PAGES
from pawtally.sources import folders
from pawtally.sources.file_trees import FileTree
from pawtally.sources.tables import file_stream_reader
from pawtally.sources.versioned import AppendOnlyTable
from pawtally.workspace import scratch_scope

REQUEST_TYPES = {
    name: data_type
    for name, data_type in GIF_SEARCH_PAGES.types.items()
    if name != "body"
}

_MAX_NAME_LENGTH = 200
_SEGMENT_SEPARATOR = "~/~"
_FILE_METADATA_SCHEMA = "path string, modificationTime timestamp, length long"
_BINARY_FILE_SCHEMA = f"{_FILE_METADATA_SCHEMA}, content binary"


class _ArrivalLog(AppendOnlyTable):
    """A log of discovered files. It is never compacted, since a stream would reprocess it all."""

    def __init__(
        self, spark: SparkSession, folder: str, rows_per_file: int | None
    ) -> None:
        super().__init__(spark, folder, ["path"])
        self._options = {"maxRecordsPerFile": rows_per_file or 0}


def response_path() -> Column:
    """Build a response's path, relative to the landing folder, from the request columns."""
    pairs = (
        concat(lit(f"{n}="), url_encode(col(n).cast("string"))) for n in REQUEST_TYPES
    )
    # An asterisk is valid in a URL, but would turn the path into a glob pattern.
    name = replace(concat_ws("&", *pairs), lit("*"), lit("%2A"))
    segmented_name = regexp_replace(
        name, f".{{{_MAX_NAME_LENGTH}}}(?=.)", f"$0{_SEGMENT_SEPARATOR}"
    )
    return concat(format_iso_date("fetched_at"), lit("/"), segmented_name, lit(".json"))


def write_responses(pages_df: DataFrame, folder: str) -> None:
    """Write each page's body, byte for byte, to its own file. Empty bodies are skipped.

    Tasks write through Arrow because Spark's writers cannot set file names or omit the trailing
    newline. Each file is written atomically, and task retries are idempotent.
    """
    file_system, path = folders.resolve_path(pages_df.sparkSession, folder)
    file_system.mkdirs(path)
    uri = file_system.makeQualified(path).toUri().toASCIIString()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            targets = [f"{root}/{name}" for name in batch["name"].to_pylist()]
            for parent in set(map(posixpath.dirname, targets)):
                arrow_fs.create_dir(parent)
            for target, body in zip(targets, batch["body"], strict=True):
                temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
                with arrow_fs.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                arrow_fs.move(temp_path, target)
            yield batch.select(["name"])

    responses_df = drop_copies(pages_df.filter(col("body") != ""), GIF_SEARCH_PAGES.key)
    output_df = responses_df.select(
        response_path().alias("name"), col("body").cast("binary")
    )
    output_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def scan_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively, with one row per file. Each task reads many small files."""
    return read_response_contents(list_responses(spark, folder), folder)


def list_responses(spark: SparkSession, folder: str) -> DataFrame:
    """List files for `read_response_contents`, using Spark's listing if Arrow lacks access."""
    tree = FileTree.at(spark, folder)
    if tree.is_reachable():
        return tree.files(spark)
    return spark.read.load(
        folders.escape_glob(folder), "binaryFile", recursiveFileLookup=True
    )


def read_response_contents(files_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``content`` column to the listed files, unless it is already present."""
    if "content" in files_df.columns:
        return files_df
    return FileTree.at(files_df.sparkSession, folder).with_contents(files_df)


def note_arrivals(
    spark: SparkSession, folder: str, arrivals: str, files_per_batch: int | None = None
) -> None:
    """Append a folder's new paths to the log at ``arrivals``, at most one batch per log file."""
    with scratch_scope():
        files_df = FileTree.at(spark, folder).files(spark)
        _ArrivalLog(spark, arrivals, files_per_batch).append(
            files_df, may_repeat=lit(True)
        )


def stream_responses(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    arrivals: str | None = None,
) -> DataFrame:
    """Streaming version of `scan_responses`. By default, all pending files form one micro-batch.

    If ``arrivals`` is set, the stream reads the log that `note_arrivals` maintains there, so Spark
    only has to track the log's few files.
    """
    files_per_trigger = 1 if arrivals and files_per_batch else files_per_batch
    reader = file_stream_reader(spark, files_per_trigger).option(
        "recursiveFileLookup", True
    )
    if not arrivals:
        return reader.load(
            folders.escape_glob(folder), "binaryFile", _BINARY_FILE_SCHEMA
        )
    arrivals_df = reader.load(
        folders.escape_glob(arrivals), "parquet", _FILE_METADATA_SCHEMA
    )
    return read_response_contents(arrivals_df, folder)


def to_search_pages(scan_df: DataFrame) -> DataFrame:
    """Convert scanned responses to the search feed's columns, plus ``file`` and ``body_bytes``.

    Request parameters that are missing from the path or malformed are null. A file that is not
    valid UTF-8 cannot be JSON, and its ``body`` is Base64-encoded.
    """
    path = regexp_replace(replace("path", lit(_SEGMENT_SEPARATOR)), r"\.json\z", "")

    def extract_param(name: str) -> Column:
        matches = regexp_extract_all(path, lit(f"[/&]{name}=([^/&]*)"))
        return try_url_decode(try_element_at(matches, lit(-1)))

    text = try_validate_utf8(col("content").cast("string"))
    return scan_df.select(
        *(
            extract_param(name).try_cast(data_type).alias(name)
            for name, data_type in REQUEST_TYPES.items()
        ),
        coalesce(text, base64("content")).alias("body"),
        col("path").alias("file"),
        unix_millis("modificationTime").alias("modified_at"),
        col("length").alias("body_bytes"),
    )
