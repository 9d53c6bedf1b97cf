"""Distributed listing and reading of folders with millions of small files.

Spark's file sources collect every path to the driver, and a streaming source does so three times.
Here the executors list and read the files, and the listing is an ordinary DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis

from pawtally.operators.columns import union_by_name
from pawtally.operators.skew import get_shuffle_partitions
from pawtally.sources import folders
from pawtally.workspace import materialize

_ENTRY_SCHEMA = "path string, modified_at long, length long, is_folder boolean"
_BATCH_ENTRIES, _BATCH_BYTES = 10_000, 4 << 20


@dataclass(frozen=True)
class FileTree:
    """A directory tree, addressed as ``folder`` in Spark and as ``uri`` in Arrow."""

    folder: str
    uri: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> FileTree:
        return cls(folders.qualify_path(spark, folder), folders.as_uri(spark, folder))

    def is_reachable(self) -> bool:
        """Return whether Arrow can access the folder. It supports fewer file systems than Spark."""
        try:
            arrow_fs, root = FileSystem.from_uri(self.uri)
            return arrow_fs.get_file_info(root).type == FileType.Directory
        except (OSError, pa.ArrowException):
            return False

    def files(self, spark: SparkSession) -> DataFrame:
        """List files breadth-first, returning the ``binaryFile`` columns except ``content``."""
        pending_df = spark.range(1, numPartitions=1).select(lit(self.folder))
        levels = []
        while True:
            levels.append(materialize(pending_df.mapInArrow(self._list, _ENTRY_SCHEMA)))
            subfolders_df = levels[-1].filter("is_folder").select("path")
            if subfolders_df.isEmpty():
                break
            pending_df = subfolders_df.repartition(
                spark.sparkContext.defaultParallelism
            )
        mtime = timestamp_millis("modified_at").alias("modificationTime")
        return (
            union_by_name(levels).filter("length > 0").select("path", mtime, "length")
        )

    def with_contents(self, files_df: DataFrame) -> DataFrame:
        """Add a ``content`` column to batch or streaming rows from `files`."""
        repartitioned_df = files_df.repartition(
            get_shuffle_partitions(files_df), "path"
        )
        return repartitioned_df.mapInArrow(
            self._read, f"{files_df.schema.toDDL()}, content binary"
        )

    def _list(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(self.uri)
        for parent in (path for batch in batches for path in batch[0].to_pylist()):
            selector = FileSelector(
                root + parent.removeprefix(self.folder), allow_not_found=True
            )
            entries = list(filter(_is_visible, arrow_fs.get_file_info(selector)))
            for start in range(0, len(entries), _BATCH_ENTRIES):
                chunk = entries[start : start + _BATCH_ENTRIES]
                yield pa.RecordBatch.from_pylist(
                    [_entry_to_dict(parent, entry) for entry in chunk]
                )

    def _read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(self.uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                with arrow_fs.open_input_file(
                    root + path.removeprefix(self.folder)
                ) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    columns = [
                        *batch[end - len(contents) : end].columns,
                        pa.array(contents),
                    ]
                    yield pa.RecordBatch.from_arrays(
                        columns, [*batch.schema.names, "content"]
                    )
                    contents, buffered_bytes = [], 0


def _is_visible(entry: FileInfo) -> bool:
    """Return whether to list an entry. Like Spark, skip temporary and metadata files by name."""
    name = entry.base_name
    is_hidden = name.startswith(".") or (name.startswith("_") and "=" not in name)
    is_file_or_dir = entry.type in (FileType.File, FileType.Directory)
    return is_file_or_dir and not is_hidden and not name.endswith("._COPYING_")


def _entry_to_dict(parent: str, entry: FileInfo) -> dict:
    return {
        "path": f"{parent}/{entry.base_name}",
        "modified_at": (entry.mtime_ns or 0) // 1_000_000,
        "length": entry.size or 0,
        "is_folder": not entry.is_file,
    }
