"""Track which feed files have been loaded, so that each run reads only new files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis

from pawtally.schemas import Table
from pawtally.sources.tables import get_file_metadata, list_files, read_files
from pawtally.sources.versioned import AppendOnlyTable

LoadCallback = Callable[[DataFrame], None]

_FILE_IDENTITY = ["modified_at", "path", "length"]


class FileLog(AppendOnlyTable):
    """A log of loaded files. A rewritten file is treated as new.

    Files are recorded only after the load callback returns, so they are reprocessed after an
    interrupted run. The callback is skipped when there are no new files, except on the first run.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, _FILE_IDENTITY)

    def load_new_files(self, data_dir: str, feed: Table, load_fn: LoadCallback) -> None:
        """Call ``load_fn`` with the rows of a feed's new files.

        Only file paths are collected to the driver, as with any scan.
        """
        new_files_df = self._unread(list_files(self._spark, data_dir, feed))
        paths = [row.path for row in new_files_df.select("path").collect()]
        if paths or not self.last_load():
            load_fn(read_files(self._spark, data_dir, feed, paths))
            self._note(new_files_df)

    def load_new_contents(self, scan_df: DataFrame, load_fn: LoadCallback) -> None:
        """Call ``load_fn`` with the new files in a whole-file scan.

        Files older than the oldest new file are not opened.
        """
        new_files_df = self._unread(get_file_metadata(scan_df))
        if self.last_load():
            (min_mtime,) = new_files_df.agg(F.min("modified_at")).first()
            if min_mtime is None:
                return
            recent_df = scan_df.filter(
                col("modificationTime") >= timestamp_millis(lit(min_mtime))
            )
            scan_df = recent_df.join(new_files_df.select("path"), "path", "left_semi")
        load_fn(scan_df)
        self._note(new_files_df)

    def _unread(self, files_df: DataFrame) -> DataFrame:
        return (
            files_df.join(self.read(), _FILE_IDENTITY, "left_anti")
            if self.last_load()
            else files_df
        )

    def _note(self, files_df: DataFrame) -> None:
        self.append(files_df, may_repeat=lit(False))
        self.compact()
