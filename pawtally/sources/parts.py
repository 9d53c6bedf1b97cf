"""Incrementally maintain data derived from a growing table, such as an index, as a set of parts."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pawtally.schemas import Table
from pawtally.sources import folders
from pawtally.sources.tables import list_files, read_files
from pawtally.sources.versioned import move_to_replaced

_MANIFEST_FILE = "built_from.json"


class _File(NamedTuple):
    path: str
    length: int
    modified_at: int


@dataclass(frozen=True)
class DerivedParts:
    """Immutable subfolders of ``folder``, each built from a subset of a table's files.

    Each part has a manifest of its source files, so the next `refresh` can recover from an
    interruption at any point. Only the file listing is collected to the driver, as with any scan.
    """

    spark: SparkSession
    folder: str

    def paths(self) -> list[str]:
        return folders.glob_paths(self.spark, self.folder, "part-*")

    def refresh(
        self, data_dir: str, table: Table, build: Callable[[DataFrame, str], object]
    ) -> None:
        """Call ``build`` to write a new part from the files that no existing part covers.

        An existing part is rebuilt into the new one if any of its source files was changed or
        deleted, or if their total size is less than twice that of the pending files. As a result,
        n deliveries leave about log n parts, and each row is processed about log n times. A table
        with no files still gets one part.
        """
        files_df = list_files(self.spark, data_dir, table).select(*_File._fields)
        current_files = {_File(*row) for row in files_df.collect()}
        files_by_part = {part: self._files_of(part) for part in self.paths()}
        retained_parts = [
            part for part, files in files_by_part.items() if files <= current_files
        ]
        retained_parts.sort(
            key=lambda part: _total_size(files_by_part[part]), reverse=True
        )
        pending_files = current_files.difference(
            *map(files_by_part.get, retained_parts)
        )
        while retained_parts and _total_size(
            files_by_part[retained_parts[-1]]
        ) < 2 * _total_size(pending_files):
            pending_files |= files_by_part[retained_parts.pop()]

        for part in files_by_part.keys() - retained_parts:
            move_to_replaced(self.spark, part)
        if pending_files or not retained_parts:
            temp_dir = folders.unused(f"{self.folder}/_drafts", "")
            build(
                read_files(
                    self.spark, data_dir, table, [file.path for file in pending_files]
                ),
                temp_dir,
            )
            folders.write_text_file(
                self.spark,
                f"{temp_dir}/{_MANIFEST_FILE}",
                json.dumps(sorted(pending_files)),
            )
            folders.move(self.spark, temp_dir, folders.unused(self.folder, "part-"))

    def _files_of(self, part: str) -> set[_File]:
        manifest = folders.read_text_file(self.spark, f"{part}/{_MANIFEST_FILE}")
        return {_File(*file) for file in json.loads(manifest)}


def _total_size(files: Iterable[_File]) -> int:
    return sum(file.length for file in files)
