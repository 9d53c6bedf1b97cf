"""Plain Parquet tables with crash-safe, idempotent writes.

Rows are first written to a temporary directory, whose name hides it from readers, and then moved
into place. Replaced data is deleted only if the same writer created it. Older data is moved to a
``_replaced`` directory, which no job reads and the owner may clear at any time. Concurrent writers
to the same table are not supported.
"""

from __future__ import annotations

import operator
import posixpath
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import StructType

from pawtally.sources import folders


class _AtomicFolder:
    """A directory whose subdirectories are published and replaced by atomic renames."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._spark = spark
        self._own: set[str] = set()
        self._schema: StructType | None = None
        self._options: dict[str, int | str] = {}

    def _names(self, pattern: str) -> list[str]:
        return [
            posixpath.basename(p)
            for p in folders.glob_paths(self._spark, self.folder, pattern)
        ]

    def _draft(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        path = folders.unused(f"{self.folder}/_drafts", "")
        df.write.options(**self._options).partitionBy(*partition_by).parquet(path)
        return path

    def _install(self, temp_path: str, name: str) -> None:
        self._retire(name)
        folders.move(self._spark, temp_path, f"{self.folder}/{name}")

    def _retire(self, name: str) -> None:
        file_system, path = folders.resolve_path(self._spark, f"{self.folder}/{name}")
        if name in self._own or posixpath.dirname(name) in self._own:
            self._own.discard(name)
            file_system.delete(path, True)
        elif file_system.exists(path):
            backup_path = folders.unused(
                f"{self.folder}/_replaced", f"{name.strip('_')}-"
            )
            folders.move(self._spark, f"{self.folder}/{name}", backup_path)

    def _read(self, *paths: str) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        df = reader.option("recursiveFileLookup", True).parquet(*paths)
        self._schema = df.schema
        return df


def overwrite_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df``, which may derive from it, and read it back."""
    _replace(df, folder, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _replace(df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    parent, name = posixpath.split(folder)
    parent_folder = _AtomicFolder(df.sparkSession, parent or ".")
    parent_folder._install(parent_folder._draft(df, partition_by), name)


def move_to_replaced(spark: SparkSession, folder: str) -> None:
    """Move ``folder`` into its sibling ``_replaced`` directory."""
    parent, name = posixpath.split(folder)
    _AtomicFolder(spark, parent or ".")._retire(name)


class AppendOnlyTable(_AtomicFolder):
    """A deduplicated, append-only table written in numbered loads, such as a staging table.

    ``key_columns`` uniquely identify a row. The first should increase with arrival order, like a
    record number or fetch time, because it is used to skip the files of older loads. Each
    ``loads=<first>-<last>`` subdirectory contains one load, or several after `compact`.
    """

    COMPACTED_TOGETHER = 16

    def __init__(
        self, spark: SparkSession, folder: str, key_columns: Sequence[str]
    ) -> None:
        super().__init__(spark, folder)
        self._identity = list(key_columns)

    def last_load(self) -> int:
        """Return the latest load number, or 0 if there are no loads."""
        return max((loads[-1] for loads in self._groups()), default=0)

    def read(self, after: int = 0) -> DataFrame:
        """Read all loads, or those after a given load that is not compacted with later ones."""
        paths = self._paths(after)
        if not paths:
            raise FileNotFoundError(f"{self.folder} holds no load after {after}")
        return self._read(*paths)

    def size_in_bytes(self, after: int = 0) -> int:
        """Return the total size of the files that `read` would scan."""
        return sum(
            folders.size_in_bytes(self._spark, path) for path in self._paths(after)
        )

    def read_around(self, df: DataFrame, column: str) -> DataFrame:
        """Read the rows within the min/max range of ``column`` in ``df``, skipping other files."""
        return self.read().filter(_get_range_filter_and_count(df, column)[0])

    def append(self, df: DataFrame, may_repeat: Column | None = None) -> None:
        """Append any new rows in ``df`` as the next load. ``df`` must already be deduplicated.

        The first load defines the schema and may be empty. Later loads are deduplicated against
        existing rows matching the ``may_repeat`` predicate. It defaults to the range of the first
        key column in ``df``, which takes a second pass, so materialize expensive inputs.
        """
        load_number = self.last_load() + 1
        if load_number > 1:
            if may_repeat is None:
                may_repeat, count = _get_range_filter_and_count(df, self._identity[0])
                if not count:
                    return
            existing_df = self.read().filter(may_repeat)
            df = df.join(existing_df, self._identity, "left_anti").to(
                existing_df.schema
            )
        temp_path, self._schema = self._draft(df), df.schema
        if load_number > 1 and self._read(temp_path).isEmpty():
            file_system, path = folders.resolve_path(self._spark, temp_path)
            file_system.delete(path, True)
        else:
            self._add(temp_path, range(load_number, load_number + 1))

    def compact(self) -> None:
        """Merge the newest subdirectories while enough of them are in the same size tier.

        A table with n loads keeps O(log n) subdirectories and writes each row O(log n) times.
        """
        while True:
            groups = self._groups()
            tier = [loads for loads in groups if len(loads) <= len(groups[-1])]
            if len(tier) < self.COMPACTED_TOGETHER:
                return
            merged = range(tier[0].start, tier[-1].stop)
            self._add(
                self._draft(self.read(after=merged.start - 1).hint("rebalance")), merged
            )

    def _add(self, temp_path: str, loads: range) -> None:
        self._install(temp_path, self._name(loads))
        self._own.add(self._name(loads))
        for name in set(self._names("loads=*")) - set(map(self._name, self._groups())):
            self._retire(name)

    def _groups(self) -> list[range]:
        """Return subdirectory load ranges in order, excluding those superseded by compaction."""
        bounds = (
            map(int, name.split("=")[1].split("-")) for name in self._names("loads=*")
        )
        groups: list[range] = []
        for first, last in sorted(
            map(tuple, bounds), key=lambda pair: (pair[0], -pair[1])
        ):
            if not groups or first >= groups[-1].stop:
                groups.append(range(first, last + 1))
        return groups

    def _paths(self, after: int) -> list[str]:
        later_groups = (loads for loads in self._groups() if loads[-1] > after)
        return [f"{self.folder}/{self._name(loads)}" for loads in later_groups]

    @staticmethod
    def _name(loads: range) -> str:
        return f"loads={loads[0]}-{loads[-1]}"


def _get_range_filter_and_count(df: DataFrame, column: str) -> tuple[Column, int]:
    """Return a predicate for the min/max range of ``column`` in ``df``, and the row count."""
    # Collect the bounds as strings to avoid converting timestamps through Python's time zone.
    bound_exprs = (agg_func(column).cast("string") for agg_func in (F.min, F.max))
    *bounds, count = df.agg(*bound_exprs, F.count("*")).first()
    lower, upper = (lit(bound).cast(df.schema[column].dataType) for bound in bounds)
    return col(column).between(lower, upper), count


class _TransactionalFolder(_AtomicFolder):
    """A directory that supports all-or-nothing replacement of multiple paths.

    An update commits when its temporary directory is renamed to ``_pending``. The paths are then
    moved one by one; after a failure, the next reader or writer completes the remaining moves.
    """

    _PENDING, _OBSOLETE = "_pending", "_obsolete"

    def _swap_in(self, temp_path: str, obsolete: Iterable[str]) -> None:
        """Commit the subdirectories of ``temp_path`` and remove the ``obsolete`` relative paths."""
        folders.write_text_file(
            self._spark, f"{temp_path}/{self._OBSOLETE}", "\n".join(obsolete)
        )
        self._install(temp_path, self._PENDING)
        self._own.add(self._PENDING)
        self._finish_update()

    def _finish_update(self) -> None:
        pending = f"{self.folder}/{self._PENDING}"
        if not folders.exists(self._spark, f"{pending}/{self._OBSOLETE}"):
            return
        for name in folders.read_text_file(
            self._spark, f"{pending}/{self._OBSOLETE}"
        ).splitlines():
            self._retire(name)
        for name in self._names(f"{self._PENDING}/*=*"):
            self._install(f"{pending}/{name}", name)
            if self._PENDING in self._own:
                self._own.add(name)
        self._retire(self._PENDING)


class PartitionedTable(_TransactionalFolder):
    """A table partitioned by a date or numeric ``column``, with values passed as strings."""

    def __init__(self, spark: SparkSession, folder: str, ddl: str, column: str) -> None:
        super().__init__(spark, folder)
        self._ddl = ddl
        self._column = column

    def exists(self) -> bool:
        return folders.exists(self._spark, self.folder)

    def create(self, df: DataFrame) -> None:
        _replace(df, self.folder, [self._column])
        self._own.update(self._names("*=*"))

    def read(self) -> DataFrame:
        self._finish_update()
        return self._spark.read.schema(self._ddl).parquet(self.folder)

    def read_partitions(self, values: Iterable[str | None]) -> DataFrame:
        """Read the given partitions. Filtering `read` would first list every partition's files."""
        if not self.exists():
            raise FileNotFoundError(f"{self.folder} holds no table")
        self._finish_update()
        paths = (f"{self.folder}/{self._name(value)}" for value in values)
        reader = self._spark.read.schema(self._ddl).option("basePath", self.folder)
        return reader.parquet(
            *(path for path in paths if folders.exists(self._spark, path))
        )

    def replace_partitions(self, df: DataFrame, values: Iterable[str | None]) -> None:
        """Overwrite the given partitions with ``df``, dropping any that receive no rows."""
        temp_path = self._draft(df, [self._column])
        written = map(
            posixpath.basename, folders.glob_paths(self._spark, temp_path, "*=*")
        )
        self._swap_in(temp_path, set(map(self._name, values)).difference(written))

    def _name(self, value: str | None) -> str:
        return (
            f"{self._column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        )


class KeyedTable(_TransactionalFolder):
    """A copy-on-write table in which an update rewrites only the files containing its keys.

    Files are range-partitioned and sorted by ``key``, or by ``order`` first when adjacent keys are
    unrelated. Either way, rows that tend to change together are clustered in few files. An update
    writes to a new ``version=<number>`` subdirectory, and new keys touch no existing files.
    """

    # Target number of files per table, subject to the file size limits.
    FILES = 32
    MIN_FILE_BYTES, MAX_FILE_BYTES = 192 << 10, 64 << 20

    # Once this many small files accumulate, the next update compacts them.
    SCRAPS = 8

    # A batch is mostly recent keys plus a few old ones. Push down this many of its lowest keys as
    # literals and the rest as one range, so that the scan skips the ranges in between.
    NAMED_KEYS = 500

    # Above this row count there are too many old keys to list; literals would only slow the scan.
    LARGE_BATCH = 10 * NAMED_KEYS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        order: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, folder)
        self._key = list(key)
        self._order = [*order, *key]

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        self._finish_update()
        return max(
            (int(name.split("=")[1]) for name in self._names("version=*")), default=0
        )

    def read(self) -> DataFrame:
        self._finish_update()
        return self._read(self.folder)

    def update(
        self,
        version: int,
        transform: Callable[[DataFrame | None], DataFrame],
        keys: DataFrame,
        on_change: Callable[[DataFrame | None, DataFrame], None] | None = None,
        added_bytes: int = 0,
    ) -> None:
        """Rewrite the files containing ``keys`` by applying ``transform`` to their rows.

        On the first update, ``transform`` receives ``None`` and returns the whole table.
        ``added_bytes`` estimates how much data it adds. ``on_change`` receives the old and new rows
        before the commit, so it is called again on retry. Already committed versions are skipped.
        """
        current_version = self.version()
        if version <= current_version:
            return
        sizes = self._file_sizes()
        bytes_per_file = (sum(sizes.values()) + added_bytes) / self.FILES
        target_bytes = min(
            max(bytes_per_file, self.MIN_FILE_BYTES), self.MAX_FILE_BYTES
        )
        before_df, replaced_files = None, set()
        if current_version:
            replaced_files = self._files_holding(keys) | self._scraps(
                sizes, target_bytes
            )
            before_df = self._read(
                *(f"{self.folder}/{file}" for file in replaced_files)
            )

        num_files = ceil(
            (sum(sizes[file] for file in replaced_files) + added_bytes) / target_bytes
        )
        df = transform(before_df).repartitionByRange(max(num_files, 1), *self._order)
        temp_path = folders.unused(f"{self.folder}/_drafts", "")
        df.sortWithinPartitions(self._order).write.parquet(
            f"{temp_path}/version={version}"
        )
        self._schema = df.schema
        if on_change:
            on_change(before_df, self._read(temp_path))

        active_dirs = {
            posixpath.dirname(file) for file in sizes.keys() - replaced_files
        }
        parents = {file: posixpath.dirname(file) for file in replaced_files}
        self._swap_in(
            temp_path,
            {
                file if parent in active_dirs else parent
                for file, parent in parents.items()
            },
        )

    def _file_sizes(self) -> dict[str, int]:
        sizes = folders.file_sizes(self._spark, self.folder, "version=*/part-*")
        return {"/".join(path.split("/")[-2:]): size for path, size in sizes.items()}

    def _files_holding(self, keys: DataFrame) -> set[str]:
        """Find files containing ``keys`` by joining on key columns, to avoid needless rewrites."""
        df = self.read()
        file_col = substring_index("_metadata.file_path", "/", -2).alias("held_in")
        candidates_df = df.filter(self._may_hold(df, keys)).select(*self._key, file_col)
        matched_df = candidates_df.join(keys.select(self._key).distinct(), self._key)
        return {
            row.held_in for row in matched_df.select("held_in").distinct().collect()
        }

    def _may_hold(self, df: DataFrame, keys: DataFrame) -> Column:
        """Build a file-skipping predicate that matches at least every row with one of ``keys``."""
        first_key = self._key[0]
        range_filter, count = _get_range_filter_and_count(keys, first_key)
        if count > self.LARGE_BATCH:
            return range_filter
        sorted_df = keys.select(first_key).dropna().distinct().orderBy(first_key)
        lowest_keys = sorted_df.select(col(first_key).cast("string")).take(
            self.NAMED_KEYS + 1
        )
        values = [
            lit(text).cast(df.schema[first_key].dataType) for (text,) in lowest_keys
        ]
        literals = values[: self.NAMED_KEYS]
        range_starts = values[self.NAMED_KEYS :]
        # Parquet pushdown reduces an IN list of more than ten values to its min/max range.
        in_filters = [
            col(first_key).isin(literals[i : i + 10])
            for i in range(0, len(literals), 10)
        ]
        range_filters = [col(first_key) >= start for start in range_starts]
        return reduce(operator.or_, range_filters + in_filters, lit(False))

    def _scraps(self, sizes: dict[str, int], target_bytes: float) -> set[str]:
        small_files = sorted(
            (file for file in sizes if sizes[file] < target_bytes / 8), key=sizes.get
        )
        return (
            set(small_files[: self.SCRAPS])
            if len(small_files) >= self.SCRAPS
            else set()
        )


class MergedTable(KeyedTable):
    """A keyed table updated incrementally from the loads of an append-only ``source``.

    ``merge`` receives the affected table rows (``None`` on the first update) and the rows of the
    pending loads. ``keys`` maps the pending rows to the ``key`` values they can affect. The table
    version is the number of the last merged load, so a restarted job picks up any pending loads
    and each load is merged exactly once.
    """

    def __init__(
        self,
        folder: str,
        source: AppendOnlyTable,
        merge: Callable[[DataFrame | None, DataFrame], DataFrame],
        key: Sequence[str],
        keys: Callable[[DataFrame], DataFrame] = lambda df: df,
        order: Sequence[str] = (),
    ) -> None:
        super().__init__(source._spark, folder, key, order)
        self.source = source
        self._merge = merge
        self._keys = keys

    def catch_up(self) -> None:
        """Merge all pending source loads into the table."""
        last_merged = self.version()
        last_load = self.source.last_load()
        if last_merged < last_load:
            pending_df = self.source.read(last_merged)
            size = self.source.size_in_bytes(last_merged)
            self.update(
                last_load,
                lambda df: self._merge(df, pending_df),
                self._keys(pending_df),
                None,
                size,
            )
            self.source.compact()
