"""Ingestion steps shared by all feeds: stage, merge and audit."""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from pawtally.operators.columns import union_by_name
from pawtally.operators.merge import changed_keys, upsert, with_null_order_columns
from pawtally.schemas import Table
from pawtally.sources import folders
from pawtally.sources.deliveries import FileLog
from pawtally.sources.landing import (
    LINE,
    damaged_lines,
    filter_well_formed_rows,
    line_counts,
)
from pawtally.sources.tables import read_table_or_empty, stream_files, table_size_bytes
from pawtally.sources.versioned import AppendOnlyTable, KeyedTable, move_to_replaced
from pawtally.workspace import (
    materialize,
    output_folder,
    run_concurrently,
    scratch_scope,
)

log = logging.getLogger(__name__)

TABLE_METRICS = ("staged_rows", "final_rows", "changed_keys")


class Loader(ABC):
    """Loads one feed into one final table, as a batch job or in streaming micro-batches.

    Maintains the following under ``<out_dir>/<name>``:

    * ``settings.txt``: the settings used to build these tables;
    * ``files``: the processed feed files, with line counts for JSON files in ``lines``;
    * ``staging``: all accepted records, deduplicated;
    * ``quarantine``: rejected input, with rejection reasons;
    * ``final``: the keyed table, initialized from the store in the data directory, if any;
    * ``audit``: per-topic counts of inserts, changes and table rows for each merge.

    Each step checks the state of these tables and skips completed work. Loads are therefore
    idempotent and can be interrupted at any point and rerun with the same or additional input.
    """

    name: str
    feed: Table
    store: Table
    # Deduplication key for staged records, and the columns that order them by recency.
    identity: Sequence[str]
    order: Sequence[str]
    # Final table columns that are preserved on update.
    keep: Sequence[str] = ()
    # Columns that precede the key when range-partitioning the final table's files.
    filed_by: Sequence[str] = ()

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = f"{output_folder(spark, out_dir)}/{self.name}"
        self.files = FileLog(spark, f"{self.folder}/files")
        self.final = KeyedTable(
            spark, f"{self.folder}/final", self.store.key, self.filed_by
        )
        self._settings_file = f"{self.folder}/settings.txt"
        self._logs: list[AppendOnlyTable] = []
        self.staging = self.open_log("staging", self.identity)
        self.rejects = self.open_log("quarantine/records", self.identity)
        self.damaged = self.open_log("quarantine/lines", ["file", "raw_line"])
        self.lines = self.open_log("lines", ["modified_at", "file"])
        self.audit = self.open_log("audit", ["version"])

    def open_log(self, name: str, key_cols: Sequence[str]) -> AppendOnlyTable:
        """Open an append-only table and register it for compaction after each load."""
        self._logs.append(
            AppendOnlyTable(self.spark, f"{self.folder}/{name}", key_cols)
        )
        return self._logs[-1]

    @abstractmethod
    def stage(self, requested_df: DataFrame) -> None:
        """Append new, valid records to staging and quarantine invalid records."""

    def settings(self) -> str:
        """Return a string identifying the settings that determine which records are staged."""
        return ""

    def requested(self, raw_df: DataFrame) -> DataFrame:
        """Return the feed records that this loader should process."""
        return raw_df

    def withdraw(self, waiting: DataFrame, version: int) -> DataFrame | None:
        """Retract and return the staged records superseded by the pending records, if any."""
        return None

    def staged(self) -> DataFrame:
        """Return the staged records that have not been retracted."""
        return self.staging.read()

    def as_changes(self, staged_df: DataFrame) -> DataFrame:
        """Return the staged records to merge, with all columns of the final table."""
        return staged_df

    def stored_topic(self) -> Column:
        """Return the topic expression used to group final table rows in the audit."""
        return col("topic")

    def run(self) -> DataFrame:
        """Load the files that have landed since the last run and return the final table."""
        self.adopt_settings()
        self.load_new_input()
        return self.table()

    def adopt_settings(self) -> None:
        """Save the settings, archiving any tables built with different ones to force a rebuild.

        An incremental load would retain records that no longer match and miss those that now do.
        """
        settings = self.settings()
        if folders.exists(self.spark, self._settings_file):
            _, saved_settings = folders.read_text_file(
                self.spark, self._settings_file
            ).split("\n", 1)
            if saved_settings == settings:
                return
            log.warning(
                "rebuilding %s from the feed: it was built for %s",
                self.folder,
                saved_settings,
            )
            move_to_replaced(self.spark, self.folder)
        folders.write_text_file(
            self.spark, self._settings_file, f"{uuid.uuid4().hex}\n{settings}"
        )

    def build(self) -> str:
        """Return the current build ID, which changes whenever the tables are rebuilt."""
        return folders.read_text_file(self.spark, self._settings_file).split("\n", 1)[0]

    def load_new_input(self) -> None:
        self.files.load_new_files(self.data_dir, self.feed, self.load)

    def stream_input(self, files_per_batch: int | None) -> DataFrame:
        """Return the input as a streaming DataFrame whose micro-batches can be passed to `load`."""
        return stream_files(self.spark, self.data_dir, self.feed, files_per_batch)

    def input_lookout(self, files_per_batch: int | None) -> Callable[[], None] | None:
        """Return a callback that polls for new files, or None if the stream discovers them."""
        return None

    def load(self, raw_df: DataFrame) -> None:
        """Stage, merge and audit one delivery or streaming micro-batch."""
        with scratch_scope():
            # A previous load may have been interrupted between staging and merging.
            self.merge()
            self.stage(self.requested(self._without_damage(raw_df)))
            self.merge()
        for table in self._logs:
            table.compact()

    def table(self) -> DataFrame:
        """Return the final table without its internal ordering columns."""
        return self.final.read().select(self.store.columns)

    def table_figures(self) -> DataFrame:
        """Return rows that sum to the current `TABLE_METRICS` per topic, using only the audit."""
        is_latest_version = col("version") == self.final.version()
        return self.audit.read().select(
            "topic",
            col("stage_added").alias("staged_rows"),
            when(is_latest_version, col("rows_after")).alias("final_rows"),
            "changed_keys",
        )

    def merge(self) -> None:
        """Merge pending staged loads, rewriting only the affected files, and audit the result."""
        merged_version = self.final.version()
        version = self.staging.last_load()
        if merged_version == version:
            return
        pending_df = self.staging.read(after=merged_version)
        retracted_df = self.withdraw(pending_df, version) if merged_version else None
        delta_df = pending_df.withColumn("stage_added", lit(1))
        if retracted_df is not None:
            delta_df = union_by_name(
                [delta_df, retracted_df.withColumn("stage_added", lit(-1))]
            )
        self.final.update(
            version,
            partial(self._merged, waiting=pending_df, withdrawn=retracted_df),
            keys=self.as_changes(delta_df),
            on_change=partial(self._record_audit, moves=delta_df, version=version),
            added_bytes=self.staging.size_in_bytes(merged_version)
            + (0 if merged_version else self._store_bytes()),
        )

    def _without_damage(self, raw_df: DataFrame) -> DataFrame:
        """Quarantine malformed lines, record line counts and return the well-formed rows."""
        if LINE not in raw_df.columns:
            return raw_df
        parsed_df = materialize(raw_df)
        run_concurrently(
            self.spark,
            lambda: self.damaged.append(damaged_lines(parsed_df)),
            lambda: self.lines.append(line_counts(parsed_df)),
        )
        return filter_well_formed_rows(parsed_df)

    def _initial_rows(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.data_dir, self.store)

    def _store_bytes(self) -> int:
        return table_size_bytes(self.spark, self.data_dir, self.store)

    def _merged(
        self,
        target_df: DataFrame | None,
        waiting: DataFrame,
        withdrawn: DataFrame | None = None,
    ) -> DataFrame:
        key_cols = list(self.store.key)
        changes_df = self.as_changes(waiting)
        if target_df is None:
            target_df = with_null_order_columns(
                self._initial_rows(), changes_df, self.order
            )
        elif withdrawn is not None:
            # Reset retracted keys to their initial rows and replay their remaining staged records.
            retracted_keys_df = self.as_changes(withdrawn).select(key_cols).distinct()
            restored_df = self._initial_rows().join(
                retracted_keys_df, key_cols, "left_semi"
            )
            replayed_df = self.as_changes(self.staged()).join(
                retracted_keys_df, key_cols, "left_semi"
            )
            unaffected_df = target_df.join(
                retracted_keys_df, key_cols, "left_anti"
            ).select(target_df.columns)
            target_df = union_by_name([unaffected_df, restored_df])
            changes_df = union_by_name([changes_df, materialize(replayed_df)])
        return upsert(target_df, changes_df, key_cols, self.order, keep=self.keep)

    def _record_audit(
        self,
        before_df: DataFrame | None,
        after_df: DataFrame,
        moves: DataFrame,
        version: int,
    ) -> None:
        """Audit a merge by diffing only the rewritten rows and updating the previous row counts."""
        key_cols = list(self.store.key)
        topic = self.stored_topic().alias("topic")
        if before_df is None:
            before_df = self._initial_rows()
            initial_counts = {"rows_after": lit(1), "staged_rows": lit(0)}
            baseline_df = before_df.select(topic).withColumns(initial_counts)
        else:
            previous_audit_df = self.audit.read().filter(
                col("version") == self.final.version()
            )
            baseline_df = previous_audit_df.select("topic", "rows_after", "staged_rows")
        changes_df = changed_keys(
            before_df, after_df, key_cols, self.store.columns
        ).select(topic, col("added").alias("final_added"))

        def sum_or_zero(col_name: str) -> Column:
            return zeroifnull(F.sum(col_name))

        audit_df = (
            union_by_name(
                [baseline_df, moves.select("topic", "stage_added"), changes_df]
            )
            .groupBy(lit(version).alias("version"), "topic")
            .agg(
                sum_or_zero("stage_added").alias("stage_added"),
                (sum_or_zero("staged_rows") + sum_or_zero("stage_added")).alias(
                    "staged_rows"
                ),
                sum_or_zero("rows_after").alias("rows_before"),
                (sum_or_zero("rows_after") + sum_or_zero("final_added")).alias(
                    "rows_after"
                ),
                sum_or_zero("final_added").alias("final_added"),
                count("final_added").alias("changed_keys"),
            )
        )
        self.audit.append(audit_df, may_repeat=col("version") == version)
        if log.isEnabledFor(logging.INFO):
            for entry in (
                self.audit.read().filter(col("version") == version).toLocalIterator()
            ):
                log.info("merged into %s: %s", self.store.name, entry.asDict())
