"""Helpers for writing a stream to a table with ``foreachBatch``."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pawtally.sources.tables import create_empty_df
from pawtally.sources.versioned import KeyedTable, MergedTable
from pawtally.workspace import materialize, scratch_scope

# Maximum trigger interval with external file discovery, so discovered files are picked up promptly.
_FILE_DISCOVERY_TIMEOUT_MS = 30_000


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a stream.

    By default the stream processes all available files in one batch and stops. With a
    ``poll_every`` interval, such as ``"1 hour"``, it runs until stopped.
    """

    files_per_batch: int | None = None
    poll_every: str | None = None


def stream_into_table(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: MergedTable,
    pace: Pace,
) -> DataFrame:
    """Append each transformed batch to the table's source and merge it; then return the table."""

    def process_batch(batch_df: DataFrame) -> None:
        table.source.append(materialize(transform(batch_df)))
        table.catch_up()

    run_stream(stream_df, process_batch, table, pace)
    return table.read()


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    target_table: KeyedTable,
    pace: Pace,
    discover_files: Callable[[], None] | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch to update ``target_table``.

    Spark replays the last batch after a failure, so ``process_batch`` must be idempotent. If there
    are no new files, it receives one empty batch so that it can still create its tables or apply
    changed settings. A polling stream calls ``discover_files`` once per ``pace.poll_every``.
    """
    batch_received = threading.Event()

    def on_batch(batch_df: DataFrame, _batch_id: int | None = None) -> None:
        batch_received.set()
        with scratch_scope():
            process_batch(batch_df)

    trigger = (
        {"processingTime": pace.poll_every}
        if pace.poll_every
        else {"availableNow": True}
    )
    discovery_enabled = pace.poll_every and discover_files
    if discovery_enabled:
        jvm_trigger = stream_df.sparkSession._jvm.org.apache.spark.sql.streaming.Trigger
        interval_ms = max(jvm_trigger.ProcessingTime(pace.poll_every).intervalMs(), 1)
        trigger = {
            "processingTime": f"{min(interval_ms, _FILE_DISCOVERY_TIMEOUT_MS)} milliseconds"
        }
    query = (
        stream_df.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{target_table.folder}_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        while discovery_enabled and not query.awaitTermination(interval_ms / 1000):
            discover_files()
        query.awaitTermination()
    finally:
        query.stop()

    if not batch_received.is_set():
        on_batch(create_empty_df(stream_df.sparkSession, stream_df.schema))
