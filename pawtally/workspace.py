"""Storage for intermediate results, and helpers for reusing them across multiple writes.

All data is written to the shared folder configured by ``spark.checkpoint.dir``, so results
survive executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pawtally.sources import folders

_EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pawtally-"))
    return spark.sparkContext.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new folder that is deleted on application exit."""
    return out_dir or _create_temp_folder(spark, "pawtally-output-", None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing `scratch_scope` or application exits."""
    return _create_temp_folder(spark, "pawtally-scratch-", _scratch_scope.get())


def _create_temp_folder(
    spark: SparkSession, prefix: str, scope: ExitStack | None
) -> str:
    folder = folders.unused(shared_folder(spark), prefix)
    file_system, path = folders.resolve_path(spark, folder)
    file_system.mkdirs(path)
    if scope:
        scope.callback(file_system.delete, path, True)
    else:
        file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Required for streaming jobs."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to truncate the lineage.

    Unlike ``checkpoint()``, this computes the DataFrame only once, allows column pruning in later
    scans and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def keeps_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Materialize an operator's result in the shared folder, then delete its intermediate tables.

    Every pass writes its output to a table, so its shuffle files are cleaned up as soon as it
    finishes. If an executor is lost, later passes recover from that table.
    """

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = f"{create_scratch_folder(spark)}/rows"
        with scratch_scope(), session_settings(spark, _EAGER_SHUFFLE_CLEANUP_CONF):
            result_df = operator(rows, *args, **kwargs)
            result_df.write.parquet(path)
        return spark.read.schema(result_df.schema).parquet(path)

    return wrapper


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark SQL settings for actions run in this context and restore them on exit."""
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so a small write does not leave the cluster idle.

    Returns the results in input order. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
