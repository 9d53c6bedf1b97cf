"""Helpers for limiting executor off-heap memory usage.

Arrow buffers in the JVM stay as large as the largest batch, and reused Python workers retain the
memory cached by their allocators. This overhead accumulates over a chain of operators.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pawtally.workspace import keeps_only_its_result, session_settings

Batches = Iterator[pa.RecordBatch]

_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def in_small_batches(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Apply `keeps_only_its_result` and limit Arrow batches by bytes as well as row count."""
    scoped_operator = keeps_only_its_result(operator)

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with session_settings(rows.sparkSession, _SMALL_BATCH_CONF):
            return scoped_operator(rows, *args, **kwargs)

    return wrapper


def map_batches(
    rows: DataFrame, convert: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``convert`` with ``mapInArrow``, then release the worker's freed memory to the OS."""

    def convert_and_release(batches: Batches) -> Batches:
        yield from convert(batches)
        release_freed_memory()

    return rows.mapInArrow(convert_and_release, schema)


def release_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    # NumPy allocates through libc, and only glibc needs an explicit trim to release memory.
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
