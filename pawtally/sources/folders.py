"""Storage-independent file and folder operations using the Hadoop FileSystem API."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI, as Arrow file systems require."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern."""
    return [
        status.getPath().toString() for status in _glob_statuses(spark, folder, pattern)
    ]


def file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Map each path under ``folder`` that matches a glob pattern to its size in bytes."""
    statuses = _glob_statuses(spark, folder, pattern)
    return {status.getPath().toString(): status.getLen() for status in statuses}


def _glob_statuses(
    spark: SparkSession, folder: str, pattern: str
) -> Iterable[JavaObject]:
    file_system, glob = resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return file_system.globStatus(glob) or ()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file. The path must not already exist."""
    temp_path = unused(posixpath.dirname(path), "_draft-")
    file_system, hadoop_path = resolve_path(spark, temp_path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_text_file(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system. ``target`` must not already exist."""
    file_system, target_path = resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Atomically replace ``target`` by copying ``source`` to a sibling file and renaming it."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_system, temp_path = resolve_path(
        spark, unused(posixpath.dirname(target), "_draft-")
    )
    hadoop.FileUtil.copy(
        *resolve_path(spark, source), file_system, temp_path, False, hadoop_conf
    )

    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(file_system.getUri(), hadoop_conf)
    file_context.rename(temp_path, resolve_path(spark, target)[1], rename_options)


def unused(parent: str, prefix: str) -> str:
    """Return a new, unique path under ``parent``."""
    return f"{parent}/{prefix}{uuid.uuid4().hex}"
