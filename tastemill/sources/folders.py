"""Folder operations on any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder and any missing parents, and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local path that a task can open directly, or None if the scheme is not `file`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _make_unique_folder(spark: SparkSession, parent: str):
    path = f"{parent}/tastemill-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path, file_system, hadoop_path


def make_application_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under `parent` that is deleted when the application exits."""
    path, file_system, hadoop_path = _make_unique_folder(spark, parent)
    file_system.deleteOnExit(hadoop_path)
    return path


def make_temp_folder(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], object]]:
    """Create a folder under `parent`, and return its path and a callback that deletes it."""
    path, file_system, hadoop_path = _make_unique_folder(spark, parent)
    return path, lambda: file_system.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new folder under `parent` and delete it when the context exits."""
    path, cleanup = make_temp_folder(spark, parent)
    try:
        yield path
    finally:
        cleanup()


def list_completed_outputs(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the subfolders that contain a `_SUCCESS` marker."""
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(path)}/*/_SUCCESS"
    )
    markers = file_system.globStatus(pattern) or ()
    return [marker.getPath().getParent().getName() for marker in markers]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a folder or a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
