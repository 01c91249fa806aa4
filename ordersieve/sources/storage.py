"""Shared storage operations that PySpark does not expose, built on the Hadoop FileSystem API.

The library only deletes folders that it named and created in the current process.
"""

import uuid
from typing import Any

from pyspark.sql import SparkSession

_own_names: set[str] = set()


def new_temp_folder(prefix: str) -> str:
    """Register and return a unique path starting with ``prefix``. Only registered folders can be deleted."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    _own_names.add(_basename(folder))
    return folder


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path)
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def delete_temp_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder registered by ``new_temp_folder`` in this process. No-op for any other folder."""
    if _basename(folder) in _own_names:
        file_system, path = _get_filesystem_and_path(spark, folder)
        file_system.delete(path, True)
        _own_names.remove(_basename(folder))


def delete_temp_folder_on_exit(spark: SparkSession, folder: str) -> None:
    """Like ``delete_temp_folder``, but defer deletion until the application exits."""
    if _basename(folder) in _own_names:
        file_system, path = _get_filesystem_and_path(spark, folder)
        file_system.deleteOnExit(path)


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
