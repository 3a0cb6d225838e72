"""Hadoop FileSystem helpers for directory listings and small files.

These helpers handle metadata only. Table data is always read and written by Spark tasks.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class FileEntry:
    """A file or directory."""

    path: str
    is_folder: bool

    @property
    def name(self) -> str:
        return base_name(self.path)


def join(root: str, *names: str) -> str:
    """Append segments to a path or URI that may have a trailing slash."""
    return "/".join([str(root).rstrip("/"), *names])


def base_name(path: str) -> str:
    """Return the last segment of a path or URI."""
    return path.rstrip("/").rpartition("/")[2]


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path that may be relative or lack a scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a directory contains a ``_SUCCESS`` marker."""
    return exists(spark, join(path, SUCCESS_MARKER))


def get_folder_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of ``path``."""
    fs, hadoop_path = resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def has_partitions(spark: SparkSession, path: str) -> bool:
    """Return whether a table directory contains Hive-style ``column=value`` partitions."""
    fs, pattern = resolve(spark, join(path, "*=*"))
    return bool(fs.globStatus(pattern))


def list_folder(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a directory, skipping entries Spark treats as hidden. For a file, list only that file."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    entries = [
        FileEntry(status.getPath().toString(), status.isDirectory())
        for status in statuses
    ]
    visible_entries = [
        entry for entry in entries if not entry.name.startswith(("_", "."))
    ]
    return sorted(visible_entries, key=lambda entry: entry.name)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by renaming a temp file. Fail if ``path`` already exists."""
    fs, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
