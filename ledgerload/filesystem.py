"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and host resolved by the session."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def count_visible(spark: SparkSession, directory: str, suffix: str = "") -> int:
    """Count directory entries ending in ``suffix``, excluding marker and temporary files."""
    filesystem, hadoop_path = _resolve(spark, f"{directory}/[!_.]*{suffix}")
    return len(filesystem.globStatus(hadoop_path) or ())


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move data files between directories on the same file system, without copying."""
    make_directory(spark, target)
    filesystem, pattern = _resolve(spark, f"{source}/[!_.]*")
    for status in filesystem.globStatus(pattern) or ():
        path = status.getPath()
        if not filesystem.rename(
            path, _resolve(spark, f"{target}/{path.getName()}")[1]
        ):
            raise OSError(f"{path.toString()} could not be moved to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    write_text(spark, path, "")


class ManagedDirectory:
    """A randomly named directory created and owned by this process.

    These directories are the only paths this package deletes, so a path supplied by a caller or
    read from the data cannot be deleted by mistake.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.path = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
        self._filesystem, self._hadoop_path = _resolve(spark, self.path)
        self._filesystem.mkdirs(self._hadoop_path)

    def __enter__(self) -> ManagedDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._filesystem.delete(self._hadoop_path, True)
        self._filesystem.cancelDeleteOnExit(self._hadoop_path)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._filesystem.deleteOnExit(self._hadoop_path)
