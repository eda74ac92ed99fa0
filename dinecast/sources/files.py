"""Helpers for listing paths and managing small control files through the Hadoop FileSystem API."""

import re
import time
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when a directory does not contain exactly one entry matching a job's input."""


class TemporaryFolder:
    """A uniquely named directory under `parent`, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Recursively delete the temporary directory."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)


class VersionMarker:
    """A version number stored in a marker file. Reads as -1 if the file is missing or partially written."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def read(self) -> int:
        text = read_text(self._spark, self._path) or ""
        return int(text) if text.endswith("\n") else -1

    def write(self, version: int) -> None:
        write_text(self._spark, self._path, f"{version}\n")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching the glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_part_files(spark: SparkSession, directory: str) -> list[str]:
    """List the directory's non-hidden entries in natural sort order."""
    part_files = [
        path
        for path in glob(spark, f"{directory}/*")
        if not path.rpartition("/")[2].startswith((".", "_"))
    ]
    return sorted(
        part_files,
        key=lambda path: re.sub(r"\d+", lambda match: match[0].zfill(20), path),
    )


def touch_in_order(spark: SparkSession, paths: list[str]) -> None:
    """Give the files strictly increasing modification times, starting from the current time."""
    mtime_ms = 0
    for path in paths:
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.setTimes(hadoop_path, mtime_ms, -1)


def find_by_keyword(spark: SparkSession, directory: str, keyword: str) -> str:
    """Return the single non-hidden file or subdirectory of `directory` whose name contains `keyword`."""
    matches = [
        path
        for path in glob(spark, f"{directory}/*{keyword}*")
        if not path.rpartition("/")[2].startswith((".", "_"))
    ]
    if len(matches) != 1:
        raise MissingInputError(
            f"{directory} should have one entry with '{keyword}' in its name, but has {len(matches)}"
        )
    return matches[0]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory so that it appears at `target` atomically. The target must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Cannot move {source} to {target}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
