"""File utilities built on the Hadoop FileSystem API, for any storage that the cluster can access."""

import json
from collections.abc import Iterator
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents unless they exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the folder {path}")


def list_names_descending(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> Iterator[str]:
    """List the names in a folder that match a glob pattern, in reverse alphabetical order."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    statuses = fs.globStatus(hadoop_path) or []
    return (
        statuses[index].getPath().getName() for index in reversed(range(len(statuses)))
    )


def get_disk_usage(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the number of ``files`` and ``bytes`` under a path, or zeros if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {"files": 0, "bytes": 0}
    summary = fs.getContentSummary(hadoop_path)
    return {"files": summary.getFileCount(), "bytes": summary.getLength()}


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small document as one indented JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write((json.dumps(value, indent=2) + "\n").encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file.

    Raises:
        FileNotFoundError: if the file does not exist.
        ValueError: if the file is partially written or otherwise corrupt.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except Py4JJavaError as exc:
        if exc.java_exception.getClass().getSimpleName() == "ChecksumException":
            raise ValueError(f"{path} does not match its checksum") from exc
        raise
    finally:
        stream.close()


class ManagedFolder:
    """A folder that this process created. It is the only kind of path that the library ever removes."""

    def __init__(self, spark: SparkSession, path: str):
        if exists(spark, path):
            raise FileExistsError(path)
        make_folder(spark, path)
        self.path = path
        self._storage, self._location = _get_filesystem_and_path(spark, path)

    def remove(self) -> None:
        """Remove the folder and everything in it."""
        self._storage.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the Spark application ends."""
        self._storage.deleteOnExit(self._location)
