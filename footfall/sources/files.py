"""Helpers for small metadata files (manifests, progress markers) on any Hadoop file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_raw_fs_and_path(spark: SparkSession, path: str):
    """Resolve ``path``, bypassing local checksum files that a crash or manual edit leaves stale."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.getUri().getScheme() != "file":
        return fs, hadoop_path
    raw_fs = spark._jvm.org.apache.hadoop.fs.RawLocalFileSystem()
    raw_fs.initialize(fs.getUri(), fs.getConf())
    return raw_fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


class TemporaryDirectory:
    """A newly created directory that is deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, path: str):
        self._system, self._located = _get_fs_and_path(spark, path)
        if self._system.exists(self._located):
            raise FileExistsError(path)
        self._system.mkdirs(self._located)
        self._system.deleteOnExit(self._located)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._located, True)
        self._system.cancelDeleteOnExit(self._located)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write ``value`` to a single JSON file, overwriting any existing file."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file, returning ``None`` if it is missing or was only partially written."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()
