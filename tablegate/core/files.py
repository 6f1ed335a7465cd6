"""Helpers for small control files and unique directories on any file system the session can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode("utf-8-sig")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def atomic_write_text(spark: SparkSession, path: str, text: str) -> None:
    atomic_write_bytes(spark, path, text.encode("utf-8"))


def atomic_write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a file atomically. Raises ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


class UniqueDirectory:
    """A directory with a unique random name. This library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        self._spark = spark
        self._path = f"{parent_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def discard(self) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)
