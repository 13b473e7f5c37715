"""File and directory helpers built on the Hadoop FileSystem API."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = get_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def ensure_dir(spark: SparkSession, folder: str) -> str:
    """Create the directory if it does not exist and return its fully qualified path."""
    fs, path = get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    return qualify_path(spark, folder)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so that equivalent paths compare equal."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def write_small_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a new file. Fail if it already exists."""
    fs, path = get_fs_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_small_file(spark: SparkSession, location: str) -> bytes:
    fs, path = get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, using the session's credentials."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
