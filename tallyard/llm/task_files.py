"""Read and write custom-format files from Spark tasks, on any file system that Arrow supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tallyard.sources.files import ensure_dir, glob_paths


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. Raise ``FileExistsError`` if it is not empty."""
    if glob_paths(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    return ensure_dir(spark, folder)


def partition_file_name(extension: str) -> str:
    """Return the output file name for the current partition. The name is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():06d}.{extension}"


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task leaves no visible partial file."""
    file_system, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    # Arrow uses s3:// where Hadoop uses s3a://, and Hadoop path strings are not percent-encoded.
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )
