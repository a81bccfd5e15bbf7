"""Streaming binary file I/O in tasks, for formats that have no Spark reader or writer.

Spark lists the files. Tasks open them through PyArrow, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

_BUFFER_BYTES = 2**20


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the full ``path`` and ``length`` of matching files, skipping hidden and empty ones."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(folder).select("path", "length")


def open_file(uri: str) -> BinaryIO:
    """Open a file for buffered random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified URI. Raise ``FileExistsError`` if it already exists."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if file_system.exists(path):
        raise FileExistsError(f"{folder} exists already")
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def partition_file_name(suffix: str) -> str:
    """Return the output file name for the current partition, which is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():06d}{suffix}"


@contextmanager
def publishing_file(full_folder: str, name: str) -> Iterator[BinaryIO]:
    """Yield a stream to a hidden temporary file, and rename the file to ``name`` on success.

    A failed task leaves no partial output visible to readers, and a retried task overwrites its own file.
    """
    file_system, folder = _resolve_filesystem(full_folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))
