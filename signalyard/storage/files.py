"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """File system access under a root directory; all path arguments are relative to it.

    An instance deletes only what it created, so a misconfigured root cannot cause data loss.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._published: set[str] = set()

    def url(self, path: str) -> str:
        """Return the full path for use with Spark's readers and writers."""
        return f"{self.root}/{path}"

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._file_system.exists(self._at(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._file_system.isFile(self._at(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        if not (statuses := self._file_system.globStatus(self._at(pattern))):
            return []
        # Fetch the paths from the JVM as one string; a Py4J call per path would take longer than the listing itself.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\n")
        )

    def version(self, path: str) -> str:
        """Return a version string from a file's modification time and size, which change when it is replaced."""
        status = self._file_system.getFileStatus(self._at(path))
        return f"{status.getModificationTime()}-{status.getLen()}"

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._file_system.open(self._at(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Write a small single-line JSON file. The file must not already exist."""
        self.write_bytes(path, json.dumps(content).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file. The file must not already exist."""
        stream = self._file_system.create(self._at(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def publishing(self, path: str) -> Iterator[str]:
        """Yield a hidden staging directory and rename it to ``path`` on success.

        Publishing is atomic on file systems with atomic directory renames. If a concurrent job has already published
        ``path``, its output is kept and this call raises ``FileExistsError``.
        """
        staging_path = f"_drafts/_{uuid.uuid4().hex}"
        try:
            yield staging_path
            target = self._at(path)
            self._file_system.mkdirs(target.getParent())
            if self._file_system.exists(target):
                raise FileExistsError(f"{self.url(path)} was published by another job")
            if not self._file_system.rename(self._at(staging_path), target):
                raise OSError(f"could not publish {self.url(path)}")
        except BaseException:
            self._file_system.delete(self._at(staging_path), True)
            raise
        self._published.add(path)

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield the full path of a temporary directory and delete it on exit."""
        path = f"work-{uuid.uuid4().hex}"
        try:
            yield self.url(path)
        finally:
            self._file_system.delete(self._at(path), True)

    def discard(self, path: str) -> bool:
        """Delete a directory if this instance published it or its direct parent. Return whether it was deleted."""
        is_owned = path in self._published or path.rpartition("/")[0] in self._published
        return is_owned and self._file_system.delete(self._at(path), True)

    def _at(self, path: str) -> Any:
        return self._hadoop_path(self.url(path))
