"""Directory listings and I/O for small metadata files, using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, formatted as in Spark's file listings."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, which may span several directory levels."""
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString()
            for status in self._fs.globStatus(self._at(pattern)) or []
        )
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def stamp(self, name: str) -> tuple[int, int] | None:
        """Return the size and modification time of a file or subfolder for change detection, or None if missing."""
        path = self._at(name)
        if not self._fs.exists(path):
            return None
        return (
            self._fs.getContentSummary(path).getLength(),
            self._fs.getFileStatus(path).getModificationTime(),
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._at(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the Spark application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
