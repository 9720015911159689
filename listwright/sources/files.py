"""Minimal file and directory operations for any file system that Spark can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Path:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified URI, as required by external consumers."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def file_sizes(self) -> dict[str, int]:
        """Map each file URI in the directory to its size in bytes, including hidden files."""
        entries = (
            entry for entry in self._system.listStatus(self._path) if entry.isFile()
        )
        return {entry.getPath().toString(): entry.getLen() for entry in entries}

    def stamp(self) -> tuple[int, int]:
        """Return the path's modification time and total size in bytes."""
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return modified_at, self._system.getContentSummary(self._path).getLength()

    def text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Write a small new file. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
