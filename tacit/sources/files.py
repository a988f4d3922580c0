"""File utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def matches_any(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches any file or directory."""
        return bool(self._fs.globStatus(self._path))

    def last_name(self) -> str | None:
        """Return the lexicographically last non-hidden name in this directory, or ``None`` if no such entry exists."""
        statuses = self._fs.globStatus(
            self._jvm.org.apache.hadoop.fs.Path(self._path, "[^._]*")
        )
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def first_bytes(self, num_bytes: int) -> bytes | None:
        """Read the leading bytes of the first non-empty, non-hidden file at or under this path; ``None`` if absent."""
        files = self._fs.listFiles(self._path, True) if self.exists() else None
        while files and files.hasNext():
            status = files.next()
            path_parts = (
                status.getPath()
                .toString()
                .removeprefix(self._fs.makeQualified(self._path).toString())
                .split("/")
            )
            if status.getLen() and not any(
                part.startswith(("_", ".")) for part in path_parts
            ):
                stream = self._fs.open(status.getPath())
                try:
                    return bytes(stream.readNBytes(num_bytes))
                finally:
                    stream.close()
        return None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(
                self._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. Raises ``FileExistsError`` if it exists."""
        temp_path = self._jvm.org.apache.hadoop.fs.Path(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"another writer created {self._path.toString()}")

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or directory. Raises ``FileExistsError`` if the target exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"{self._path.toString()} cannot be moved to {target._path.toString()}"
            )

    def remove(self) -> None:
        """Recursively delete this path. Callers must only delete paths they created in the current run."""
        self._fs.delete(self._path, True)
