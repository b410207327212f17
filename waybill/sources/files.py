"""Hadoop FileSystem operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class FileSystemClient:
    """Lists paths and reads and writes small text files on the file system of ``root``. Never deletes or overwrites."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the absolute path, resolving a relative one against the working directory."""
        hadoop_path = self._path(path)
        return (
            path
            if hadoop_path.isAbsolute()
            else self._system.makeQualified(hadoop_path).toString()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory. Raise if the target already exists."""
        target = self._path(new_path)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._path(path), target
        ):
            raise FileExistsError(new_path)

    def names(self, pattern: str) -> list[str]:
        """Return the names of the files and directories matching a glob pattern, in ascending order."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def pattern_of(self, paths: Sequence[str]) -> str:
        """Build a single glob pattern matching all ``paths``. Raise if any is on a different file system."""
        fs_root = self._system.makeQualified(self._path("/")).toString()
        relative_paths = (
            self._system.makeQualified(self._path(path)).toUri().getPath()[1:]
            for path in paths
        )
        return (
            fs_root
            + "{"
            + ",".join(path.replace(",", r"\,") for path in relative_paths)
            + "}"
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names`` without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise if the path already exists."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path.toString(), path)
