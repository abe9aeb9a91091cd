"""Helpers for small files and directories on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Uniquely named directories that this process created and may therefore delete.
_OWN_FOLDERS: set[str] = set()


class Folder:
    """A directory accessed through the Hadoop FileSystem API, so paths resolve as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know Spark's default file system."""
        return (
            self._files.makeQualified(self._to_path(self.path)).toUri().toASCIIString()
        )

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the entry names that match a glob pattern."""
        return [
            match.getPath().getName()
            for match in self._files.globStatus(self._child(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None if there is no match."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> bool:
        """Create a file atomically by writing a temp file and renaming it. Return False if the name already exists."""
        temp_path = self._child(f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self.exists(name) and self._files.rename(
            temp_path, self._child(name)
        )

    def move(self, name: str, new_name: str) -> None:
        target = self._child(new_name)
        if not (
            self._files.mkdirs(target.getParent())
            and self._files.rename(self._child(name), target)
        ):
            raise OSError(f"Cannot move {name} to {new_name} in {self.path}")

    def claim(self, name: str) -> None:
        """Register a newly created subdirectory as owned by this run."""
        _OWN_FOLDERS.add(f"{self.uri}/{name}")

    def remove_if_own(self, name: str) -> bool:
        """Delete a subdirectory only if this run created it. Return whether it was deleted."""
        return f"{self.uri}/{name}" in _OWN_FOLDERS and self._files.delete(
            self._child(name), True
        )

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        if not self._files.mkdirs(self._to_path(path)):
            raise OSError(f"Cannot make the folder {path}")
        self._files.deleteOnExit(self._to_path(path))
        return path

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self.make_temporary(prefix)
        try:
            yield temp_dir
        finally:
            self._files.delete(self._to_path(temp_dir), True)
            self._files.cancelDeleteOnExit(self._to_path(temp_dir))

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")
