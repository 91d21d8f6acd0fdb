"""File listing and marker file utilities for any file system that Spark is configured for."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def build_exact_glob(path: str) -> str:
    """Return a glob that matches only `path`. File streams accept directories and globs, but not a single file."""
    parent, _, name = _escape_glob(path).rpartition("/")
    return f"{parent}/{{{name}}}"


def _escape_glob(path: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Folder:
    """A Hadoop file system directory that may not exist yet. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made_here: set[str] = set()

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists, or the directory itself if `name` is omitted."""
        return self._fs.exists(self._resolve(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob."""
        depth = pattern.count("/") + 1
        statuses = (
            self._fs.globStatus(
                self._hadoop_path(f"{_escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Atomically create a small file. Raise `FileExistsError` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file from a temporary name that readers ignore to its final name."""
        target = self._resolve(name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._resolve(temp_name), target):
            raise OSError(f"could not create {self.path}/{name}")

    def claim(self, name: str) -> None:
        """Record ownership of an entry that the caller is about to create. Do nothing if it already exists."""
        if not self.exists(name):
            self._made_here.add(name)

    def remove_if_claimed(self, name: str) -> bool:
        """Delete an entry if this instance owns it through `claim`, and return whether it was deleted.

        This ensures that entries created by another run or program are never deleted.
        """
        if name not in self._made_here:
            return False
        self._made_here.remove(name)
        return self._fs.delete(self._resolve(name), True)

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
