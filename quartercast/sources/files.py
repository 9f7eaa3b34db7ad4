"""Directory and metadata file utilities for any file system that Spark can write to."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def is_file(self) -> bool:
        """Return whether the path points to a regular file instead of a folder."""
        return self._fs.isFile(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted full paths of the entries that match a glob pattern."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._child(pattern)) or ()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path(self.path))

    def mounted_path(self) -> str | None:
        """Return the absolute POSIX path if the folder is on a locally mounted file system, otherwise None."""
        uri = self._fs.makeQualified(self._hadoop_path(self.path)).toUri()
        return (
            uri.getPath() if uri.getScheme() == "file" and os.name == "posix" else None
        )

    def files(self) -> Iterator[tuple[str, int]]:
        """Yield the full path and size of every file at or below this path, which may be a glob pattern.

        Locally mounted folders are listed directly to avoid several JVM calls per file.
        """
        pending = list(self._fs.globStatus(self._hadoop_path(self.path)) or ())
        is_mounted = bool(self.mounted_path())
        while pending:
            status = pending.pop()
            path = status.getPath()
            if not status.isDirectory():
                yield path.toString(), status.getLen()
            elif is_mounted:
                yield from _list_local_files(path.toUri().getPath())
            else:
                pending += self._fs.listStatus(path)

    def depth(self) -> int:
        """Return the number of slashes in the fully qualified path."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toString().count("/")
        )

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, name: str, content: dict) -> None:
        self.publish(name, json.dumps(content).encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. The target must not exist yet."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"Another writer has already published {self.path}/{name}."
            )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class RemovableFolder(Folder):
    """A uniquely named folder that is safe to delete. Other folders may hold user data, so they cannot be deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path(self.path), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path(self.path))


def _list_local_files(folder: str) -> Iterator[tuple[str, int]]:
    with os.scandir(folder) as entries:
        for entry in entries:
            if entry.is_dir():
                yield from _list_local_files(entry.path)
            elif entry.is_file():
                yield f"file:{entry.path}", entry.stat().st_size
