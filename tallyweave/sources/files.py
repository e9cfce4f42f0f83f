"""File metadata and small-file I/O on any file system that Spark is configured for."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the absolute, normalized path with its scheme, suitable for comparison."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the fully qualified paths matching a path or glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def names(self, directory: str) -> list[str]:
        """List a directory's entries by name in sorted order, excluding hidden ones that Spark also ignores."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Write a new small file. Fails if the path already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file, creating parent directories as needed. Fails if the target already exists."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(
                f"cannot create {target}: another run got there first"
            )

    def temporary_folder(self, parent_dir: str) -> tuple[str, Callable[[], object]]:
        """Create a randomly named directory under ``parent_dir`` and return its path and a cleanup callback."""
        temp_dir = self._path(f"{parent_dir}/temporary-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        return temp_dir.toString(), lambda: self._fs.delete(temp_dir, True)
