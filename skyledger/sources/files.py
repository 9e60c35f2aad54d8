"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, partial

from pyspark.sql import SparkSession

_jvm_class = cache(getattr)


class StorageDirectory:
    """A directory on any Spark-supported file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._jvm_class = partial(_jvm_class, spark._jvm)
        self._new_path = self._jvm_class("org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI (scheme and absolute path), for use by processes with different defaults."""
        return self._fs.makeQualified(self._new_path(self.location)).toString()

    def contains(self, qualified_location: str) -> bool:
        return qualified_location.startswith(f"{self.qualified()}/")

    def has(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of a subdirectory's direct children, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        # Fetching one joined string over Py4J is much faster than fetching an object for each of thousands of partitions.
        paths = self._jvm_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path(name))
        )
        path_seq = self._jvm_class(
            "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        return sorted(
            path.rpartition("/")[2]
            for path in path_seq.mkString("\n").split("\n")
            if path
        )

    def data_file_sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each non-hidden file in a subdirectory."""
        statuses = self._fs.listStatus(self._path(name))
        return [
            status.getLen()
            for status in statuses
            if not status.getPath().getName().startswith(("_", "."))
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._path(new_name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self.location}/{new_name}")
        if not self._fs.rename(self._path(name), target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.location}")

    def move(self, name: str, new_name: str) -> None:
        """Move a file or directory, creating the target's parent directories if needed."""
        self._fs.mkdirs(self._path(new_name).getParent())
        self.rename(name, new_name)

    def move_all(self, source: str, target: str, names: Iterable[str]) -> None:
        """Move the named entries between subdirectories, creating `target` if needed."""
        self._fs.mkdirs(self._path(target))
        for name in names:
            self.rename(f"{source}/{name}", f"{target}/{name}")

    def make(self, name: str) -> str:
        """Create a subdirectory and return its location, failing if it already exists."""
        if self.has(name):
            raise FileExistsError(f"{self.location}/{name}")
        self._fs.mkdirs(self._path(name))
        return f"{self.location}/{name}"

    def make_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted when the application exits."""
        location = self.make(name)
        self._fs.deleteOnExit(self._path(name))
        return location
