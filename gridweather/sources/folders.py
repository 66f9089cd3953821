"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

import re
from copy import copy

from pyspark.sql import SparkSession


class Folder:
    """A path on any file system configured for the session: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self.spark = spark
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._storage = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        child = copy(self)
        child.path, child._location = f"{self.path}/{name}", self._child(name)
        return child

    @property
    def uri(self) -> str:
        """The fully qualified URI (with scheme and host), which resolves the same on every node."""
        return self._storage.makeQualified(self._location).toUri().toASCIIString()

    @property
    def listed_as(self) -> str:
        """The fully qualified path without percent-encoding, as it prefixes paths in file listings."""
        return self._storage.makeQualified(self._location).toString().rstrip("/")

    def exists(self) -> bool:
        return self._storage.exists(self._location)

    def create(self) -> None:
        self._storage.mkdirs(self._location)

    def holds(self, name: str) -> bool:
        return self._storage.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory is missing."""
        entries = self._storage.listStatus(self._location) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._storage.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._storage.mkdirs(target._location.getParent())
        if target.exists() or not self._storage.rename(
            self._location, target._location
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Only use if the caller created it in this run."""
        self._storage.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the directory on application exit. Only use if it was created in this run."""
        self._storage.deleteOnExit(self._location)

    def _child(self, name: str):
        return self._location.suffix(f"/{name}")


def literally(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path as a literal."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
