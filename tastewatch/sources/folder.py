"""Directory operations on any file system Spark supports, using the Hadoop FileSystem API."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from os import PathLike

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. ``folder / name`` returns a subdirectory."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        if not path or not str(path).strip():
            raise ValueError("a folder needs a path")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._to_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._location):
            return []
        # Fetch all names in one call, since a Py4J round trip costs more than listing an entry.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def numbers(self, column: str) -> list[int]:
        """Return the integer partition values of the ``<column>=<number>`` entries, in ascending order."""
        return sorted(
            int(name.partition("=")[2])
            for name in self.names()
            if name.startswith(f"{column}=")
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> OwnedPath:
        """Write a new text file atomically."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)
        return OwnedPath(self, name)

    def reserve(self, prefix: str) -> OwnedPath:
        """Return a unique path in this directory for the caller to write to."""
        return OwnedPath(self, f"{prefix}-{uuid.uuid4().hex}")

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a staging subdirectory that readers ignore. Anything left in it is deleted on exit."""
        staging = self.reserve("_draft")
        try:
            yield self / staging.name
        finally:
            staging.remove()

    def date_in_name_order(self) -> None:
        """Set ascending modification times in name order, since file streams process the oldest files first."""
        names = self.names()
        for mtime_ms, name in enumerate(
            names, time.time_ns() // 1_000_000 - len(names)
        ):
            self._files.setTimes(self._entry(name), mtime_ms, -1)

    def move(self, name: str, target: Folder, new_name: str | None = None) -> None:
        """Move an entry into ``target``, failing if the destination already exists."""
        target.create()
        destination = target._entry(new_name or name)
        if self._files.exists(destination):
            raise FileExistsError(destination.toString())
        if not self._files.rename(self._entry(name), destination):
            raise OSError(
                f"could not move {self.path}/{name} to {destination.toString()}"
            )

    def _entry(self, name: str):
        return self._to_path(self._location, name)


class OwnedPath:
    """A file or directory created by this run. Only these paths are ever deleted."""

    def __init__(self, parent: Folder, name: str):
        self.name = name
        self.path = f"{parent.path}/{name}"
        self._files = parent._files
        self._location = parent._entry(name)

    def create_temporary(self) -> None:
        """Create a directory at this path and register it for deletion on application exit."""
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)
