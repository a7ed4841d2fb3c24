"""Helpers for small control files and file listings on any Hadoop file system that Spark is configured to use."""

import re
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory identified by a Spark path or URI (`/data/x`, `hdfs://...`, `s3a://...`)."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, so that Spark's readers do not treat them as wildcards."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.uri)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._fs.getFileStatus(self._path).isDirectory()

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, skipping hidden ones as Spark does."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def listing(self) -> DataFrame:
        """Recursively list the non-hidden files at this location with their full `path`, `length` and `modified` time."""
        files = self.spark.read.format("binaryFile").load(
            self.pattern, recursiveFileLookup=True
        )
        return files.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified"
        )

    def read_bytes(self, max_bytes: int | None = None) -> bytes:
        """Read a small file in full, or only its first `max_bytes` bytes."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(
                stream.readAllBytes()
                if max_bytes is None
                else stream.readNBytes(max_bytes)
            )

    def write_once(self, content: bytes) -> None:
        """Create this file atomically. Raise `FileExistsError` if it already exists."""
        temp_file = Location(
            self.spark, f"{self.uri.rsplit('/', 1)[0]}/_{uuid.uuid4().hex}"
        )
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(content)
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self.uri)

    @cached_property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ScratchFolder(Location):
    """A randomly named temporary directory under `parent`. This is the only location type that can be deleted."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, f"{parent.uri}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)
