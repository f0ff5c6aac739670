"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from functools import cache, cached_property
from os import PathLike
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark's readers skip files and directories with these prefixes.
HIDDEN_PREFIXES = ("_", ".")
STAGING_FOLDER = "_staging"


class Location:
    """A file or directory path, with the file system operations needed for table storage."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return Location(self.spark, self.path.removesuffix(self.name) or ".")

    @property
    def pattern(self) -> str:
        """A glob matching only this path. File streams accept a glob even for a single file or missing directory."""
        return f"{self.parent.path}/{{{self.name}}}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM, since fetching each entry individually takes several Py4J round trips.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._hadoop_path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(HIDDEN_PREFIXES)
        )

    def size(self) -> int:
        """Return the size in bytes, computed recursively for a directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def modified(self) -> float:
        """Return the modification time in seconds since the epoch."""
        return (
            self._file_system.getFileStatus(self._hadoop_path).getModificationTime()
            / 1000
        )

    def draft(self) -> Location:
        """Return a unique staging path, hidden from readers, for output that will be renamed to this path."""
        return self.parent / STAGING_FOLDER / uuid4().hex

    def rename(self, target: Location) -> None:
        """Atomically rename this path to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(
                f"Cannot publish {target.path}; is another job writing the same table?"
            )

    def set_modified(self, epoch_seconds: float) -> None:
        """Set the file's modification time."""
        self._file_system.setTimes(self._hadoop_path, round(epoch_seconds * 1000), -1)

    def write_text(self, content: str) -> None:
        """Write text to a small metadata file. An existing file is never overwritten."""
        self.write_bytes(content.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to a small file. An existing file is never overwritten."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small metadata file as text."""
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def parquet_sql(self) -> str:
        """Return a Spark SQL table reference for the Parquet files at this path, resolved at query time."""
        return f"parquet.{self._quoted}"

    def listing_sql(self) -> str:
        """Return a Spark SQL table reference with one row per file at query time. Partition columns need no file reads."""
        return f"binaryFile.{self._quoted}"

    @property
    def _quoted(self) -> str:
        qualified_path = self._file_system.makeQualified(self._hadoop_path).toString()
        return "`{}`".format(qualified_path.replace("`", "``"))

    def _java(self, name: str):
        return _java_class(self.spark._jvm, name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(Location):
    """A uniquely named temporary directory, deleted on application exit unless removed earlier.

    These directories are the only paths the library ever deletes.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)


@cache
def _java_class(jvm, name: str):
    return getattr(jvm, name)
