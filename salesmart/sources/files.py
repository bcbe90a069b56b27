"""File utilities built on the Hadoop FileSystem API, supporting any URI that Spark can read."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on storage shared by the whole cluster."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, for clients that do not share Spark's default file system."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the file or directory exists."""
        return self._file_system.exists(self._path)

    def name(self) -> str:
        """Return the final path component."""
        return self._file_system.makeQualified(self._path).getName()

    def parent(self) -> Location:
        """Return the parent directory."""
        return Location(
            self.spark,
            self._file_system.makeQualified(self._path).getParent().toString(),
        )

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        statuses = self._file_system.listStatus(
            self._path, jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        # Concatenate the paths in the JVM to avoid several Py4J calls per name.
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def data_names(self) -> list[str]:
        """Return the entry names that Spark reads, excluding marker files and hidden files."""
        return self.names("[!_.]*")

    def make_folder(self) -> None:
        """Create this directory and its parents, if missing."""
        self._file_system.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not already exist."""
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        """Read a small metadata file as text."""
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small metadata file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file."""
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small metadata file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.uri}.draft")
        temp_file.write_text(text)
        temp_file.move_to(self)

    @cached_property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class WorkFolder(Location):
    """A uniquely named directory created by this object, and therefore the only kind of location ever deleted."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, (parent / f"{label}-{uuid4().hex}").uri)
        self.make_folder()

    def __enter__(self) -> WorkFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._path, True)
