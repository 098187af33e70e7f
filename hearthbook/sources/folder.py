"""Small-file access to a folder on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Entry names are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def uri(self, name: str) -> str:
        """Return the percent-encoded URI of the named entry."""
        return self._path(name).toUri().toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry, or the folder itself, exists."""
        return self._fs.exists(self._path(name))

    def make(self, name: str = "") -> None:
        """Create the named subfolder, or the folder itself, if it does not exist."""
        self._fs.mkdirs(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """List the entry names in the given subfolder."""
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        ]

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under the named entry."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        if not self._fs.rename(self._path(name), self._path(new_name)):
            raise OSError(f"Could not rename {self / name} to {self / new_name}.")

    def _path(self, name: str):
        return self._new_path(self / name)
