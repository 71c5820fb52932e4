"""I/O for small metadata files on the data's file system, using Spark's Hadoop configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on any Hadoop-compatible file system. Names are paths relative to it.

    PySpark has no file system API, so this is the only place that calls Hadoop's through the JVM.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._io = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def locate(self, name: str) -> str:
        """Return the full path, for use with Spark readers and writers."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._path(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._path(pattern)) or ()
        paths = (status.getPath().toString() for status in statuses)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def size(self, name: str = "") -> int:
        """Return the recursive size in bytes of a path, by default the whole folder."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise `FileExistsError` if it already exists."""
        temp_name = f"{name.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.promote(temp_name, name)

    def create_folder(self, name: str) -> None:
        """Create a folder if it does not exist."""
        self._files.mkdirs(self._path(name))

    def promote(self, temp_name: str, name: str) -> None:
        """Rename a staged file or folder to its final path; raise `FileExistsError` if that exists.

        This is atomic only if the file system's rename is, which excludes plain object stores.
        """
        if self.exists(name) or not self._files.rename(
            self._path(temp_name), self._path(name)
        ):
            raise FileExistsError(self.locate(name))

    def _path(self, name: str):
        return self._path_class(self.locate(name))
