"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._system.isFile(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        paths = (match.getPath().toString() for match in self._sorted_matches(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching ``pattern``, or None."""
        matches = self._sorted_matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(self._path) or not self._system.rename(
            temp_path, self._path
        ):
            raise FileExistsError(self._path.toString())

    def delete_on_exit(self) -> None:
        """Mark a directory created by this application for deletion when the application exits."""
        self._system.deleteOnExit(self._path)

    def _sorted_matches(self, pattern: str) -> Sequence:
        return self._system.globStatus(self._hadoop_path(self._path, pattern)) or []
