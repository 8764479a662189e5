"""Directory utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not cover."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._child(name))

    def names(self, subdir: str = ".") -> Iterator[str]:
        """Yield the names directly inside this directory or ``subdir``, if it exists."""
        if self.has(subdir):
            for status in self._files.listStatus(self._child(subdir)):
                yield status.getPath().getName()

    def size(self, name: str = ".") -> int:
        """Return the size in bytes of this directory, or of the named file or subdirectory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read(self, name: str) -> bytes:
        """Read a small file, returning empty bytes if it does not exist."""
        if not self.has(name):
            return b""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes = b"") -> None:
        """Write a small file."""
        stream = self._files.create(self._child(name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


def iter_file_sizes(df: DataFrame) -> Iterator[int]:
    """Yield the size in bytes of each input file of ``df``."""
    for uri in df.inputFiles():
        parent_dir, _, file_name = unquote(uri).rpartition("/")
        yield Folder(df.sparkSession, parent_dir).size(file_name)


def is_within_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether ``df`` is file-backed and its input files total at most ``max_bytes``."""
    within_limit = all(total <= max_bytes for total in accumulate(iter_file_sizes(df)))
    return within_limit and bool(df.inputFiles())
