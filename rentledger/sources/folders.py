"""Directory listing and small text file I/O on any Hadoop-compatible filesystem."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(self._hadoop_path(path)).toString()

    def has(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._at(name))

    def matching(self, pattern: str) -> Iterator[str]:
        """Yield relative paths matching a glob in reverse order. They are fetched lazily, so taking a few is cheap."""
        for status in reversed(self._files.globStatus(self._at(pattern)) or ()):
            yield "/".join(
                status.getPath().toString().split("/")[-1 - pattern.count("/") :]
            )

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def make(self, name: str) -> None:
        """Create a directory and any missing parents."""
        self._files.mkdirs(self._at(name))

    def read(self, name: str) -> str:
        """Read a file as text."""
        with closing(self._files.open(self._at(name))) as stream:
            return stream.readAllBytes().decode()

    def write(self, name: str, text: str) -> None:
        """Create or overwrite a text file."""
        with closing(self._files.create(self._at(name))) as stream:
            stream.write(text.encode())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
