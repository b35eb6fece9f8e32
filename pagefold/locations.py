"""Basic file operations on any file system that Spark can access (HDFS, S3, local, ...)."""

from __future__ import annotations

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Location:
    """A file or directory, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self.hadoop_path = self._java("org.apache.hadoop.fs.Path")(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self.file_system.exists(self.hadoop_path)

    def address(self) -> str:
        """Return the fully qualified path, which is the same however the path was specified."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM, because every Py4J call costs a fraction of a millisecond.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self.file_system.listStatus(self.hadoop_path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def any_name(self) -> str | None:
        """Return the name of one entry without listing the whole directory, or None if it is empty."""
        entries = self.file_system.listStatusIterator(self.hadoop_path)
        return entries.next().getPath().getName() if entries.hasNext() else None

    def size(self) -> int:
        """Return the total size in bytes of everything at or under this path, which may be a glob."""
        matches = self.file_system.globStatus(self.hadoop_path) or []
        return sum(
            self.file_system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Write ``text`` to this file, creating parent directories as needed."""
        stream = self.file_system.create(self.hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, path: str) -> None:
        """Move this file or directory to ``path``, which must not already exist."""
        target = self._java("org.apache.hadoop.fs.Path")(path)
        if self.file_system.exists(target) or not self.file_system.rename(
            self.hadoop_path, target
        ):
            raise OSError(f"cannot move {self.hadoop_path} to {path}")

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, class_name)
