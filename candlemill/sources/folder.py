"""Small-file I/O for a directory on any file system that Spark can read. Never deletes files."""

import threading
import uuid

from pyspark.sql import SparkSession

# Renaming onto an existing path fails on HDFS but succeeds on a local disk, so serialize renames across threads.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory on HDFS, an object store or a local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of the file or directory ``name``."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._at(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of ``names(pattern)`` in sort order, without fetching the others from the JVM."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        with _RENAME_LOCK:
            if not self.exists(name) and self._files.rename(temp_path, self._at(name)):
                return True
        if not self.exists(name):
            raise OSError(f"could not publish {self.path(name)}")
        return False

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))
