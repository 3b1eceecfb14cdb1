"""Small metadata operations on any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(location)
        self.path: str = self._location.toString()

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)

    def resolved(self) -> str:
        """Resolve an existing directory's path through any mount table, for non-Hadoop readers."""
        return self._fs.resolvePath(self._location).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths that match a glob."""
        return [
            match.getPath().getName()
            for match in self._fs.globStatus(self._child(pattern))
        ]

    def exists(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._fs.exists(self._child(name))

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._fs.exists(target) and self._fs.rename(temp_path, target)
