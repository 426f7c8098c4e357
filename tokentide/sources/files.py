"""Helpers for small metadata files on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, name: str = "") -> list[str]:
        """List the entries of this directory or a subdirectory. Return an empty list if it does not exist."""
        if not self.has(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(name))
        )

    def any_file(self, name: str) -> str | None:
        """Return the relative path of one entry in a subdirectory without a full listing, or None if it is empty."""
        entries = self._files.listStatusIterator(self._child(name))
        return (
            f"{name}/{entries.next().getPath().getName()}"
            if entries.hasNext()
            else None
        )

    def write_json(self, name: str, content: object) -> None:
        stream = self._files.create(self._child(name), True)
        try:
            stream.write(json.dumps(content).encode() + b"\n")
        finally:
            stream.close()

    def read_json(self, name: str):
        """Parse a JSON file. Return None if it is missing or was truncated by an interrupted write."""
        if not self.has(name):
            return None
        stream = self._files.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def make(self, name: str) -> str:
        """Create a subdirectory and return its path."""
        self._files.mkdirs(self._child(name))
        return f"{self.path}/{name}"

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}.")


class TemporaryFolder(Folder):
    """A new, uniquely named directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        if self._files.exists(self._made):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def remove(self) -> None:
        self._files.delete(self._made, True)
        self._files.cancelDeleteOnExit(self._made)
