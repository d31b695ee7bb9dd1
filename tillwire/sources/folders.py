"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Handles only paths and small metadata files, never table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def has(self, name: str = "") -> bool:
        """Return whether ``name`` exists in the directory, or whether the directory itself exists if omitted."""
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names in the directory, or an empty list if it does not exist."""
        if not self.has():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(""))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically; fail if it already exists."""
        temp_name = f".{name}.{uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory; fail if the target already exists."""
        target = self._child(new_name)
        if not self._fs.exists(target.getParent()):
            self._fs.mkdirs(target.getParent())
        if self.has(new_name) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"{self.path}/{new_name}")


class RunScopedFolder(Folder):
    """A directory with a newly generated UUID suffix, so it contains only files written by this run."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(spark, f"{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._child(""), True)
