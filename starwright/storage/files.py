"""List folders and read or write small JSON records on any Hadoop-compatible file system."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to Spark. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries that don't use Spark's file system defaults."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        entries = (
            self._files.listStatus(self._hadoop_path(self.path))
            if self.exists()
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._hadoop_path(self.path))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def records(self) -> list[str]:
        """Return the sorted names of the folder's JSON records, without the extension."""
        return [
            name.removesuffix(".json")
            for name in self.names()
            if name.endswith(".json")
        ]

    def read_record(self, name: str) -> Any:
        """Read and deserialize a JSON record."""
        stream = self._files.open(self._hadoop_path(f"{self.path}/{name}.json"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_record(self, name: str, content: Any) -> None:
        """Write a JSON record atomically, raising `FileExistsError` if it already exists."""
        self.add_file(f"{name}.json", json.dumps(content, indent=1).encode())

    def add_file(self, name: str, content: bytes) -> None:
        """Write a small file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._hadoop_path(f"{self.path}/{name}.{uuid4().hex}.partial")
        target_path = self._hadoop_path(f"{self.path}/{name}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class TemporaryFolder(Folder):
    """Context manager that creates a randomly named subfolder and deletes it on exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/temporary-{uuid4().hex}")

    def __enter__(self) -> "TemporaryFolder":
        self._files.mkdirs(self._hadoop_path(self.path))
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._hadoop_path(self.path), True)
