"""Small-file I/O on Spark's configured file system: HDFS, an object store or local disk."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, identical for all equivalent forms of the path."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List the names of the directory's entries."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def count(self, pattern: str) -> int:
        """Count the entries whose names match a glob pattern."""
        return len(self._files.globStatus(self._path_of(self._path, pattern)) or ())

    def delete(self) -> None:
        """Delete the path recursively. Only use this on data created by the current run."""
        self._files.delete(self._path, True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path_of(self._path, f"_draft-{uuid.uuid4().hex}")
        target_path = self._path_of(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())
