"""Hadoop FileSystem wrappers for file operations that Spark has no API for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._handle = self._make_path(path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._make_path(self._handle, name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._handle)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._make_path(self._handle, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        src_path, dst_path = (
            self._make_path(self._handle, entry) for entry in (name, new_name)
        )
        if self.has(new_name) or not self._files.rename(src_path, dst_path):
            raise OSError(f"can't move {self.path}/{name} to {new_name}")

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        temp_path = self._make_path(self._handle, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._make_path(self._handle, name)
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named temporary directory, deleted when Spark exits unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/shopsignals-{uuid.uuid4().hex}")
        self._files.mkdirs(self._handle)
        self._files.deleteOnExit(self._handle)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._handle, True)
        self._files.cancelDeleteOnExit(self._handle)
