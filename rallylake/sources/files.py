"""Folder listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a local path or a URI such as ``hdfs://`` or ``s3a://``."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        folder_path = self._hadoop_path(str(path))
        self._files = folder_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(folder_path).toString().rstrip("/")

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return sorted entry names, excluding hidden and marker files, or an empty list if the folder is missing."""
        if not self.exists(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        parent, _, _ = name.rpartition("/")
        temp_path = self._at(f"{parent}/.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(self.child(name))

    def _at(self, name: str = ""):
        return self._hadoop_path(self.child(name))


class TemporaryFolder(Folder):
    """A new, uniquely named temporary folder. This is the only kind of folder the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._at())
        self._files.deleteOnExit(self._at())

    def discard(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._files.delete(self._at(), True)

    def keep_as(self, path: str) -> None:
        """Atomically rename the folder to a permanent path. If the target exists, delete this folder instead."""
        target = self._hadoop_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target):
            self.discard()
        elif not self._files.rename(self._at(), target):
            raise OSError(f"{self.path} could not be renamed to {path}")
