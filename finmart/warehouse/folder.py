"""Small text file I/O and directory listings on any file system accessible to Spark."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file, but local file systems and object stores don't.
# On those, this lock prevents races for the same path, but only within a single process.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory on the cluster's Hadoop file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)
        self.location = self._files.makeQualified(self._path(location)).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(self / name))

    def create(self, name: str) -> None:
        self._files.mkdirs(self._path(self / name))

    def names_in(self, name: str) -> list[str]:
        statuses = self._files.listStatus(self._path(self / name))
        return [status.getPath().getName() for status in statuses]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temp file. Return False if it already exists."""
        target_path = self._path(self / name)
        temp_path = self._path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            published = not self._files.exists(target_path) and self._files.rename(
                temp_path, target_path
            )
        if not published and not self._files.exists(target_path):
            raise OSError(f"could not create {self / name}")
        return published
