"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved with the session's Hadoop configuration: local, HDFS or object storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """List a directory's sorted entry names, a file's own name, or nothing if missing."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        if len(statuses) < 2:
            return [status.getPath().getName() for status in statuses]
        # Fetch all paths as one "{a,b}" string: a Py4J call per path is slow for large listings.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{joined_paths[1:-1]}".split(f",{paths[0].getParent()}/")[1:])

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._system.getContentSummary(self._path).getLength()

    def create(self, text: str = "") -> None:
        """Create a file atomically. An existing file is left unchanged."""
        if not text:
            self._system.createNewFile(self._path)
            return
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            self._system.delete(temp_path, False)

    def _java(self, name: str) -> JavaClass:
        return getattr(self._spark._jvm, name)


class TemporaryFolder(HadoopPath):
    """A temporary directory under `parent`, deleted on application exit or by `remove`."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/newsframe-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
