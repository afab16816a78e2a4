"""Directory listing and marker file I/O through the Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class Folder:
    """A directory on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path(self.path))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._hadoop_path(self.path))

    def find(self, pattern: str) -> Iterator[str]:
        """Yield the sorted paths matching a glob pattern. Both are relative to this directory."""
        escaped_path = _GLOB_CHARACTER.sub(r"\\\g<0>", self.path)
        depth = pattern.count("/") + 1
        for status in (
            self._files.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []
        ):
            yield "/".join(status.getPath().toString().split("/")[-depth:])

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._hadoop_path(f"{self.path}/_draft-{uuid.uuid4().hex}")
        target_path = self._hadoop_path(f"{self.path}/{name}")
        if self._files.exists(target_path):
            raise FileExistsError(target_path.toString())
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, target_path):
            raise OSError(f"Could not create {target_path.toString()}")
