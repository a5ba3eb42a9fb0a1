"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Lists directories and reads and creates small text files using the session's credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Check whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in ``directory`` in sorted order, excluding those that Spark treats as hidden."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        """Read the full contents of a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, content: str) -> bool:
        """Atomically create ``path`` with ``content``. Return False if the path already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        return not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
