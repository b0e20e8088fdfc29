"""Small-file I/O and directory listings on any file system configured for Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system of ``root``. Deletes only its own staging paths."""

    def __init__(self, spark: SparkSession, root: str):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the entry names directly under ``directory``, or an empty list if it is missing."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def draft(self, directory: str) -> Iterator[str]:
        """Yield a unique hidden staging path in ``directory`` and delete it on exit."""
        staging_path = f"{directory}/_draft-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._system.delete(self._path(staging_path), True)

    def put_in_place(self, source: str, target: str) -> None:
        """Publish a file or directory with an atomic rename. Fail if ``target`` already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(
                f"{target} was written by another job in the meantime"
            )

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing to a staging path and renaming it."""
        with self.draft(path.rpartition("/")[0]) as staging_path:
            stream = self._system.create(self._path(staging_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self.put_in_place(staging_path, path)
