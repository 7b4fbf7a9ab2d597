"""File and directory utilities for any Hadoop-compatible file system that Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from epitally.session import setting


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return self._paths(self._fs.globStatus(self._path(pattern)))

    def make_folder(self, path: str) -> str:
        self._fs.mkdirs(self._path(path))
        return path

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        paths = self._paths(self._fs.listStatus(self._path(folder)))
        return [path.rpartition("/")[2] for path in paths]

    def _paths(self, statuses) -> list[str]:
        """Fetch all paths from the JVM as one string to avoid a slow Py4J call per path."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(joined_paths.split("\0"))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(f"{target} exists already")
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a path. Use only on paths the library created in the current run."""
        self._fs.delete(self._path(path), True)

    @contextmanager
    def work_folder(self, parent: str) -> Iterator[str]:
        """Yield a hidden temporary directory in ``parent``, deleted with its contents on exit."""
        temp_dir = self.make_folder(f"{parent}/_work-{uuid.uuid4().hex}")
        try:
            yield temp_dir
        finally:
            self.remove(temp_dir)


def require_input(spark: SparkSession, path: str) -> None:
    """Fail fast with a clear error if a path or glob pattern matches nothing."""
    fs = FileSystem(spark, path)
    if not (fs.exists(path) or fs.glob(path)):
        raise FileNotFoundError(f"Input not found: {path}")


def batched_file_listing(spark: SparkSession) -> AbstractContextManager:
    """Make readers created in this context list files with one task per core, not one per path."""
    parallelism = spark.sparkContext.defaultParallelism
    return setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )
