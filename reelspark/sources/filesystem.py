"""File system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted file and directory names that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(pattern)) or []
        ]

    def move(self, source: str, target: str) -> None:
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        self._files.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Write ``text`` to ``path`` atomically via a temporary file. Return False if ``path`` already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(path) and self._files.rename(
            self._path(temp_path), self._path(path)
        ):
            return True
        self.remove(temp_path)
        if not self.exists(path):
            raise OSError(f"could not create {path}")
        return False
