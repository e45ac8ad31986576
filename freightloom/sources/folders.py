"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self._path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._files.exists(self._hadoop_path(self / name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted names of the entries in a subfolder."""
        entries = self._files.listStatus(self._hadoop_path(self / subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        target = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(target.getParent(), f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(self / name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The target must not exist, but its parent folder must."""
        source = self._hadoop_path(self / name)
        target = self._hadoop_path(self / new_name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"Cannot move {self / name} to {self / new_name}.")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self / f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._hadoop_path(path))
        self._files.deleteOnExit(self._hadoop_path(path))
        return path

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        path = self.create_temporary(prefix)
        try:
            yield path
        finally:
            self._files.delete(self._hadoop_path(path), True)
            self._files.cancelDeleteOnExit(self._hadoop_path(path))
