"""Path utilities for any file system that Spark is configured to access."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(
        self, spark: SparkSession, path: str, parent: StoragePath | None = None
    ) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path_class = (
            parent._path_class
            if parent
            else getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        )
        self._files = (
            parent._files
            if parent
            else self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    @cached_property
    def _path(self):
        return self._path_class(self._text)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text}/{name}", self)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def entries(self) -> list[str]:
        """List sorted entry names, excluding hidden ones that Spark ignores. Return `[]` for a missing directory."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def touch(self) -> None:
        self.write(b"")

    def read(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def new_folder(self, name: str) -> ManagedFolder:
        return ManagedFolder(self._spark, f"{self._text}/{name}")


class ManagedFolder(StoragePath):
    """A directory created by the current run. This is the only kind of path that the library can delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
