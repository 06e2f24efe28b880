"""Listing, rename and metadata operations on any Hadoop file system. Row data is never handled."""

import posixpath
from uuid import uuid4

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop file system for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, so it resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return sorted entry names, excluding those that start with an underscore or a dot."""
        return sorted(name for name, _ in self._visible(folder))

    def files(self, folder: str) -> list[str]:
        """Recursively list the non-hidden files under ``folder`` as sorted relative paths."""
        paths = []
        for name, status in self._visible(folder):
            if status.isDirectory():
                paths += [
                    f"{name}/{subpath}" for subpath in self.files(f"{folder}/{name}")
                ]
            else:
                paths.append(name)
        return sorted(paths)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named directory that is deleted when the application exits."""
        path = self.qualified(f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))
        return TemporaryFolder(self, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target's parent must exist, and the target must not."""
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{posixpath.dirname(path)}/_draft-{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def _visible(self, folder: str) -> list[tuple]:
        statuses = (
            self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        entries = [(status.getPath().getName(), status) for status in statuses]
        return [
            (name, status)
            for name, status in entries
            if not name.startswith(("_", "."))
        ]


class TemporaryFolder:
    """A directory created by this run. The library never deletes files anywhere else."""

    def __init__(self, storage: Storage, path: str):
        self._storage = storage
        self.path = path

    def holds(self, path: str) -> bool:
        return path.startswith(f"{self.path}/") and ".." not in path.split("/")

    def delete(self, path: str) -> None:
        if not self.holds(path):
            raise ValueError(f"{path} was not made by this run")
        self._storage._fs.delete(self._storage._path(path), True)
