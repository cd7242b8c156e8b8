"""Hadoop FileSystem paths, for the few operations that are not DataFrame reads or writes."""

from __future__ import annotations

import copy

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(str(path))
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> HadoopPath:
        return self._inside(self._path, child)

    def sibling(self, name: str) -> HadoopPath:
        """Return the path to ``name`` in the same parent directory."""
        return self._inside(self._files.makeQualified(self._path).getParent(), name)

    def hidden_sibling(self, suffix: str) -> HadoopPath:
        """Return a dot-prefixed sibling path, which Spark's readers ignore."""
        return self.sibling(f".{self._path.getName()}.{suffix}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_empty_folder(self) -> bool:
        """Return whether this path is an empty directory. The path must exist."""
        return not self._files.listStatusIterator(self._path).hasNext()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: HadoopPath) -> None:
        """Rename this file or directory to ``target`` on the same file system."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def _inside(self, parent, name: str) -> HadoopPath:
        child = copy.copy(self)
        child._path = self._new_path(f"{parent.toString()}/{name}")
        return child
