"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFiles:
    """Read and write small text files and list directories using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def locate(self, path: str) -> str:
        """Return the fully qualified path, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists(path):
            raise FileNotFoundError(path)
        return self.absolute(path)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted, absolute paths that match a glob pattern."""
        return [
            match.getPath().toString()
            for match in self._system.globStatus(self._path(pattern))
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or ``None`` if nothing matches."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if len(matches) else None

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
