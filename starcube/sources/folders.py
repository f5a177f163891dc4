"""Minimal file operations for publishing, on any file system Spark is configured for."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        sc = spark.sparkContext
        self._path_class = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(location)
        self._files = path.getFileSystem(sc._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(path).toString()

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._files.listStatus(self._path(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name matching a glob pattern, or None if nothing matches."""
        entries = self._files.globStatus(self._path(pattern))
        return entries[-1].getPath().getName() if entries else None

    def count_files(self, name: str) -> int:
        return self._files.getContentSummary(self._path(name)).getFileCount()

    def make_subfolder(self, name: str) -> None:
        self._files.mkdirs(self._path(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._files.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(new_name) or not self._files.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(f"cannot rename {name} to {new_name} in {self.uri}")
