"""File utilities for any Hadoop-compatible file system."""

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}" if name else self.path

    def exists(self, name: str = "") -> bool:
        """Return whether the entry (by default, the folder itself) exists."""
        return self._fs.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether the entry is a regular file."""
        return self.exists(name) and self._fs.getFileStatus(self._at(name)).isFile()

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of an entry (by default, the folder itself)."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def modified_at(self, name: str) -> float:
        """Return a file's modification time in epoch seconds."""
        return self._fs.getFileStatus(self._at(name)).getModificationTime() / 1000

    def names(self, name: str = "") -> list[str]:
        """List a subfolder's entries in sorted order, excluding those Spark treats as hidden."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. If several writers race, all but one raise.

        Requires a file system whose rename never overwrites, such as HDFS. A local rename does
        overwrite, so local files are created with a hard link instead.
        """
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        try:
            uri = self._fs.resolvePath(self._at("")).toUri()
            if uri.getScheme() == "file":
                os.link(f"{uri.getPath()}/{temp_name}", f"{uri.getPath()}/{name}")
            else:
                self.rename(temp_name, name)
        finally:
            self.remove(temp_name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not already exist."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(self.path_of(new_name))

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only for scratch data the caller has just written."""
        self._fs.delete(self._at(name), True)

    def _at(self, name: str):
        return self._hadoop_path(self.path_of(name))
