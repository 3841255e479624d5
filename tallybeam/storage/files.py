"""Read and write small control files on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a path or URL."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(location)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def url(self) -> str:
        """The fully qualified URL, which resolves the same way on every node."""
        return self._system.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        statuses = (
            self._system.listStatus(self._root)
            if self._system.exists(self._root)
            else ()
        )
        return sorted(status.getPath().getName() for status in statuses)

    def is_file(self, name: str) -> bool:
        return self._system.getFileStatus(self._hadoop_path(self._root, name)).isFile()

    def fingerprint(self, name: str) -> str:
        """Return a metadata fingerprint that changes when the file or directory is overwritten or appended to."""
        path = self._hadoop_path(self._root, name)
        status = self._system.getFileStatus(path)
        summary = self._system.getContentSummary(path)
        size = f"{summary.getFileCount()} files, {summary.getLength()} bytes"
        return f"{status.getPath().toString()}: {size}, modified {status.getModificationTime()}"

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._system.create(self._hadoop_path(self._root, temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory without overwriting an existing destination."""
        src_path, dst_path = (
            self._hadoop_path(self._root, entry_name) for entry_name in (name, new_name)
        )
        self._system.mkdirs(dst_path.getParent())
        if self._system.exists(dst_path) or not self._system.rename(src_path, dst_path):
            raise FileExistsError(
                f"another writer has created {new_name} in {self._root.toString()}"
            )
