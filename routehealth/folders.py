"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on any Hadoop file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._handle = self._path_type(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.isDirectory(self._handle):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path_type(self.child(name)))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._files.getContentSummary(
            self._path_type(self.child(name))
        ).getLength()

    def move(self, name: str, path: str) -> None:
        """Move an entry within the same file system. The target path must not exist."""
        source = self._path_type(self.child(name))
        target = self._path_type(path)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"cannot move {self.child(name)} to {path}")

    def make(self, name: str, temporary: bool = False) -> str:
        """Create a subdirectory. If ``temporary``, it is deleted when the application exits."""
        if self.holds(name):
            raise FileExistsError(self.child(name))
        hadoop_path = self._path_type(self.child(name))
        self._files.mkdirs(hadoop_path)
        self._made.add(name)
        if temporary:
            self._files.deleteOnExit(hadoop_path)
        return self.child(name)

    def discard(self, name: str) -> None:
        """Delete a subdirectory if this instance created it; otherwise do nothing."""
        if name in self._made:
            hadoop_path = self._path_type(self.child(name))
            self._files.cancelDeleteOnExit(hadoop_path)
            self._files.delete(hadoop_path, True)
            self._made.remove(name)
