"""Lightweight metadata operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Location:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob pattern, or an empty list if the directory does not exist."""
        matches = self._fs.globStatus(self._path.suffix(f"/{pattern}")) or []
        return sorted(match.getPath().getName() for match in matches)

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, creating parent directories as needed. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
