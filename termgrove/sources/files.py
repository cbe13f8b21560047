"""File operations missing from the DataFrame API, for any file system Spark can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop-compatible file system, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def __str__(self) -> str:
        return self._location

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(path)]

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def modified(self) -> float:
        """Return the last modification time in seconds since the Unix epoch."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getModificationTime() / 1000

    def qualified(self) -> SharedPath:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._resolve()
        return SharedPath(self._spark, fs.makeQualified(path).toString())

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: SharedPath) -> None:
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def _resolve(self):
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path
