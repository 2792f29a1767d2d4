"""Metadata file operations on Spark's configured Hadoop file system. Not used for table data."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location for the catalog and every executor."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        folder = self._hadoop_path(self.path)
        if not self._files.exists(folder):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(folder)
        )

    def highest_number(self, prefix: str) -> int | None:
        """Return the largest ``n`` among entries named ``<prefix><n>``, or None if there are none."""
        suffixes = (
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        )
        return max(
            (int(suffix) for suffix in suffixes if suffix.isdigit()), default=None
        )

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_path = self._entry(f".{name}.{uuid.uuid4().hex}")
        target_path = self._entry(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries that the caller created in this run."""
        self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
