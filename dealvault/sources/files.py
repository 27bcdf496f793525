"""Read and write small files, such as commit records and rule workbooks, on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

MAX_BYTES = 64 * 2**20


class ImmutableFileStore:
    """A directory of write-once files."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._path(str(path))
        self._files = self._folder.getFileSystem(sc._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> list[str]:
        """Return the sorted file names that match the glob pattern."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def read_last(self, pattern: str) -> bytes | None:
        """Read the matching file whose name sorts last, or return ``None`` if no file matches."""
        statuses = self._matching(pattern)
        if not statuses:
            return None
        last_status = statuses[-1]
        if last_status.getLen() > MAX_BYTES:
            raise ValueError(
                f"{last_status.getPath().toString()} has more than {MAX_BYTES} bytes"
            )
        stream = self._files.open(last_status.getPath())
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        target_path = self._path(self._folder, name)
        temp_path = self._path(self._folder, f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _matching(self, pattern: str) -> list:
        return self._files.globStatus(self._path(self._folder, pattern)) or []
