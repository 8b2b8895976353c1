"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader that limits micro-batch size and never skips old files.

    Without ``files_per_batch``, each micro-batch is limited to about one full input split per core.
    """
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return reader.option(
        "maxBytesPerTrigger", split_bytes * spark.sparkContext.defaultParallelism
    )


class Folder:
    """A directory on HDFS, an object store or local disk, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_of(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.location: str = self._path.toString()

    def child(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_of(self.child(name)))

    def names(self) -> list[str]:
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def walk(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size in bytes of every file."""
        stack = [("", self._path)]
        while stack:
            prefix, folder = stack.pop()
            for status in self._files.listStatus(folder):
                relative_path = prefix + (path := status.getPath()).getName()
                if status.isDirectory():
                    stack.append((f"{relative_path}/", path))
                else:
                    yield relative_path, status.getLen()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_of(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path_of(self.child(temp_name)), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> None:
        """Rename a file in this directory. Raise ``FileExistsError`` if ``dst`` exists or the rename fails."""
        if self.has(dst) or not self._files.rename(
            self._path_of(self.child(src)), self._path_of(self.child(dst))
        ):
            raise FileExistsError(self.child(dst))

    def ensure_subfolder(self, name: str) -> str:
        self._files.mkdirs(self._path_of(self.child(name)))
        return self.child(name)

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        location = self.ensure_subfolder(f"{prefix}-{uuid.uuid4().hex}")
        self._files.deleteOnExit(self._path_of(location))
        return location

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the ``with`` block exits."""
        location = self.ensure_subfolder(f"{prefix}-{uuid.uuid4().hex}")
        try:
            yield location
        finally:
            self._files.delete(self._path_of(location), True)
