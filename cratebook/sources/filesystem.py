"""Helpers for paths, small files and single tables on any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# This codec compresses names and titles much better than Spark's default.
COMPRESSION = "zstd"

# File and folder names that Spark's readers ignore.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)


class SharedPath:
    """A path on a local disk, HDFS or an object store, accessed through Hadoop."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(location)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def depth(self) -> int:
        """Return the number of path components, counted from the file system root."""
        return self._fs.makeQualified(self._path).depth()

    def names(self) -> list[str]:
        """List the entry names in this folder, or return an empty list if it doesn't exist."""
        if not self._fs.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def unreadable_entries(self) -> Iterator[tuple[list[str], bool]]:
        """Yield ``(relative path components, is_hidden)`` for each hidden entry or empty file."""

        def walk(
            path, parent_components: list[str]
        ) -> Iterator[tuple[list[str], bool]]:
            for status in self._fs.listStatus(path):
                entry = status.getPath()
                components = [*parent_components, entry.getName()]
                if _HIDDEN_FILE_PATTERN.fullmatch(components[-1]):
                    yield components, True
                elif status.isDirectory():
                    yield from walk(entry, components)
                elif not status.getLen():
                    yield components, False

        return walk(self._path, [])

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(self._path) or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
