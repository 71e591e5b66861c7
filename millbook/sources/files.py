"""File utilities for any file system supported by the cluster's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamReader

# A hash, available in any file scan, that changes whenever the row's source file is rewritten, touched or moved.
FILE_VERSION = "xxhash64(_metadata.file_path, _metadata.file_modification_time, _metadata.file_size) AS file_version"
FILE_FIELDS = (
    "_metadata.file_path AS path",
    "_metadata.file_modification_time AS modified_at",
    FILE_VERSION,
)


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return a snapshot of `FILE_FIELDS` for all non-empty files at or below the paths, without reading content."""
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True).filter(
        "_metadata.file_size > 0"
    )
    return files.selectExpr(*FILE_FIELDS).coalesce(
        spark.sparkContext.defaultParallelism
    )


def file_version_in(versions: Iterable[int]) -> Column:
    """Build a predicate on `file_version`, which Spark uses to prune non-matching files without opening them."""
    literals = ", ".join(f"{version}L" for version in versions)
    return expr(f"file_version IN ({literals})") if literals else lit(False)


def build_file_stream_reader(
    spark: SparkSession, max_bytes: int | None = None
) -> DataStreamReader:
    """Create a file stream reader. Files beyond `max_bytes` are deferred to a later micro-batch, never dropped."""
    # By default a file stream skips files that are a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader if max_bytes is None else reader.option("maxBytesPerTrigger", max_bytes)
    )


class Location:
    """A local or remote file or directory. For metadata only; table data is always read and written by Spark."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = str(uri).rstrip("/")
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def absolute(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def matches(self) -> list[str]:
        """Expand the location as a glob pattern and return the matching paths."""
        return self._paths(self._system.globStatus(self._path))

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            path.rpartition("/")[2]
            for path in self._paths(self._system.listStatus(self._path))
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish(text.encode("utf-8"))

    def publish(self, content: bytes) -> None:
        """Create the file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.uri)

    def rename(self, name: str) -> None:
        """Rename the file or directory within its parent. Raise `FileExistsError` if the target exists."""
        target = Location(self._spark, f"{self.uri.rpartition('/')[0]}/{name}")
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target.uri)

    def _paths(self, statuses: object) -> list[str]:
        """Return the paths in a `FileStatus` array. Concatenating them in the JVM saves two Py4J calls per path."""
        if not statuses:
            return []
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )
