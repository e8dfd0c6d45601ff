"""Directory listing and small metadata file I/O for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import SparkSession

from lapsewise.runtime import settings


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits parallel file listing to one task per core instead of one per folder."""
    cores = spark.sparkContext.defaultParallelism
    return settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores)}
    )


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the path, size and modification time of all data files under `paths`, without reading their contents."""
    with limit_listing_parallelism(spark):
        files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    @contextmanager
    def temporary(self) -> Iterator["Location"]:
        """Create this folder, which must not already exist, and delete it on exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)
        try:
            yield self
        finally:
            self._file_system.delete(self._hadoop_path, True)

    def read_json(self) -> Any:
        """Read and parse this file as JSON."""
        return json.loads(self.read_bytes())

    def read_bytes(self) -> bytes:
        """Read the entire file into memory. Intended for small files."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Atomically create this file with `value` serialized as JSON."""
        self.write_bytes(json.dumps(value, sort_keys=True).encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically create this file by writing to a temporary path and renaming it."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_path = self._hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._hadoop_path):
            raise OSError(f"could not create {self.path}")
