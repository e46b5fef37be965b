"""Directory listing and control file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Compression for ledger tables. Their keys and dates compress far better with zstd than Snappy.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


class Location:
    """A file or directory on a Hadoop file system. ``location / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._handle = getattr(self._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._handle.getFileSystem(sc._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._handle).toString()

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._handle).isFile()

    def names(self) -> list[str]:
        """List directory entries in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def first_line(self) -> str:
        """Read a UTF-8 file up to its first line feed. Return an empty string for an empty file."""
        stream = self._fs.open(self._handle)
        try:
            scanner = getattr(self._jvm, "java.util.Scanner")(
                stream, "UTF-8"
            ).useDelimiter("\n")
            return scanner.next() if scanner.hasNext() else ""
        finally:
            stream.close()

    def write_line(self, line: str) -> None:
        """Atomically create a single-line file, never overwriting an existing one."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.{uuid4().hex}"
        )
        stream = self._fs.create(temp_file._handle, False)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()
        temp_file.rename_to(self)

    def rename_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._handle, target._handle):
            raise FileExistsError(target.path)

    def create(self) -> Callable[[], object]:
        """Create a new directory and return a cleanup callback, the only way to delete it."""
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._handle)
        return lambda: self._fs.delete(self._handle, True)

    def create_for_this_run(self) -> None:
        """Create a new directory that is deleted when the Spark application exits."""
        self.create()
        self._fs.deleteOnExit(self._handle)

    @contextmanager
    def temporary(self) -> Iterator[Location]:
        """Create a new directory that is deleted when the ``with`` block exits."""
        cleanup = self.create()
        try:
            yield self
        finally:
            cleanup()


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``df``, from Spark's file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        node.relation().sizeInBytes()
        for node in nodes
        if node.nodeName() == "LogicalRelation"
    )
