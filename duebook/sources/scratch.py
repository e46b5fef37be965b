"""Intermediate results stored in the cluster's shared checkpoint directory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from duebook.sources.files import COMPRESSION, Location

_WRITE_OPTIONS = {
    # Each write task buffers a row group on the heap, outside Spark's memory accounting.
    "parquet.block.size": 32 * 2**20,
    # A scratch table is only read after its write completes, so it needs no _SUCCESS marker.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
# Codes and dates fit in a small dictionary. Building a large one for IDs and amounts wastes time.
_COMPRESSION_OPTIONS = {**COMPRESSION, "parquet.dictionary.page.size": 16 * 2**10}

_scratch_roots: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_scratch_roots_lock = Lock()
_short_lived_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def _checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to one in the (also shared) warehouse."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that lasts until the Spark application ends."""
    with _scratch_roots_lock:
        if spark.sparkContext not in _scratch_roots:
            root = Location(spark, _checkpoint_folder(spark)) / f"duebook-{uuid4().hex}"
            if root.uri().startswith(
                "file:"
            ) and not spark.sparkContext.master.startswith("local"):
                warning = "%s is a local path; set spark.checkpoint.dir unless all nodes mount it"
                logging.getLogger("duebook").warning(warning, root.path)
            root.create_for_this_run()
            _scratch_roots[spark.sparkContext] = root.path
        parent = _short_lived_folder.get() or _scratch_roots[spark.sparkContext]
    return f"{parent}/{label}-{uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that the current thread wrote inside the block."""
    with Location(spark, scratch_path(spark, "short_lived")).temporary() as folder:
        token = _short_lived_folder.set(folder.path)
        try:
            yield
        finally:
            _short_lived_folder.reset(token)


def _write(rows: DataFrame, path: str, **options: object) -> DataFrame:
    rows.write.options(**_WRITE_OPTIONS, **options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so a reused result is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage, allows column pruning, and
    gives Spark accurate size statistics, so that only small tables are broadcast.
    """
    return _write(rows, scratch_path(rows.sparkSession, label))


def materialize_compressed(rows: DataFrame, label: str) -> DataFrame:
    """Materialize with the same compression as stored tables. Suits keys, dates and amounts."""
    return _write(rows, scratch_path(rows.sparkSession, label), **_COMPRESSION_OPTIONS)


def iterate_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
    label: str,
) -> DataFrame:
    """Apply ``step`` until ``is_done``, materializing each iteration and deleting the prior one."""
    spark = rows.sparkSession
    cleanup_previous = lambda: None
    while True:
        folder = Location(spark, scratch_path(spark, label))
        cleanup = folder.create()
        rows = _write(rows, f"{folder.path}/rows")
        cleanup_previous()
        if is_done(rows):
            return rows
        rows, cleanup_previous = step(rows), cleanup


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, which avoids Python workers."""
    row_type = StructType.fromDDL(schema)
    structs = [struct(*map(lit, row)).cast(row_type) for row in rows]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
