"""Read and write directories bucketed by key, so Spark can join and aggregate without a shuffle.

Spark supports bucketing only through its catalog. The catalog tables used here are external and
exist for a single write or merge; dropping them does not delete any files.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.types import StructType

from duebook.functions.literals import quoted
from duebook.sources.files import Location

MAX_BUCKETS = 2**16


def bucket_count(table_bytes: int, bucket_bytes: int) -> int:
    """Return a power-of-two bucket count, so that it changes only when the table size doubles."""
    return min(2 ** (max(table_bytes - 1, 0) // bucket_bytes).bit_length(), MAX_BUCKETS)


def bucket_id(key: Sequence[str], buckets: int) -> Column:
    return pmod(F.hash(*key), buckets)


def register_external_table(
    home: Location,
    table_name: str,
    schema: StructType,
    slices: Mapping[str, str],
    bucket_clause: str = "",
) -> None:
    """Register an external table with one (``folder``, ``slice``) partition per directory.

    ``slices`` maps each directory, relative to ``home``, to its slice. Existing partitions are kept.
    """
    spark, root = home.spark, home.uri()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}, folder STRING, slice STRING) "
        f"USING parquet PARTITIONED BY (folder, slice) {bucket_clause} LOCATION {quoted(root)}"
    )
    partitions = [
        f"PARTITION (folder = {quoted(folder)}, slice = {quoted(slice_value)}) "
        f"LOCATION {quoted(f'{root}/{folder}')}"
        for folder, slice_value in slices.items()
    ]
    if partitions:
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partitions)}")


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.duebook_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def save_bucketed(
    writer: DataFrameWriter, target: Location, key: Sequence[str], buckets: int
) -> None:
    with _temporary_table(target.spark) as table_name:
        writer.bucketBy(buckets, *key).saveAsTable(
            table_name, "parquet", path=target.uri()
        )


@contextmanager
def bucketed_scan(
    home: Location,
    schema: StructType,
    slices: Mapping[str, str],
    key: Sequence[str],
    buckets: int,
) -> Iterator[DataFrame]:
    """Yield a DataFrame over bucketed directories, with a ``slice`` column.

    The directories must match ``key`` and ``buckets``. Use the result only inside the ``with`` block.
    """
    bucket_clause = f"CLUSTERED BY ({', '.join(key)}) INTO {buckets} BUCKETS"
    with _temporary_table(home.spark) as table_name:
        register_external_table(home, table_name, schema, slices, bucket_clause)
        yield home.spark.table(table_name).drop("folder")
