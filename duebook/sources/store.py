"""Parquet tables with atomic commits.

Plain Parquet has no transactions, so a load writes to a new folder and then records the folders
of each table in a small commit file. Data is never modified in place or deleted, so readers see a
consistent snapshot and a failed load does not affect any table.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import lru_cache, reduce
from threading import Lock
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import StructType

from duebook.functions.literals import isin_sql
from duebook.sources.buckets import (
    bucket_count,
    bucket_id,
    bucketed_scan,
    save_bucketed,
)
from duebook.sources.files import COMPRESSION, Location, input_bytes
from duebook.sources.metrics import compute_metrics, observe_metrics

_BUCKETS_IN_PATH = re.compile(r"-buckets(\d+)/")
# Columns added by a scan to identify where each row is stored.
_PARTITION_COLUMNS = ("slice", "_part")
# Minimum bytes per row assumed when sizing buckets, however well the data compresses.
_ROW_BYTES = 32
# Only count rows once the input files reach this fraction of the bucket size.
_COUNTED_FRACTION = 1 / 16

_parse_schema = lru_cache(maxsize=None)(StructType.fromDDL)


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``slice_by`` is a low-cardinality SQL expression to partition by, such as a month. Each
    partition (slice) has its own folder, so a load rewrites only the partitions it changes. If
    ``columns`` declares a DDL schema, writes with a different schema are rejected. Files are sorted
    by the ``looked_up_by`` columns and have a Bloom filter on each, to keep point lookups cheap.
    """

    name: str
    key: tuple[str, ...] = ()
    slice_by: str | None = None
    columns: str | None = None
    looked_up_by: tuple[str, ...] = ()

    def slice_column(self) -> Column:
        return expr(f"coalesce(string({self.slice_by or 'NULL'}), 'none') AS slice")

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the declared schema, if any, and reorder its columns to match."""
        if self.columns is None:
            return df
        schema = _parse_schema(self.columns)
        expected_dtypes = {
            (field.name, field.dataType.simpleString()) for field in schema
        }
        if differences := expected_dtypes ^ set(df.dtypes):
            raise ValueError(
                f"{self.name} and its new rows differ in {sorted(differences)}"
            )
        return df if df.columns == schema.names else df.selectExpr(*schema.names)


class Lineage(NamedTuple):
    """The input ``version`` and the digest of the rules that a derived table was built from."""

    version: int
    rules: str


@dataclass(frozen=True)
class StagedWrite:
    """A table update that has been written but is not visible to readers until committed."""

    name: str
    previous: dict | None
    entry: dict
    row_count: int

    @property
    def parts(self) -> dict[str, str]:
        """The parts that the table will have after the commit."""
        return _paths_by_part(self.entry)

    def built_from(self, lineage: Lineage) -> StagedWrite:
        """Return a copy with ``lineage`` attached. A later load that omits lineage clears it."""
        return replace(self, entry=self.entry | {"origin": list(lineage)})


def _new_entry(
    schema: dict, folders: list[list[str]], loaded_through: date | None
) -> dict:
    iso_date = loaded_through and loaded_through.isoformat()
    return {"schema": schema, "folders": folders, "loaded_through": iso_date}


def _entry_paths(entry: dict | None) -> set[str]:
    return {path for _, path in (entry or {}).get("folders", [])}


def _paths_by_part(entry: dict | None) -> dict[str, str]:
    folders = (entry or {}).get("folders", [])
    return {
        f"{path.split('/')[1].removeprefix('load=')}/{name}": name
        for name, path in folders
    }


def _parse_bucket_count(path: str) -> int:
    return int(match[1]) if (match := _BUCKETS_IN_PATH.search(path)) else 0


def _field_types(schema: dict) -> dict[str, object]:
    return {field["name"]: field["type"] for field in schema["fields"]}


def _repartition_for_write(table: Table, df: DataFrame, buckets: int) -> DataFrame:
    """Add ``slice`` and rebalance, so that tasks do not each write a small file per partition."""
    sliced_df = df.select("*", table.slice_column())
    if buckets:
        bucketed_df = sliced_df.withColumn("_bucket", bucket_id(table.key, buckets))
        return bucketed_df.hint("rebalance", "slice", "_bucket").drop("_bucket")
    return sliced_df.hint("rebalance", "slice") if table.slice_by else sliced_df


class TableStore:
    """Manages the tables under a root folder. Only one application may write at a time.

    Merge targets get one bucket per ``bucket_bytes``, and tables with lookup columns get one row
    group per ``row_group_rows``. Each bucket is merged by a single task, and sorting its rows takes
    roughly 50 times their Parquet size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bucket_bytes: int = 16 * 2**20,
        row_group_rows: int = 100_000,
    ):
        self.spark = spark
        self.bucket_bytes = bucket_bytes
        self.row_group_rows = row_group_rows
        self.root = Location(spark, root)
        self._lock = Lock()
        self._commit_no = 0
        self._entries: dict[str, dict] = {}
        # Folders are immutable, so the file listing for each set of folders can be cached.
        self._listed = lru_cache(maxsize=128)(self._list)
        self._entries_at = lru_cache(maxsize=16)(self._read_commit)
        self._commit_file = lru_cache(maxsize=4)(self._locate_commit)

    def names(self) -> list[str]:
        with self._lock:
            return sorted(self._current())

    def exists(self, table: Table) -> bool:
        return self._entry(table) is not None

    def read(self, table: Table, slices: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        return self._read(table, "slice", slices).drop(*_PARTITION_COLUMNS)

    def read_with_slice(self, table: Table) -> DataFrame:
        """Read the table with its ``slice`` column, so filters and joins can prune partitions."""
        return self._read(table, "slice", None).drop("_part")

    def read_parts(self, table: Table, parts: Collection[str]) -> DataFrame:
        """Read the given ``parts`` of the table, adding a ``part`` column."""
        return (
            self._read(table, "_part", parts)
            .drop("slice")
            .withColumnRenamed("_part", "part")
        )

    def parts(self, table: Table, as_of: int | None = None) -> dict[str, str]:
        """Map each part (one load's data in one partition) to its partition, now or ``as_of``."""
        entry = (
            self._entry(table)
            if as_of is None
            else self._entries_at(as_of).get(table.name)
        )
        return _paths_by_part(entry)

    @contextmanager
    def read_bucketed(
        self, table: Table, slices: Collection[str], buckets: int
    ) -> Iterator[DataFrame]:
        """Like ``read_with_slice``, but bucketed by the table's key. Only valid inside the block.

        Only folders that were not written with this bucket count are shuffled.
        """
        entry = self._entry(table)
        folders = {path: name for name, path in entry["folders"] if name in slices}
        matching = {
            path: name
            for path, name in folders.items()
            if _parse_bucket_count(path) == buckets
        }
        schema = StructType.fromJson(entry["schema"])
        with bucketed_scan(self.root, schema, matching, table.key, buckets) as df:
            if mismatched := folders.keys() - matching:
                mismatched_df = self._scan(entry["schema"], mismatched).drop("_part")
                df = mismatched_df.repartition(buckets, *table.key).union(df)
            yield df

    def buckets_for(self, table: Table, incoming_df: DataFrame) -> int:
        """Return the bucket count needed to merge ``incoming_df``. The count never decreases.

        Buckets are half their usual size as long as there is still one core per bucket.
        """
        stored_size = self._merged_size(self.read(table)) if self.exists(table) else 0
        size = max(stored_size, self._merged_size(incoming_df))
        num_buckets = bucket_count(2 * size, self.bucket_bytes)
        if num_buckets > self.spark.sparkContext.defaultParallelism:
            num_buckets = bucket_count(size, self.bucket_bytes)
        return max(
            [num_buckets, *map(_parse_bucket_count, _entry_paths(self._entry(table)))]
        )

    def read_if_exists(self, table: Table) -> DataFrame | None:
        return self.read(table) if self.exists(table) else None

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame with its declared schema if never loaded."""
        if self.exists(table):
            return self.read(table)
        return self._scan(_parse_schema(table.columns).jsonValue(), []).drop(
            *_PARTITION_COLUMNS
        )

    def folders(self, table: Table) -> dict[str, list[str]]:
        """Map each partition of the table to its folders."""
        by_slice: dict[str, list[str]] = {}
        for name, path in (self._entry(table) or {}).get("folders", []):
            by_slice.setdefault(name, []).append(f"{self.root.path}/{path}")
        return by_slice

    def slices_by_folder(self, table: Table) -> dict[str, str]:
        """Map each of the table's folders, relative to the store root, to its partition."""
        return {
            path: name for name, path in (self._entry(table) or {}).get("folders", [])
        }

    def unused_folders(self, table: Table) -> list[str]:
        """List the folders of superseded or failed loads, which can expire once no one reads them.

        Folders that a derived table still needs for its incremental refresh count as in use.
        """
        lineages = filter(None, (self.origin(Table(name)) for name in self.names()))
        snapshots = [
            self._entries_at(version).get(table.name) for version, _ in set(lineages)
        ]
        in_use = {
            path.split("/")[1]
            for entry in (self._entry(table), *snapshots)
            for path in _entry_paths(entry)
        }
        table_dir = self.root / table.name
        return [
            f"{table_dir.path}/{name}"
            for name in table_dir.names()
            if name not in in_use
        ]

    def loaded_through(self, table: Table) -> date | None:
        """Return the latest extract date loaded into the table, if its last load recorded one."""
        iso_date = (self._entry(table) or {}).get("loaded_through")
        return date.fromisoformat(iso_date) if iso_date else None

    def version(self, tables: Iterable[Table], as_of: int | None = None) -> int:
        """Return the latest commit number, up to ``as_of``, that changed any of ``tables``."""
        with self._lock:
            entries = self._current() if as_of is None else self._entries_at(as_of)
        return max(entries.get(table.name, {}).get("changed_in", 0) for table in tables)

    def origin(self, table: Table) -> Lineage | None:
        lineage = (self._entry(table) or {}).get("origin")
        return lineage and Lineage(*lineage)

    def rewritten_since(
        self, table: Table, version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the folders removed since ``version``, and of the folders added."""
        entry = self._entry(table)
        old = _entry_paths(self._entries_at(version).get(table.name))
        new = _entry_paths(entry)
        removed_df, added_df = (
            self._scan(entry["schema"], paths) for paths in (old - new, new - old)
        )
        return removed_df.drop(*_PARTITION_COLUMNS), added_df.drop(*_PARTITION_COLUMNS)

    def slices_changed_since(self, table: Table, version: int) -> set[str]:
        """Return the partitions that had a folder added or removed since ``version``."""
        return {
            name
            for _, name in self.parts(table, version).items()
            ^ self.parts(table).items()
        }

    def written(self, staged: StagedWrite) -> DataFrame:
        """Read the new rows of a staged write, whether or not it has been committed."""
        folders = _entry_paths(staged.entry) - _entry_paths(staged.previous)
        return self._scan(staged.entry["schema"], folders).drop(*_PARTITION_COLUMNS)

    def draft_unchanged(
        self, table: Table, loaded_through: date | None = None
    ) -> StagedWrite:
        """Stage a metadata-only update that records the progress of a load with no changes."""
        previous = self._entry(table)
        state = previous or {
            "schema": _parse_schema(table.columns).jsonValue(),
            "folders": [],
        }
        entry = _new_entry(state["schema"], state["folders"], loaded_through)
        return StagedWrite(table.name, previous, entry, 0)

    def draft(
        self,
        table: Table,
        df: DataFrame | None,
        replacing: Collection[str] | None = None,
        loaded_through: date | None = None,
        in_place: DataFrame | None = None,
        buckets: int = 0,
    ) -> StagedWrite:
        """Stage ``df`` to overwrite the partitions in ``replacing``, or by default the whole table.

        ``in_place`` holds additional rows that are already clustered into few tasks per partition
        or bucket, so they are written without a shuffle.
        """
        previous = self._entry(table)
        dfs = (
            []
            if df is None
            else [_repartition_for_write(table, table.conform(df), buckets)]
        )
        if in_place is not None:
            dfs.append(table.conform(in_place).select("*", table.slice_column()))
        sliced_df = reduce(DataFrame.unionByName, dfs)
        schema = sliced_df.drop("slice").schema.toNullable().jsonValue()
        retained_folders = []
        if previous and replacing is not None:
            retained_folders = [
                [name, path]
                for name, path in previous["folders"]
                if name not in replacing
            ]
        if retained_folders and _field_types(schema) != _field_types(
            previous["schema"]
        ):
            raise ValueError(
                f"the new rows of {table.name} do not have its stored columns"
            )
        observed_df, observation = observe_metrics(sliced_df, row_count=count("*"))
        entry = _new_entry(
            schema,
            retained_folders + self._write(table, observed_df, buckets),
            loaded_through,
        )
        return StagedWrite(table.name, previous, entry, observation.get["row_count"])

    def commit(self, *staged_writes: StagedWrite) -> None:
        """Commit the staged writes atomically."""
        with self._lock:
            entries = dict(self._current())
            for staged in staged_writes:
                if entries.get(staged.name) != staged.previous:
                    raise RuntimeError(
                        f"table {staged.name} changed while it was being loaded"
                    )
                is_unchanged = staged.previous and _entry_paths(
                    staged.previous
                ) == _entry_paths(staged.entry)
                changed_in = (
                    staged.previous["changed_in"]
                    if is_unchanged
                    else self._commit_no + 1
                )
                entries[staged.name] = staged.entry | {"changed_in": changed_in}
            self._commit_file(self._commit_no + 1).write_line(json.dumps(entries))
            self._commit_no, self._entries = self._commit_no + 1, entries

    def _merged_size(self, df: DataFrame) -> int:
        """Estimate bytes for bucket sizing. Rows that compress well need no less task memory."""
        size = input_bytes(df)
        if size < self.bucket_bytes * _COUNTED_FRACTION:
            return size
        metrics = compute_metrics(df.select(lit(1)), row_count=count("*"))
        return max(size, metrics["row_count"] * _ROW_BYTES)

    def _write(
        self, table: Table, sliced_df: DataFrame, buckets: int
    ) -> list[list[str]]:
        folder = (
            f"{table.name}/load={uuid4().hex}{f'-buckets{buckets}' if buckets else ''}"
        )
        target = self.root / folder
        if not table.slice_by and not buckets:
            sliced_df.drop("slice").write.options(**COMPRESSION).parquet(target.path)
            return [["none", folder]]
        if table.looked_up_by:
            sliced_df = sliced_df.sortWithinPartitions("slice", *table.looked_up_by)
        writer = sliced_df.write.options(**COMPRESSION).partitionBy("slice")
        for column in table.looked_up_by:
            writer.option(f"parquet.bloom.filter.enabled#{column}", True)
            writer.option(
                f"parquet.bloom.filter.expected.ndv#{column}", self.row_group_rows
            )
            writer.option("parquet.block.row.count.limit", self.row_group_rows)
        if buckets:
            save_bucketed(writer, target, table.key, buckets)
        else:
            writer.parquet(target.path)
        return [
            [unquote(name.partition("=")[2]), f"{folder}/{name}"]
            for name in target.names()
        ]

    def _read(
        self, table: Table, partition_column: str, values: Collection[str] | None
    ) -> DataFrame:
        entry = self._entry(table)
        if entry is None:
            raise LookupError(f"table {table.name} has not been loaded yet")
        df = self._scan(entry["schema"], _entry_paths(entry))
        return df if values is None else df.filter(isin_sql(partition_column, values))

    def _scan(self, schema: dict, folders: Iterable[str]) -> DataFrame:
        return self._listed(json.dumps(schema), tuple(sorted(folders)))

    def _list(self, schema_json: str, folders: tuple[str, ...]) -> DataFrame:
        schema = StructType.fromJson(json.loads(schema_json))
        reader = self.spark.read
        paths = [f"{self.root.path}/{folder}" for folder in folders]
        if not any("/slice=" in folder for folder in folders):
            unpartitioned_df = reader.schema(schema).parquet(*paths)
            return unpartitioned_df.selectExpr(
                "*", *(f"'none' AS {column}" for column in _PARTITION_COLUMNS)
            )
        reader.schema(schema.add("load", "string").add("slice", "string"))
        base_path = f"{self.root.path}/{folders[0].partition('/')[0]}"
        df = reader.option("basePath", base_path).parquet(*paths)
        return df.selectExpr("* EXCEPT (load)", "concat(load, '/', slice) AS _part")

    def _entry(self, table: Table) -> dict | None:
        with self._lock:
            return self._current().get(table.name)

    def _locate_commit(self, commit_no: int) -> Location:
        return self.root / f"commits/{commit_no:08d}.json"

    def _read_commit(self, commit_no: int) -> dict[str, dict]:
        return (
            json.loads(self._commit_file(commit_no).first_line()) if commit_no else {}
        )

    def _current(self) -> dict[str, dict]:
        """Return the entries of the latest commit. Relies on commit numbers having no gaps."""
        if self._commit_file(self._commit_no + 1).exists():
            self._commit_no = bisect_left(
                range(1, 10**8),
                True,
                key=lambda commit_no: not self._commit_file(commit_no).exists(),
            )
            self._entries = self._entries_at(self._commit_no)
        return self._entries
