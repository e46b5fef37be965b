"""Read and write extracts as delimited UTF-8 files with headers, partitioned by extract date.

Values round-trip losslessly. Null is an empty field, and an empty string is a pair of quotes.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from duebook.sources.files import Location
from duebook.sources.nested import flat_types, flatten, unflatten
from duebook.sources.schemas import SourceTable

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable and are each read by one task, so keep them small.
_ROWS_PER_FILE = 500_000
_HEADER_READER_THREADS = 16


def write_extract_files(df: DataFrame, folder: str, delimiter: str = ",") -> None:
    """Add ``rows`` to ``folder``, under one ``extract_date=...`` folder per date."""
    writer = flatten(df).write.mode("append").partitionBy("extract_date")
    writer.options(**_CSV_OPTIONS, sep=delimiter, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        folder
    )


def list_extract_dates(spark: SparkSession, folder: str) -> list[date]:
    """Return the dates of the ``extract_date`` partitions under ``folder``."""
    partition_names = Location(spark, folder).names()
    return [
        date.fromisoformat(name.removeprefix("extract_date="))
        for name in partition_names
    ]


def _group_files_by_header(
    root: Location, dates: Collection[date]
) -> dict[str, list[str]]:
    folders = [root / f"extract_date={day}" for day in dates]
    files = [folder / name for folder in folders for name in folder.names()]
    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        headers = pool.map(Location.first_line, files)
    paths_by_header = defaultdict(list)
    for file, header in zip(files, headers, strict=True):
        paths_by_header[header.removeprefix("\N{BYTE ORDER MARK}")].append(file.path)
    return paths_by_header


def read_extract_files(
    spark: SparkSession,
    folder: str,
    table: SourceTable,
    delimiter: str = ",",
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Read the extracts for ``dates`` (default: all under ``folder``) with the declared schema.

    Spark resolves CSV columns by position, so files are grouped by header and each group is read
    with its own column order. A missing declared column or a malformed value raises an error.
    """
    types = flat_types(table.extract_schema)
    # Set nullValue to a unique sentinel, or Spark also reads quoted empty strings as null.
    options = {
        **_CSV_OPTIONS,
        "sep": delimiter,
        "nullValue": uuid4().hex,
        "basePath": folder,
    }
    dfs = []
    dates = list_extract_dates(spark, folder) if dates is None else dates
    for header, paths in _group_files_by_header(Location(spark, folder), dates).items():
        columns = [*next(csv.reader([header], delimiter=delimiter)), "extract_date"]
        if missing := [name for name in types if name not in columns]:
            raise ValueError(f"{paths[0]} lacks the columns {', '.join(missing)}")
        schema = StructType(
            [StructField(name, types.get(name, StringType())) for name in columns]
        )
        line_sep = "\r\n" if header.endswith("\r") else "\n"
        reader = spark.read.schema(schema).options(**options)
        dfs.append(reader.csv(paths, lineSep=line_sep, multiLine=True, mode="FAILFAST"))
    if not dfs:
        return spark.createDataFrame([], table.extract_schema)
    combined_df = reduce(DataFrame.union, [df.select(*types) for df in dfs])
    return unflatten(combined_df, table.schema)
