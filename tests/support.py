"""Test helpers for building small DataFrames and comparing results, including against DuckDB."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.jobs import tables
from duebook.sources.schemas import SOURCE_TABLES
from duebook.sources.store import Table

_SPARK_TYPES = {"varchar": "string", "integer": "int"}
_OTHER_COLUMNS = """amount DECIMAL(15, 2), cash DECIMAL(19, 2), collected DECIMAL(19, 2),
    resolved_total DECIMAL(19, 2), resolved_year INT, feeders BIGINT, single_identity BOOLEAN,
    is_refund BOOLEAN"""


def frame(spark: SparkSession, columns: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema and ``rows``. Dates and decimals may be strings."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    column_values = {
        name: [row[i] for row in rows] for i, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(column_values).cast(schema))


def table(
    spark: SparkSession, names: str, *rows: tuple, **constants: object
) -> DataFrame:
    """Create a DataFrame using the warehouse's column types, padding short rows with nulls."""
    table_ddls = [
        obj.columns for obj in vars(tables).values() if isinstance(obj, Table)
    ]
    types = dict(
        re.findall(
            r"(\w+) ([A-Z]+(?:\(.*?\))?)", " ".join([*table_ddls, _OTHER_COLUMNS])
        )
    )
    col_names = names.split()
    columns = ", ".join(
        f"{name} {types.get(name, 'STRING')}" for name in (*col_names, *constants)
    )
    padded = [
        (*row, *[None] * (len(col_names) - len(row)), *constants.values())
        for row in rows
    ]
    string_rows = [
        [value if value is None else str(value) for value in row] for row in padded
    ]
    return frame(spark, columns, *string_rows)


def physical_plan(rows: DataFrame) -> str:
    """Return the final physical plan if ``rows`` has been collected, otherwise the initial plan."""
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per extract table."""
    connection = duckdb.connect()
    for name in (*SOURCE_TABLES, "holidays"):
        path = Path(folder, f"{name}.parquet")
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_key(value: object) -> tuple:
    return value is not None, repr(value) if isinstance(value, list) else value


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors cannot change the order."""
    num_columns = len(rows[0]) if rows else 0
    is_float = [
        any(isinstance(row[i], float) for row in rows) for i in range(num_columns)
    ]
    sort_indices = sorted(range(num_columns), key=is_float.__getitem__)
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in sort_indices])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal, ignoring order. Only floats are compared with a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, want in zip(_sort_rows(actual), _sort_rows(expected), strict=True):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``result`` as sorted tuples, optionally selecting SQL expressions first."""
    return _sort_rows(
        [tuple(row) for row in result.selectExpr(*columns or ["*"]).collect()]
    )


def assert_same_table(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_rows(rows_of(actual, *expected.columns), rows_of(expected))


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> int:
    """Assert that ``result`` matches a DuckDB query's schema and rows, and return the row count."""
    with duckdb_over(folder) as connection:
        sql_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected = connection.execute(sql).fetchall()
    columns = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]
    assert result.dtypes == columns, f"{result.dtypes} != {columns}"
    assert_same_rows(rows_of(result), expected)
    return len(expected)
