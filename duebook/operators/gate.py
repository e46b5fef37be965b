"""Validation of key and required-column constraints on raw source rows.

Within an extract, rows that share a key must be exact duplicates. If they differ, there is no way
to tell which is correct, so all of them are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, col, expr, lit
from pyspark.sql.types import AtomicType

from duebook.operators.key_sets import KeySet
from duebook.sources.schemas import SourceTable

MISSING_VALUE = "MISSING_VALUE"
CONFLICT = "CONFLICT"


def all_not_null(columns: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def assert_key_not_null(df: DataFrame, name: str, key: Sequence[str]) -> DataFrame:
    """Return ``df`` with a lazy assertion that fails on the first row with a null key column."""
    return df.filter(
        assert_true(all_not_null(key), f"{name} got a row with a null key").isNull()
    )


def row_hash(source: SourceTable) -> Column:
    """Hash a row's non-key columns. ``xxhash64`` skips nulls, so null flags are hashed too."""
    values = [
        (
            field.name
            if isinstance(field.dataType, AtomicType)
            else f"to_json({field.name})"
        )
        for field in source.schema
        if field.name not in source.key
    ]
    return expr(
        f"xxhash64({', '.join(f'{value}, {value} IS NULL' for value in values)})"
    )


def validate_keys(raw: DataFrame, source: SourceTable) -> DataFrame:
    """Return the ``row_count`` and failure ``reason`` (null if valid) per extract and key.

    Rows missing a required value are grouped separately, so they never cause a conflict. Only keys
    and hashes are shuffled, after a map-side combine.
    """
    reason = f"CASE WHEN NOT is_complete THEN '{MISSING_VALUE}' WHEN differ THEN '{CONFLICT}' END"
    return (
        raw.withColumns(
            {"digest": row_hash(source), "is_complete": all_not_null(source.required)}
        )
        .groupBy(*source.key, "extract_date", "is_complete")
        .agg(
            expr("count(*) AS row_count"), expr("min(digest) != max(digest) AS differ")
        )
        .selectExpr(*source.key, "extract_date", "row_count", f"{reason} AS reason")
    )


def _get_conflicting_keys(failures: DataFrame, source: SourceTable) -> KeySet:
    return KeySet(
        failures.filter(col("reason") == CONFLICT).select(*source.key, "extract_date")
    )


def get_invalid_rows(
    raw: DataFrame, source: SourceTable, failures: DataFrame
) -> DataFrame:
    """Return the full rows for the ``failures`` from ``validate_keys``, with their ``reason``."""
    is_complete = all_not_null(source.required)
    conflicting = _get_conflicting_keys(failures, source).among(raw.filter(is_complete))
    incomplete = raw.filter(~is_complete).withColumn("reason", lit(MISSING_VALUE))
    return incomplete.union(conflicting.withColumn("reason", lit(CONFLICT)))


def get_valid_rows(
    raw: DataFrame, source: SourceTable, failures: DataFrame
) -> DataFrame:
    """Return valid rows, including exact duplicates. ``failures`` may also be the invalid rows."""
    return _get_conflicting_keys(failures, source).without(
        raw.filter(all_not_null(source.required))
    )


def _row_key_sql(source: SourceTable) -> str:
    parts = ", ".join(f"coalesce({name}, '')" for name in sorted(source.key))
    return f"concat_ws('|', {parts}) AS row_key"


def summarize_failures_by_key(
    invalid_rows: DataFrame, source: SourceTable
) -> DataFrame:
    """Return ``row_count`` and ``distinct_rows`` per reason and key, with the key as a string."""
    return (
        invalid_rows.groupBy("reason", *source.extract_schema.names)
        .agg(expr("count(*) AS copies"))
        .groupBy("reason", expr(_row_key_sql(source)))
        .agg(expr("sum(copies) AS row_count"), expr("count(*) AS distinct_rows"))
    )


def build_failure_resolutions(
    invalid_rows: DataFrame, valid_rows: DataFrame, source: SourceTable
) -> DataFrame:
    """Return each failed key's rejected row count, first and last failure, and resolution date.

    A key is resolved (``settled_on``) by the first extract after its last failure in which it is
    valid. Keys containing a null never resolve. ``valid_rows`` are shuffled only for failed keys.
    """
    key = source.key
    failed_keys = KeySet(invalid_rows.select(*source.key))
    valid_extracts = failed_keys.among(
        valid_rows.selectExpr(*key, "extract_date AS passed_on")
    )
    return (
        invalid_rows.selectExpr(*key, "extract_date AS held_on")
        .unionByName(valid_extracts, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            expr("count(held_on) AS held_rows"),
            expr("min(held_on) AS first_held"),
            expr("max(held_on) AS last_held"),
            expr("collect_set(passed_on) AS passed_days"),
        )
        .selectExpr(
            *(_row_key_sql(source), "held_rows", "first_held", "last_held"),
            "array_min(filter(passed_days, day -> day > last_held)) AS settled_on",
        )
    )
