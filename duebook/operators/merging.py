"""Folding successive extracts into one row per key."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, min_by

from duebook.operators.skew import skew_join


def deduplicate_per_extract(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop exact repeats, which are the only rows of an extract that share a key."""
    return rows.dropDuplicates([*key, "extract_date"])


def to_history_rows(rows: DataFrame) -> DataFrame:
    """Give extracted rows the shape of stored history: first and last seen in their extract."""
    return rows.selectExpr(
        "* EXCEPT (extract_date)",
        "extract_date AS first_extract",
        "extract_date AS last_extract",
    )


def merge_history(
    history: DataFrame,
    key: Sequence[str],
    refreshed: Collection[str],
    refreshed_if: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per key, as if the rows had been upserted in the order of their extracts.

    The ``refreshed`` columns come from the latest row, even where it is null; all others stay as
    first seen. Neither the order of the rows nor repeats matter, and the result can be merged
    again, so the same fold serves a rebuild, a daily load and a stream.

    ``refreshed_if`` maps further columns to the SQL condition on the key that refreshes them.
    """
    conditions = refreshed_if or {}
    values = [name for name in history.columns if name not in key]
    latest = [name for name in values if name in refreshed or name == "last_extract"]
    earliest = [name for name in values if name not in latest]

    def value(name: str) -> str:
        if name in conditions:
            return f"if({conditions[name]}, latest.{name}, earliest.{name}) AS {name}"
        return f"latest.{name}" if name in latest else f"earliest.{name}"

    newest = ", ".join([*latest, *conditions])
    return (
        history.groupBy(*key)
        .agg(
            expr(f"min_by(struct({', '.join(earliest)}), first_extract) AS earliest"),
            expr(f"max_by(struct({newest}), last_extract) AS latest"),
        )
        .selectExpr(*(name if name in key else value(name) for name in history.columns))
    )


def get_first_per_key(rows: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """The row with the lowest ``order`` per key, picked with a map-side combine."""
    values = ", ".join(name for name in rows.columns if name not in key)
    picked = min_by(expr(f"struct({values})"), order).alias("picked")
    return rows.groupBy(*key).agg(picked).select(*key, "picked.*")


def get_latest_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Each key's row from the latest extract that has it.

    Columns are picked one by one, so that those which no reader wants are neither read nor sorted.
    """
    values = (name for name in rows.columns if name not in key)
    return rows.groupBy(*key).agg(
        *(max_by(name, "extract_date").alias(name) for name in values)
    )


def upsert_members(
    stored: DataFrame | None, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """A type-1 load: incoming members win, and members gone from the source stay."""
    if stored is None:
        return incoming
    return incoming.unionByName(
        stored.join(incoming.select(*key), list(key), "left_anti")
    )


def insert_new_members(
    stored: DataFrame | None, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """An insert-only load: stored members win, so edits made by hand survive."""
    return incoming if stored is None else upsert_members(incoming, stored, key)


def without(
    stored: DataFrame, keys: DataFrame | None = None, where: Column | None = None
) -> DataFrame:
    """The rows that survive a delete by key and by condition. A null condition deletes nothing."""
    if where is not None:
        stored = stored.filter(~where.eqNullSafe(True))
    return (
        stored if keys is None else skew_join(stored, keys, keys.columns, "left_anti")
    )


def among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that have one of the keys."""
    return skew_join(rows, keys, keys.columns, "left_semi")


def difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that only one side has, marked ``is_new``. A changed row appears in both forms."""
    sides = old.selectExpr("*", "-1 AS _side").unionByName(
        new.selectExpr("*", "1 AS _side")
    )
    return (
        sides.groupBy(*old.columns)
        .agg(expr("sum(_side) AS _surplus"))
        .filter("_surplus != 0")
        .selectExpr(*old.columns, "_surplus > 0 AS is_new")
    )
