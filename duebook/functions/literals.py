"""Helpers for rendering Python values as Spark SQL literals."""

from collections.abc import Collection


def quoted(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def isin_sql(column: str, values: Collection[str]) -> str:
    """Build a SQL IN predicate, avoiding the several JVM calls per value made by ``isin``."""
    return (
        f"{column} IN ({', '.join(map(quoted, sorted(values)))})" if values else "false"
    )
