"""Expressions that map conditions and day counts to labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when

# Default dimension members, referenced by facts that have no matching dimension value.
NO_ANALYST = "(SIN ASIGNAR)"
NO_CHANNEL = "SIN CANAL"
NO_REGION = "SIN REGION"
NO_ACCOUNT = "SIN CUENTA"
NO_DATA = "SIN DATO"


def like_any(column: str, patterns: Iterable[str]) -> Column:
    """Check whether the column matches at least one LIKE pattern."""
    value = col(column)
    return reduce(or_, [value.like(pattern) for pattern in patterns] or [lit(False)])


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    (label, condition), *rest = cases.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def band(days: str, upper_bounds: Mapping[str, int], default: str) -> Column:
    """Return the first label whose upper bound is at least ``days``.

    Nulls and values above every bound get ``default``.
    """
    cases = " ".join(
        f"WHEN {days} <= {bound} THEN '{label}'"
        for label, bound in upper_bounds.items()
    )
    return expr(f"CASE {cases} ELSE '{default}' END")
