"""Sums and ratios of monetary amounts. Sums stay exact decimals; only ratios use doubles.

Arguments are column names or Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

TOTAL_TYPE = "DECIMAL(19, 2)"


def total(amount: str, where: str | None = None, data_type: str = TOTAL_TYPE) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning zero if there are none."""
    sum_expr = f"sum({amount}) FILTER (WHERE {where})" if where else f"sum({amount})"
    return expr(f"CAST(coalesce({sum_expr}, 0) AS {data_type})")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide ``numerator`` by ``denominator``, returning null on division by zero."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def share_pct(amount: str, partition_by: str) -> Column:
    """Return an aggregated row's ``amount`` as a percentage of its ``partition_by`` total."""
    return (
        safe_divide(amount, f"sum({amount}) OVER (PARTITION BY {partition_by})") * 100
    )
