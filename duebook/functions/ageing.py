"""Ageing buckets used by the budget and the reporting star schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from duebook.functions.labels import band


class AgeingBucket(NamedTuple):
    bucket: str
    bucket_name: str
    bucket_group: str
    last_day: int | None
    is_recoverable: bool


# Listed in report order. last_day is the inclusive upper bound on days overdue.
BUCKETS = (
    AgeingBucket("A2", "Vence en meses posteriores", "Por vencer", None, True),
    AgeingBucket("A1", "Vence este mes", "Por vencer", None, True),
    AgeingBucket("B", "Vencida 1 a 30 dias", "Vencida", 30, True),
    AgeingBucket("C", "Vencida 31 a 60 dias", "Vencida", 60, True),
    AgeingBucket("D", "Vencida 61 a 90 dias", "Vencida", 90, True),
    AgeingBucket("E", "Vencida 91 a 180 dias", "Vencida", 180, True),
    AgeingBucket("F", "Vencida 181 a 365 dias", "Vencida", 365, True),
    AgeingBucket("G", "Vencida mas de 365 dias", "Vencida", None, False),
)


def ageing_bucket(as_of: str) -> Column:
    """Return the ageing bucket of ``due_date`` at ``as_of``. Items due that day fall in B."""
    limits = {bucket.bucket: bucket.last_day for bucket in BUCKETS if bucket.last_day}
    return (
        when(expr(f"due_date > last_day({as_of})"), "A2")
        .when(expr(f"due_date > {as_of}"), "A1")
        .when(
            expr(f"due_date <= {as_of}"),
            band(f"datediff({as_of}, due_date)", limits, "G"),
        )
    )
