"""Column expressions for arrays of ``struct<start, end>`` spans, where ``end`` is exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    lit,
    struct,
    transform,
    zip_with,
)


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), func)[0]


def merge_adjacent_spans(spans: Column) -> Column:
    """Merge sorted, disjoint spans wherever one ends at the start of the next."""

    def merge(items: Column) -> Column:
        first_spans = F.filter(
            items, lambda x, i: ~x.start.eqNullSafe(get(items, i - 1).end)
        )
        last_spans = F.filter(
            items, lambda x, i: ~x.end.eqNullSafe(get(items, i + 1).start)
        )
        return zip_with(
            first_spans, last_spans, lambda first, last: span(first.start, last.end)
        )

    return once(spans, merge)


def total_length(spans: Column) -> Column:
    return aggregate(spans, lit(0).cast("long"), lambda acc, x: acc + x.end - x.start)
