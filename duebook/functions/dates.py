"""Month arithmetic on run parameters and on columns."""

from __future__ import annotations

from calendar import monthrange
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


class MonthRange(NamedTuple):
    """A run of calendar months, given by the first days of its first and last month."""

    first: date
    last: date

    def covers(self, column: str = "month_start") -> Column:
        return col(column).between(self.first, self.last)


def add_months(day: date, months: int) -> date:
    """The same day of another month, or that month's last day if it is shorter."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def first_of_month(day: date, offset: int = 0) -> date:
    """The first day of the month ``offset`` months after that of ``day``."""
    return add_months(day.replace(day=1), offset)


def rolling_window_start(run_date: date) -> date:
    """Where the rolling window of a daily load begins: the first day of the previous month."""
    return first_of_month(run_date, -1)


def truncate_to_month(column: str) -> Column:
    """The first day of a date's month, named ``month_start``."""
    return expr(f"trunc({column}, 'month') AS month_start")


def month_index(column: str) -> Column:
    """A date's month on a scale where consecutive months differ by one."""
    return expr(f"year({column}) * 12 + month({column})")


def month_index_from_date(day: date) -> int:
    """``month_number`` for a run parameter."""
    return day.year * 12 + day.month
