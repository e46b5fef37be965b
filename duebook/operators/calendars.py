"""Build the calendar dimension and the budget and report calendars derived from it.

A calendar has one row per day regardless of ledger size, so it uses a single partition.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, trunc, when

from duebook.functions.dates import (
    month_index,
    month_index_from_date,
    truncate_to_month,
)
from duebook.rules import Rules

# Spanish display names used in reports. Weeks start on Sunday.
_WEEKDAYS = "Domingo Lunes Martes Miercoles Jueves Viernes Sabado".split()
_MONTHS = (
    "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre"
).split()

# Number of business days at the start and end of a month that have their own cash flow pattern.
_OPENING_SLOTS = 3
_CLOSING_SLOTS = 8


def _name_lookup_sql(index_sql: str, names: Sequence[str]) -> str:
    return f"elt({index_sql}, {', '.join(map(repr, names))})"


def calendar(holidays: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return one row per day, with display names and its business day number in the month."""
    day_offsets = holidays.sparkSession.range(
        0, (end_date - start_date).days + 1, numPartitions=1
    )
    dates = (
        day_offsets.selectExpr(f"date_add(DATE '{start_date}', int(id)) AS cal_date")
        .join(holidays, expr("cal_date = holiday_date"), "left")
        .selectExpr(
            "cal_date",
            "year(cal_date) AS cal_year",
            "quarter(cal_date) AS cal_quarter",
            "month(cal_date) AS cal_month",
            "day(cal_date) AS cal_day",
            "weekofyear(cal_date) AS iso_week",
            "cal_year * 100 + cal_month AS year_month",
            "dayofweek(cal_date) AS weekday_no",
            f"{_name_lookup_sql('weekday_no', _WEEKDAYS)} AS weekday_name",
            f"{_name_lookup_sql('cal_month', _MONTHS)} AS month_name",
            "concat(left(month_name, 3), ' ', cal_year) AS month_label",
            "weekday_no IN (1, 7) AS is_weekend",
            "holiday_date IS NOT NULL AS is_holiday",
            "holiday_name",
            "NOT (is_weekend OR is_holiday) AS is_business_day",
        )
    )
    is_business_day = col("is_business_day")
    business_day_count = count_if(is_business_day)
    month_window = Window.partitionBy("year_month")
    lookahead_window = Window.orderBy(desc("cal_date"))
    return dates.withColumns(
        {
            "business_day_no": when(
                is_business_day,
                business_day_count.over(month_window.orderBy("cal_date")).cast("int"),
            ),
            "business_days_in_month": business_day_count.over(month_window).cast("int"),
            "next_business_day": F.min(when(is_business_day, dates.cal_date)).over(
                lookahead_window
            ),
        }
    )


def budget_calendar(dates: DataFrame, rules: Rules) -> DataFrame:
    """Return the complete months, with each month's cutoff date and each business day's slot.

    Cash flow is concentrated at the start and end of a month, so those days are bucketed by
    position (I01, F01) and mid-month days by weekday (MLU for Monday).
    """
    slot_sql = f"""CASE
        WHEN business_day_no <= {_OPENING_SLOTS} THEN format_string('I%02d', business_day_no)
        WHEN from_end <= {_CLOSING_SLOTS} THEN format_string('F%02d', from_end)
        WHEN is_business_day THEN concat('M', upper(left(weekday_name, 2)))
    END"""
    cutoff_date_sql = (
        f"CASE WHEN business_day_no = {rules.cutoff_business_day} THEN cal_date END"
    )
    return (
        dates.selectExpr(
            "*",
            "business_days_in_month - business_day_no + 1 AS from_end",
            f"min({cutoff_date_sql}) OVER (PARTITION BY year_month) AS cutoff",
            "max(cal_date) OVER (PARTITION BY year_month) AS month_end",
        )
        .filter("month_end = last_day(cal_date)")
        .select(
            "cal_date",
            truncate_to_month("cal_date"),
            "month_end",
            "cutoff",
            "is_business_day",
            expr(f"{slot_sql} AS slot"),
        )
    )


def report_calendar(
    dates: DataFrame, budget_months: Collection[date], as_of: date
) -> DataFrame:
    """Return the calendar relative to ``as_of``, flagging months that have an issued budget."""
    months_ago = month_index_from_date(as_of) - month_index("cal_date")
    return dates.select(
        "cal_date",
        truncate_to_month("cal_date"),
        expr("date_sub(cal_date, weekday(cal_date)) AS week_start"),
        months_ago.alias("months_ago"),
        when(months_ago == 0, "Mes actual")
        .otherwise(dates.month_label)
        .alias("period_label"),
        trunc("cal_date", "month").isin(list(budget_months)).alias("has_budget"),
        "is_business_day",
        "business_day_no",
        "holiday_name",
    )
