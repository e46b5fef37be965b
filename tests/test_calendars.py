from datetime import date

import pytest

from duebook.operators import calendars
from tests.support import frame, rows_of


def make_calendar(spark, holidays, start_date, end_date):
    holiday_rows = [(day, "Fiesta") for day in holidays]
    holidays_df = frame(spark, "holiday_date DATE, holiday_name STRING", *holiday_rows)
    return calendars.calendar(holidays_df, start_date, end_date)


@pytest.fixture(scope="module")
def april(spark):
    return make_calendar(
        spark, ["2026-04-02", "2026-04-03"], date(2026, 4, 1), date(2026, 5, 3)
    )


def test_business_days_skip_holidays_and_weekends(april):
    rows_by_date = {row.cal_date: row for row in april.collect()}
    assert rows_by_date[date(2026, 4, 8)].business_day_no == 4
    assert rows_by_date[date(2026, 4, 8)].business_days_in_month == 20
    assert rows_by_date[date(2026, 4, 2)].business_day_no is None
    assert rows_by_date[date(2026, 4, 2)].next_business_day == date(2026, 4, 6)
    assert rows_by_date[date(2026, 5, 2)].next_business_day is None


def test_budget_calendar_assigns_slots_to_complete_months_only(april, rules):
    budget_df = calendars.budget_calendar(april, rules)
    slots = [slot for _, slot in rows_of(budget_df, "cal_date", "slot") if slot]
    assert set(rows_of(budget_df, "month_start", "cutoff")) == {
        (date(2026, 4, 1), date(2026, 4, 8))
    }
    assert slots[:5] == ["I01", "I02", "I03", "MMI", "MJU"]
    assert slots[-9:] == ["MLU", *(f"F0{number}" for number in range(8, 0, -1))]


def test_month_without_business_days_has_no_cutoff(spark, rules):
    february = [date(2026, 2, day) for day in range(1, 29)]
    calendar_df = make_calendar(spark, february, date(2026, 1, 1), date(2026, 3, 31))
    assert calendar_df.filter(
        "cal_date = '2026-01-31'"
    ).first().next_business_day == date(2026, 3, 2)
    budget_df = calendars.budget_calendar(calendar_df, rules).filter(
        "month(cal_date) = 2"
    )
    assert set(rows_of(budget_df, "cutoff", "slot")) == {(None, None)}
