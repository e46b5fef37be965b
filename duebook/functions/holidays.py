"""Mexico's statutory and bank holidays, used to seed the manually maintained holiday table."""

from __future__ import annotations

from datetime import date, timedelta

from dateutil.easter import easter
from dateutil.relativedelta import MO, relativedelta

# A new president takes office every six years.
_REFERENCE_INAUGURATION_YEAR = 2024


def standard_holidays(year: int) -> list[tuple[date, str, str]]:
    """Return the date, name and type of each holiday in ``year``, sorted by date."""

    def nth_monday(month: int, n: int) -> date:
        return date(year, month, 1) + relativedelta(weekday=MO(n))

    holidays = [
        (date(year, 1, 1), "Ano Nuevo", "OFICIAL"),
        (nth_monday(2, 1), "Dia de la Constitucion", "OFICIAL"),
        (nth_monday(3, 3), "Natalicio de Benito Juarez", "OFICIAL"),
        (easter(year) - timedelta(3), "Jueves Santo", "BANCARIO"),
        (easter(year) - timedelta(2), "Viernes Santo", "BANCARIO"),
        (date(year, 5, 1), "Dia del Trabajo", "OFICIAL"),
        (date(year, 9, 16), "Independencia", "OFICIAL"),
        (date(year, 11, 2), "Dia de Muertos", "BANCARIO"),
        (nth_monday(11, 3), "Revolucion Mexicana", "OFICIAL"),
        (date(year, 12, 12), "Virgen de Guadalupe", "BANCARIO"),
        (date(year, 12, 25), "Navidad", "OFICIAL"),
    ]
    if (
        year >= _REFERENCE_INAUGURATION_YEAR
        and (year - _REFERENCE_INAUGURATION_YEAR) % 6 == 0
    ):
        holidays.append(
            (date(year, 10, 1), "Transmision del Poder Ejecutivo", "OFICIAL")
        )
    return sorted(holidays)
