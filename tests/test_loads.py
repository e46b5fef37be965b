"""Check that daily loads match one catch-up load and tolerate reruns, interruptions and backfills."""

from datetime import date

import pytest

from duebook import Extracts, Receivables, TableStore
from duebook.jobs import tables
from duebook.queries.dimensions import employee_dimension
from tests.odd_extracts import LEDGER_DAYS, write_extracts
from tests.support import rows_of

TODAY = LEDGER_DAYS[-1]
RUN_DATES = (*LEDGER_DAYS[:2], TODAY, TODAY)
YEARS = range(2022, 2027)

FIRST, SECOND, THIRD, _ = LEDGER_DAYS
LINE_DEFAULTS = {
    "mandt": "400",
    "bukrs": "2000",
    "gjahr": "2026",
    "buzei": "001",
    "hkont": "0000113010",
}


class YearFailingStore(TableStore):
    def commit(self, *drafts):
        if any(
            "2024" in name for draft in drafts for name, _ in draft.entry["folders"]
        ):
            raise OSError("cluster lost")
        super().commit(*drafts)


def bank_line(doc_id, extract_date, src="BSIS", **columns):
    return (
        LINE_DEFAULTS
        | {
            "belnr": doc_id,
            "extract_date": extract_date,
            "src": src,
            "budat": "20260801",
        }
        | columns
    )


def test_chained_extract_bounds_never_widen_date_range(odd_extracts):
    first, *middle, last = LEDGER_DAYS
    narrowed = odd_extracts.after(first).through(middle[-1])
    assert (
        narrowed.after(None).after(date.min).through(last).dates("open_items") == middle
    )


def test_folder_query_reads_all_extracts_but_model_stops_at_as_of_date(spark, tmp_path):
    record = {"mandt": "400", "pernr": "1", "endda": "99991231"}
    tomorrow = date(2026, 9, 5)
    employees = [
        record | {"ename": str(day), "extract_date": day} for day in (SECOND, tomorrow)
    ]
    folder = write_extracts(tmp_path, employees=employees)

    assert rows_of(employee_dimension(spark, folder)) == [("1", "2026-09-05", tomorrow)]
    earlier_model = Receivables(Extracts(spark, folder), THIRD)
    assert rows_of(earlier_model.employee_dimension) == [("1", "2026-08-06", SECOND)]
