"""Quarantine tests. The invalid extracts in this file are synthetic."""

from datetime import date

import pytest

from duebook import Extracts
from duebook.cli import main
from duebook.jobs import tables
from tests.odd_extracts import write_extracts
from tests.test_payment_matching import ROW_DEFAULTS, SHOP, TODAY, invoice

TOMORROW = date(2026, 9, 5)
TABLE_NAMES = ("cleared_items", "company_data")


def company(company_code, *dunning_areas):
    return ROW_DEFAULTS | {
        "kunnr": SHOP,
        "bukrs": company_code,
        "dunning": [{"maber": area} for area in dunning_areas],
    }


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    items = [
        *[invoice("sound", "g")] * 2,
        invoice("sound", "g", kunnr=None),
        *[invoice("amounts", "g")] * 2,
        invoice("amounts", "g", amount="101"),
        *(invoice("padding", "g", sgtxt=text) for text in ("a", "a ")),
        invoice("nulls", "g", zuonr="a"),
        invoice("nulls", "g", xblnr="a"),
        *[invoice("yearless", "g", gjahr=None)] * 2,
        invoice("amounts", "g", amount="102", extract_date=TOMORROW),
        *(
            invoice("sound", "g", amount=amount, extract_date=TOMORROW)
            for amount in "12"
        ),
    ]
    companies = [
        company("1", "a", "b"),
        company("1", "b", "a"),
        *[company("2", None, "a")] * 2,
    ]
    extracts_dir = tmp_path_factory.mktemp("faulty")
    return Extracts(
        spark, write_extracts(extracts_dir, cleared_items=items, company_data=companies)
    )


def test_quarantine_command_validates_extract_without_loading_it(
    extracts, store, capsys
):
    path_args = ["--extracts", extracts.folder, "--store", store.root.path]
    main(["quarantine", *path_args, "--run-date", str(TODAY)])
    assert "yearless|2000|001||400" in capsys.readouterr().out
    assert store.names() == [f"quarantine_{name}" for name in TABLE_NAMES]
