"""Tests for casting, filtering and merging raw extracts. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from duebook import Extracts
from duebook.operators.ledger import combine_ledger
from duebook.plans.clean import CleanLayer
from tests.odd_extracts import write_extracts
from tests.support import rows_of

FIRST, LATEST = date(2026, 8, 6), date(2026, 9, 4)
ROW_DEFAULTS = {
    "mandt": "400",
    "extract_date": LATEST,
    **{
        "kunnr": "0000000001",
        "bukrs": "2000",
        "gjahr": "2026",
        "buzei": "001",
        "belnr": "1",
    },
    **{"vkorg": "2000", "vtweg": "10", "spart": "01", "kkber": "2000", "loevm": " "},
}


@pytest.fixture
def cleaned(spark, tmp_path, rules):
    def build_clean_layer(**tables):
        with_defaults = {
            name: [ROW_DEFAULTS | row for row in rows] for name, rows in tables.items()
        }
        return CleanLayer(
            Extracts(spark, write_extracts(tmp_path, **with_defaults)), rules
        )

    return build_clean_layer


def test_customers_excludes_invalid_rows_and_set_or_null_deletion_flags(cleaned):
    valid_row = {
        "kunnr": "0000000070",
        "name1": " Casa Ñu ",
        "stcd1": "  ",
        "sperr": " X",
        "stkzn": "x",
    }
    excluded_rows = [
        {"loevm": "X "},
        {"loevm": None},
        {"mandt": "300"},
        {"kunnr": "70"},
    ]
    layer = cleaned(customer_master=[valid_row, valid_row, *excluded_rows])
    columns = (
        "customer_id",
        "customer_name",
        "tax_id",
        "is_blocked",
        "is_natural_person",
    )
    assert rows_of(layer.customers, *columns) == [("70", "Casa Ñu", None, True, False)]


def test_partner_roles_use_max_current_employee_name_from_same_extract(cleaned):
    current_employee = {"pernr": "07", "endda": "99991231"}
    layer = cleaned(
        employees=[
            current_employee | {"ename": "Ana", "seqnr": "1"},
            current_employee | {"ename": "Bea ", "seqnr": "2"},
            current_employee | {"ename": "Zoe", "endda": "20201231"},
        ],
        partner_roles=[
            {
                "parvw": "VE",
                "parza": "1",
                "pernr": "07",
                "kunn2": "0000000009",
                "defpa": "X",
            },
            {
                "parvw": "XX",
                "parza": "1",
                "pernr": "07",
                "kunn2": "9",
                "extract_date": FIRST,
            },
            {"parvw": "VE", "parza": "1", "vkorg": "3000"},
        ],
    )
    assert rows_of(layer.employees) == [(LATEST, "07", "Bea")]
    columns = (
        "role_code",
        "role_name",
        "partner_name",
        "partner_customer_id",
        "is_default",
    )
    assert rows_of(layer.partner_roles, *columns) == [
        ("VE", "Vendedor", "Bea", "9", True),
        ("XX", None, None, None, False),
    ]


def test_null_credit_limit_becomes_zero_and_zero_recommended_limit_becomes_null(
    cleaned,
):
    layer = cleaned(
        credit_control=[{"dbekr": Decimal(0), "nxtrv": "20260230"}, {"kkber": "1000"}]
    )
    columns = ("credit_limit", "recommended_limit", "next_review")
    assert rows_of(layer.credit, *columns) == [(0, None, None)]


def test_sales_areas_get_spanish_route_names_and_padded_shipping_codes(cleaned):
    layer = cleaned(
        route_names=[
            {"kvgr1": "001", "spras": "S", "bezei": "Norte"},
            {"kvgr1": "002", "spras": "E", "bezei": "South"},
        ],
        sales_areas=[
            {"vtweg": "10", "kvgr1": "001", "vsbed": " 1"},
            {"vtweg": "20", "kvgr1": "002", "vsbed": " "},
            {"vtweg": "30", "vsbed": "123"},
            {"vtweg": "40", "loevm": "X"},
            {"vtweg": "50", "vkorg": "3000"},
        ],
    )
    assert rows_of(layer.sales_areas, "channel", "route_name", "shipping_code") == [
        ("10", "Norte", "01"),
        ("20", None, None),
        ("30", None, "123"),
    ]


def test_dunning_entries_are_retained_when_company_data_is_soft_deleted(cleaned):
    entries = [
        {"maber": " ", "madat": "20260102"},
        {"maber": "01"},
        {"maber": "01"},
        None,
    ]
    layer = cleaned(
        company_data=[
            {"loevm": "X", "dunning": entries},
            {"bukrs": "3000", "xzver": "X"},
        ]
    )
    assert rows_of(layer.company_data, "company", "nets_with_vendor") == [
        ("3000", True)
    ]
    assert rows_of(layer.dunning, "dunning_area", "last_dunned") == [
        ("", date(2026, 1, 2)),
        ("01", None),
    ]


def test_open_item_due_date_is_baseline_date_plus_term_days(cleaned):
    layer = cleaned(
        open_items=[
            {"zfbdt": "20240201", "zbd1t": Decimal(29), "auggj": "0000"},
            {"buzei": "020", "zfbdt": "20240201", "dmbtr": Decimal("1.50")},
            {"buzei": "003", "zfbdt": "00000000", "zbd1t": Decimal(5)},
            {"gjahr": "26"},
        ]
    )
    assert rows_of(
        layer.open_items, "line_id", "due_date", "amount", "clearing_year"
    ) == [
        ("2000|2026|1|1", date(2024, 3, 1), 0, None),
        ("2000|2026|1|20", date(2024, 2, 1), Decimal("1.50"), None),
        ("2000|2026|1|3", None, 0, None),
    ]


def test_header_merge_updates_reversal_fields_and_preserves_original_user(cleaned):
    layer = cleaned(
        doc_headers=[
            {"blart": "DZ", "usnam": "first", "bktxt": "text", "extract_date": FIRST},
            {"blart": "DZ ", "usnam": "later", "xreversal": "1", "stblg": "9"},
            {"blart": "F1", "belnr": "2"},
        ]
    )
    columns = ("user_name", "header_text", "reversal_indicator", "reversal_doc")
    assert rows_of(layer.doc_headers(), *columns) == [("first", None, "1", "9")]


def test_open_bank_line_in_latest_extract_takes_precedence_over_cleared_version(
    cleaned,
):
    def make_line(doc_id, src, extract_date, open_item_flag=None, account="0000113010"):
        values = dict.fromkeys(("xblnr", "augbl"), str(extract_date)) | {
            "xopvw": open_item_flag,
            "hkont": account,
        }
        return values | {"belnr": doc_id, "src": src, "extract_date": extract_date}

    layer = cleaned(
        bank_lines=[
            *(
                make_line(src, src, day)
                for src in ("BSAS", "BSIS")
                for day in (FIRST, LATEST)
            ),
            *(
                make_line("reset", *version)
                for version in (("BSAS", FIRST), ("BSIS", LATEST, "X"))
            ),
            *(
                make_line("settled", *version)
                for version in (("BSIS", FIRST, "X"), ("BSAS", LATEST))
            ),
            make_line("vanished", "BSIS", FIRST, "X"),
            make_line("no cash", "BSIS", LATEST, account="0000118010"),
        ]
    )
    assert rows_of(
        layer.bank_lines(), "doc_id", "is_cleared", "reference", "clearing_doc"
    ) == [
        ("BSAS", True, str(FIRST), str(LATEST)),
        ("BSIS", False, str(LATEST), str(FIRST)),
        ("reset", False, str(LATEST), str(LATEST)),
        ("settled", True, str(LATEST), str(LATEST)),
    ]


def test_current_ledger_excludes_clearings_reopened_or_before_history_start(
    rows, rules
):
    key_values = {"fiscal_year": 2026, "company": "2000", "line_no": 1}
    clearings = [
        ("ancient", "2021-12-31"),
        ("first", "2022-01-01"),
        ("reset", "2026-01-01"),
    ]
    cleared_df = rows("doc_id clearing_date", *clearings, ("undated",), **key_values)
    open_df = rows("doc_id clearing_date", ("reset", "2026-01-01"), **key_values)

    ledger_df = combine_ledger(cleared_df, open_df, rules).filter("is_current")

    assert rows_of(ledger_df, "doc_id", "is_cleared", "clearing_date") == [
        ("first", True, date(2022, 1, 1)),
        ("reset", False, None),
    ]
