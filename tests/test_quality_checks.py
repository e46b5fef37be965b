"""Verify that each data quality check detects deliberately invalid input."""

from datetime import date

from duebook.operators import quality
from tests.support import frame, rows_of

FIRST, LATEST = date(2026, 8, 6), date(2026, 9, 4)


def test_customer_active_in_two_areas_is_ambiguous(rows):
    status_df = rows(
        "customer_id status", (1, "ACTIVO"), (1, "ACTIVO"), (2, "ACTIVO"), (2, "LEGAL")
    )
    assert rows_of(quality.ambiguous_customers(status_df)) == [("1", 2)]


def test_payments_in_both_tables_or_neither_violate_invariants(rows):
    payments = rows(
        "line_id amount clearing_date clearing_doc",
        ("linked", 1, "2025-12-31", "mixed"),
        ("both", 2, "2026-01-01"),
        ("neither", 4, "2026-01-01", "mixed"),
        ("review", 8, None, "mixed"),
        **{"doc_id": "one document", "posting_key": "11"},
    )
    links = rows("payment_id", ("linked",), ("linked",), ("both",), link_rule="GRUPO")
    reasons = rows("line_id reason", ("both", "REVERSADO"), ("review", "REVISAR"))
    steps = rows(
        "child_doc feeders", ("mixed", 2), ("mixed", 2), link_rule="SEGUNDO_SALTO"
    )

    assert quality.payment_invariants(
        payments, links, reasons, steps
    ).first().asDict() == {
        "payments": 4,
        "cash": 15,
        "linked_cash": 3,
        "unapplied_cash": 10,
        "is_conserved": False,
        "in_both": 1,
        "in_neither": 1,
        "to_review": 1,
        "guard_excluded_docs": 1,
    }
    assert rows_of(quality.link_coverage(payments, links)) == [
        ("2025", 1, 1, 1, 1, 0, 2),
        ("2026", 2, 6, 1, 2, 4, 1),
        ("OPEN", 1, 8, 0, 0, 8, 0),
    ]


def test_month_with_duplicate_invoice_or_invalid_slice_fails_check(rows):
    invoices = rows(
        "line_id paid_date slice_no",
        ("sound", "2026-01-31", 4),
        *(("twice", "2026-02-01", slice_no) for slice_no in (1, 2)),
        ("none", "2026-03-01"),
        ("fifth", "2026-03-01", 5),
        amount=10,
    )
    assert [row[1:] for row in rows_of(quality.slice_partition_check(invoices))] == [
        (1, 0, 0, 10, 10, True),
        (2, 1, 0, 20, 20, False),
        (2, 0, 2, 20, 0, False),
    ]


def test_layer_reconciliation_detects_missing_rows_and_stale_amounts(
    spark, rows, rules
):
    raw_df = frame(
        spark,
        "belnr STRING, mandt STRING, budat STRING, shkzg STRING, dmbtr INT, extract_date DATE",
        ("1", "400", "20240101", "S", 1, FIRST),
        ("1", "400", "20240101", "S", 5, LATEST),
        ("1", "300", "20240101", "S", 9, LATEST),
        ("2", "400", "20250101", "H", 5, LATEST),
        ("3", "400", "00000000", "S", None, LATEST),
    )
    clean_df = rows(
        "posting_date side amount", ("2024-01-01", "S", 5), ("2025-01-01", "H", 4)
    )
    assert rows_of(quality.reconcile_layers(raw_df, ["belnr"], clean_df, rules)) == [
        ("2024", 1, 1, 5, 5, "OK"),
        ("2025", 1, 1, -5, -4, "DIFIERE"),
        ("NONE", 1, 0, 0, 0, "DIFIERE"),
    ]


def test_reopened_line_is_reported_with_latest_stale_clearing(rows):
    clearings = [
        ("reset", FIRST, "old"),
        ("reset", LATEST, "new"),
        ("paid", LATEST, "new"),
    ]
    cleared_df = rows("doc_id extract_date clearing_doc clearing_date", *clearings)
    open_df = rows("doc_id", ("reset",), ("open",))
    overlap_df = quality.open_cleared_overlap(open_df, cleared_df, ["doc_id"])
    assert rows_of(overlap_df) == [("reset", None, "new")]


def test_duplicate_and_malformed_keys_are_counted_per_extract(rows, rules):
    valid_key = ("400", "0000000001")
    raw_df = rows(
        "extract_date mandt kunnr",
        (FIRST, *valid_key),
        *[(LATEST, *valid_key)] * 3,
        (LATEST, "400", "1"),
        (LATEST, "300", "1"),
    )
    assert rows_of(quality.key_violations(raw_df, ["kunnr", "mandt"], rules)) == [
        (FIRST, 1, 0, 0, 0, 0, 1, True),
        (LATEST, 5, 1, 2, 1, 1, 1, False),
    ]


def test_overlapping_and_multiple_current_scd2_versions_are_counted(rows):
    versions = rows(
        "customer_id is_current valid_from valid_to",
        ("sound", False, "2026-01-01", "2026-01-31"),
        ("sound", False, "2026-02-01", "2026-01-31"),
        ("sound", True, "2026-02-01"),
        ("one day twice", False, "2026-01-01", "2026-02-01"),
        ("one day twice", True, "2026-02-01"),
        *[("two current", True, "2026-01-01")] * 2,
    )
    assert rows_of(quality.version_violations(versions, "customer_id")) == [
        (3, 7, 1, 2)
    ]


def test_orphan_check_reports_unmatched_foreign_keys_and_ignores_nulls(rows):
    fact_df = rows("analyst_id", (1,), (2,), (2,), (None,))
    dim_df = rows("employee_id", (1,))
    assert rows_of(
        quality.orphan_keys(fact_df, "analyst_id", dim_df, "employee_id")
    ) == [("2", 2)]
