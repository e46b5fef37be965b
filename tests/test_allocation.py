"""Tests for the prorated allocation model.

Reports computed without materializing payment-invoice pairs are checked against explicit pairs.
"""

import pytest
from pyspark.sql.functions import coalesce, expr, trunc

from duebook.operators import allocation, quality, reconciliation
from duebook.queries.allocation import allocated_cash_by_segment
from duebook.queries.quality import payment_models_reconciliation
from tests.odd_extracts import DEPOSIT_TEXT
from tests.support import assert_same_rows, assert_same_table, rows_of

LINE_DEFAULTS = {
    "company": "2000",
    "fiscal_year": 2026,
    "line_no": 1,
    "clearing_year": 2026,
}
NULL_DATES = dict.fromkeys(("doc_date", "posting_date", "due_date"))
DOC_ID_SQL = "split_part(line_id, '|', 3)"


def test_settled_payments_keeps_positive_deposits_that_are_not_self_cancelling(
    rows, rules
):
    cleared_df = rows(
        "doc_id clearing_doc side amount line_text",
        ("deposit", "g", "H", 5, DEPOSIT_TEXT),
        ("transfer", "g", "H", 5, "BB 123"),
        ("other text", "g", "H", 5, "bb 123"),
        ("no side", "g", None, 5, DEPOSIT_TEXT),
        ("zero", "g", "H", 0, DEPOSIT_TEXT),
        *(("cancelled", "cancelled", side, 5, DEPOSIT_TEXT) for side in "HS"),
        *(("cleared elsewhere", "g", side, 5, DEPOSIT_TEXT) for side in "HS"),
        *(("unequal", "unequal", *line, DEPOSIT_TEXT) for line in (("H", 5), ("S", 4))),
        **LINE_DEFAULTS
        | NULL_DATES
        | {"doc_type": "DZ", "customer_id": 1, "clearing_date": "2026-01-01"},
    )
    actual = rows_of(allocation.settled_payments(cleared_df, rules), DOC_ID_SQL)
    assert actual == [("cleared elsewhere",), ("deposit",), ("transfer",), ("unequal",)]


def test_settled_invoices_filters_by_billing_type_and_history_start(rows, rules):
    lines = [
        (doc_type, doc_type, "2022-01-01") for doc_type in ("F1", "F6", "F7", "D1")
    ]
    cleared_df = rows(
        "doc_id doc_type clearing_date clearing_doc customer_id amount",
        *lines,
        ("early", "F1", "2021-12-31"),
        **LINE_DEFAULTS | NULL_DATES,
    )
    assert rows_of(allocation.settled_invoices(cleared_df, rules), DOC_ID_SQL) == [
        ("F1",),
        ("F6",),
    ]


def test_group_without_invoices_resolves_to_unique_downstream_group(rows, rules):
    groups = ("direct", "onward", "forked", "dead end")
    payments_df = rows("clearing_doc", *zip(groups), amount=10, **LINE_DEFAULTS)
    invoices_df = rows(
        "clearing_doc amount", ("direct", 1), ("far", 2), ("far", 3), **LINE_DEFAULTS
    )
    edges = [
        ("direct", "far"),
        ("onward", "far"),
        ("onward", "onward"),
        ("dead end", "nowhere"),
    ]
    cleared_df = rows(
        "doc_id clearing_doc line_text",
        *(("deposit", group) for group in groups),
        *edges,
        *(("forked", group) for group in ("far", "direct")),
        **LINE_DEFAULTS
        | {"side": "H", "doc_type": "DZ", "customer_id": 1, "amount": 10},
    )
    payers_df = rows("customer_id tax_id", (1, "T"))

    result_df = allocation.settled_groups(
        payments_df, invoices_df, cleared_df, payers_df, rules
    )

    assert rows_of(result_df, "clearing_doc", "resolved_doc", "resolved_total") == [
        ("dead end", "dead end", None),
        ("direct", "direct", 1),
        ("forked", "forked", None),
        ("onward", "far", 5),
    ]


@pytest.fixture(scope="module")
def group(rows):
    """Build a clearing group with two payments of 50 on 29 January and invoices totaling 100."""
    payments_df = rows(
        "payment_id reason",
        *zip("ab"),
        **{"customer_id": 1, "doc_date": None, "paid_date": "2026-01-29", "amount": 50},
        **{"resolved_doc": "g", "resolved_year": 2026, "resolved_total": 100},
    )
    amounts_due = {
        "2026-01-12": 10,
        "2026-01-13": 30,
        "2026-02-01": 15,
        "2026-02-02": 20,
        None: 25,
    }
    invoices_df = rows(
        "due_date amount line_id customer_id",
        *amounts_due.items(),
        clearing_doc="g",
        **LINE_DEFAULTS,
    )
    return payments_df, invoices_df, rows("customer_id customer_type")


def test_cohort_boundary_is_three_days_early_or_seventeen_days_late(group):
    assert rows_of(
        quality.cohort_boundary_effect(allocation.summarize_allocation_timing(*group))
    ) == [
        ("PAGO_ANTICIPADO", False, 4, 90, 75),
        ("PAGO_ANTICIPADO", True, 2, 30, 25),
        ("PAGO_A_MES", False, 2, 60, 75),
        ("PAGO_A_MES", True, 2, 20, 25),
    ]


def test_invoice_with_null_due_date_is_allocated_but_excluded_from_timing(group):
    allocations_df = allocation.allocate_by_cohort(*group).filter("payment_id = 'a'")
    assert_same_rows(
        rows_of(allocations_df, "outcome", "allocated", "timed", "timed_days"),
        [("PAGO_ANTICIPADO", 30.0, 17.5, -62.5), ("PAGO_A_MES", 20.0, 20.0, 325.0)],
    )


def test_reconciliation_classifies_each_discrepancy_between_models(rows):
    line_ids = (
        "BOTH",
        "NOT_SETTLED",
        "NO_GROUP",
        "MIXED_IDENTITY",
        "REFUND",
        "OUT_OF_SCOPE",
    )
    dated_rows = [(line_id, "2026-01-31") for line_id in line_ids]
    payments_df = rows("line_id posting_date", *dated_rows, ("undated",), amount=10)
    allocations_df = rows(
        "payment_id expected",
        *[("BOTH", 4), ("BOTH", 5), ("PRORATED_ONLY",), ("undated", 1)],
        paid_date="2026-02-01",
    ).withColumnRenamed("expected", "allocated")
    settled_df = rows(
        "line_id clearing_doc",
        *((line_id, line_id) for line_id in line_ids[2:]),
        **LINE_DEFAULTS,
    )
    group_rows = zip(
        line_ids[3:], (False, True, True), (True, True, False), strict=True
    )
    groups_df = rows(
        "clearing_doc single_identity is_refund", *group_rows, clearing_year=2026
    )

    result_df = reconciliation.payment_models(
        payments_df, allocations_df, settled_df, groups_df
    )

    assert rows_of(result_df, "month(month_start)", *result_df.columns[1:]) == [
        (1, "BOTH", 1, 10, 9),
        *((1, line_id, 1, 10, 0) for line_id in sorted(line_ids[1:])),
        (2, "PRORATED_ONLY", 1, 0, 0),
    ]


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_reports_match_aggregates_over_payment_invoice_pairs(spark, models, data):
    model = models[data]
    pairs_df = model.payment_allocation.filter("paid_date IS NOT NULL").join(
        model.settled_payments.selectExpr("line_id AS payment_id", "doc_date"),
        "payment_id",
    )
    for history_df in (model.commercial_history, model.credit_history):
        join_condition = "customer_id = owner AND doc_date BETWEEN valid_from AND nvl(valid_to, doc_date)"
        versions_df = history_df.withColumnRenamed("customer_id", "owner")
        pairs_df = pairs_df.join(versions_df, expr(join_condition), "left")
        pairs_df = pairs_df.drop(
            "owner", "valid_from", "valid_to", "version_no", "is_current"
        )
    weight_sql = "sum(allocated) FILTER (WHERE days_to_pay IS NOT NULL)"
    weighted_days_sql = f"sum(allocated * days_to_pay) / {weight_sql}"
    expected_df = (
        pairs_df.join(model.customers, "customer_id")
        .fillna({"analyst_key": "(SIN ASIGNAR)"})
        .withColumn("month_start", trunc("paid_date", "month"))
        .withColumn("outcome", coalesce("reason", "cohort"))
        .groupBy(
            "month_start", "channel", "status", "analyst_key", "report_type", "outcome"
        )
        .agg(
            expr("count(DISTINCT payment_id) AS payments"),
            expr(
                f"if(abs({weight_sql}) < 0.005, NULL, {weighted_days_sql}) AS weighted_days"
            ),
            expr("nvl(sum(allocated), 0) AS allocated"),
        )
    )
    assert_same_table(allocated_cash_by_segment(spark, model), expected_df)

    total_cash = rows_of(
        model.payments.filter("posting_date IS NOT NULL"), "sum(amount)"
    )
    assert (
        rows_of(payment_models_reconciliation(spark, model), "sum(application_cash)")
        == total_cash
    )
