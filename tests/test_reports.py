"""Tests for the cash, portfolio and payment behaviour reports. All data is synthetic."""

from datetime import date, timedelta

import pytest

from duebook.functions.dates import MonthRange
from duebook.operators import (
    backtest,
    behaviour,
    breakdown,
    bridge,
    forecast,
    portfolio,
    reporting,
)
from tests.support import assert_same_rows, frame, rows_of

TODAY = date(2026, 9, 4)
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
LINE_DEFAULTS = {"company": "2000", "fiscal_year": 2026, "line_no": 1}
UNKNOWN_MEMBER_KEYS = ("SIN CANAL", "(SIN ASIGNAR)")


def days_ago(days):
    return None if days is None else TODAY - timedelta(days)


@pytest.fixture(scope="module")
def commercial(rows):
    """Customer 1 is in scope in January only; customers 2 and 3 are always in scope."""
    return rows(
        "customer_id version_no channel in_scope valid_from valid_to",
        (1, 1, "10", True, JANUARY, "2026-01-31"),
        (1, 2, "20", False, FEBRUARY),
        *((customer_id, 1, "40", True, "2020-01-01") for customer_id in (2, 3)),
        **dict.fromkeys(
            "status region_key route_name salesperson_id salesperson_name".split()
        ),
    )


@pytest.fixture(scope="module")
def credit(rows):
    return rows(
        "customer_id credit_limit valid_to collector_id collector_name analyst_name",
        (1, 100),
        (3, 300),
        **{"version_no": 1, "analyst_key": "ANA", "valid_from": JANUARY},
    )


@pytest.fixture(scope="module")
def customers(rows):
    records = [
        (1, "PADRE", "Mayoreo", "Uno"),
        (2, "MARKETPLACE", "Marketplace"),
        (3, "SIN_RFC"),
    ]
    return rows("customer_id customer_type report_type customer_name", *records)


def test_daily_collections_include_only_customers_in_scope_on_payment_date(
    rows, commercial
):
    records = [
        (1, "2026-01-31"),
        (1, "2026-01-31"),
        (2, "2026-01-31"),
        (1, FEBRUARY),
        (9, JANUARY),
    ]
    payments = rows("customer_id doc_date", *records, (2,), amount=5)
    assert rows_of(breakdown.aggregate_daily_collections(payments, commercial)) == [
        (date(2026, 1, 31), 15, 3, 2)
    ]


def test_cash_is_aggregated_by_month_for_each_date_basis(rows):
    payments = rows(
        "doc_date posting_date clearing_date", ("2026-01-31", FEBRUARY), amount=5
    )
    assert rows_of(breakdown.aggregate_cash_by_date_basis(payments)) == [
        (JANUARY, "DOCUMENT", 1, 5),
        (FEBRUARY, "POSTING", 1, 5),
    ]


@pytest.fixture(scope="module")
def paid_invoices(rows):
    return rows(
        "line_id slice_no amount customer_id paid_date doc_date due_date days_to_pay",
        ("b", 1, 30, 1, "2026-01-31", "2025-12-02"),
        ("a", 1, 30, 1, JANUARY, "2025-12-01"),
        ("c", 4, 20, 2, JANUARY),
        ("unpaid", None, 99, 1),
    )


@pytest.fixture(scope="module")
def outcomes(rows):
    return rows(
        "line_id outcome amount clearing_date posting_date line_text",
        ("a", "APLICADO", 100, JANUARY),
        ("c", "REVERSADO", 4),
        ("b", "REVERSADO", 4),
        ("d", "LINEA_TECNICA", 8),
        **{"doc_date": JANUARY, "customer_id": 1},
    )


def test_collection_slice_totals_and_top_invoices(paid_invoices, customers):
    assert rows_of(breakdown.collection_slices(paid_invoices)) == [
        (JANUARY, 1, 2, 1, 60, 75, date(2025, 12, 1), None),
        (JANUARY, 4, 1, 1, 20, 25, None, None),
    ]
    top_invoices = breakdown.get_top_invoices_by_slice(
        paid_invoices, customers, count=1
    )
    assert rows_of(top_invoices, "line_id", "customer_name") == [
        ("a", "Uno"),
        ("c", None),
    ]


def test_monthly_breakdown_reconciles_paid_invoices_to_cash(paid_invoices, outcomes):
    report_lines = rows_of(
        breakdown.build_monthly_cash_breakdown(paid_invoices, outcomes)
    )
    assert [line[2] for line in report_lines] == [60, 0, 0, 20, 80, 16, 20, 116, 100, 0]
    assert [line[3] for line in report_lines] == [75, 0, 0, 25, 100, *[None] * 5]


def test_unapplied_cash_ranking_breaks_ties_by_name(outcomes, customers):
    unapplied = outcomes.filter("outcome != 'APLICADO'").withColumnRenamed(
        "outcome", "reason"
    )
    assert rows_of(breakdown.aggregate_unapplied_by_reason(unapplied)) == [
        (JANUARY, "LINEA_TECNICA", 1, 8, 1),
        (JANUARY, "REVERSADO", 2, 8, 2),
    ]
    worklist = breakdown.build_unapplied_worklist(outcomes, customers)
    assert rows_of(worklist, "line_id", "rank_no") == [("b", 1), ("c", 2), ("d", 1)]


@pytest.fixture(scope="module")
def routed(rows):
    """Return payments, routes and invoices: one payment per class, plus one settling group y in February."""
    payment_rows = [
        *((name, name, JANUARY) for name in "ABCD"),
        ("later", "later", FEBRUARY),
    ]
    defaults = {
        "clearing_year": 2026,
        "clearing_date": JANUARY,
        "customer_id": 1,
        "amount": 10,
    }
    links = [
        ("A", "x", JANUARY),
        *(("B", group, JANUARY) for group in "xy"),
        ("C", "y", JANUARY),
    ]
    routes = rows(
        "source_doc target_doc last_payment_date link_rule",
        *links,
        ("later", "y", FEBRUARY),
        **{"source_year": 2026, "can_pass_on": True, "payment_count": 1},
        **{"target_year": 2026, "target_is_cleared": True, "invoice_count": 1},
    )
    invoice_rows = [(name, name, True) for name in "xy"]
    invoices = rows(
        "line_id clearing_doc is_cleared doc_id due_date",
        *invoice_rows,
        **LINE_DEFAULTS | defaults,
    )
    return (
        rows(
            "line_id clearing_doc doc_date", *payment_rows, posting_key=11, **defaults
        ),
        routes,
        invoices,
    )


def test_payments_are_classified_by_invoice_settlement_date(routed):
    assert rows_of(breakdown.aggregate_cash_by_payment_class(*routed[:2])) == [
        *((JANUARY, name, 1, 10, 25) for name in "ABCD"),
        (FEBRUARY, "A", 1, 10, 100),
    ]


def test_payment_trace_counts_matches_on_both_sides_and_retains_36_months(
    routed, rules
):
    trace = reporting.payment_trace(*routed, date(2029, 1, 31), rules)
    columns = ("payment_id", "invoice_id", "invoices_of_payment", "payments_of_invoice")
    assert rows_of(trace, *columns) == [
        ("A", "x", 1, 2),
        ("B", "x", 2, 2),
        ("B", "y", 2, 3),
        ("C", "y", 1, 3),
        ("later", "y", 1, 3),
    ]
    assert reporting.payment_trace(*routed, date(2029, 2, 1), rules).isEmpty()


def test_collections_are_segmented_by_recorded_dimension_version(
    rows, commercial, credit, customers
):
    records = [(1, 1, 5), (1, 2, 7), (9, None, 1)]
    columns = "customer_id commercial_version amount credit_version"
    payments = rows(columns, *records, doc_date=JANUARY)
    cash = breakdown.aggregate_collections_by_segment(
        payments, commercial, credit, customers
    )
    assert rows_of(cash.drop("month_start")) == [
        ("CHANNEL", "10", 1, 5),
        ("CHANNEL", "20", 1, 7),
        ("CHANNEL", "SIN DATO", 1, 1),
        ("COLLECTOR", "SIN DATO", 3, 13),
        ("CUSTOMER_TYPE", "Mayoreo", 2, 12),
        ("CUSTOMER_TYPE", "SIN DATO", 1, 1),
        ("SALESPERSON", "SIN DATO", 3, 13),
    ]


def test_open_portfolio_aging_band_boundaries(rows, customers, commercial, credit):
    bands = {
        "NO_VENCIDO": (None, 0),
        "GRACIA_1_16": (1, 16),
        "VENCIDO_17_31": (17, 31),
        "VENCIDO_32_180": (32, 180),
        "VENCIDO_181_MAS": (181,),
    }
    lines = rows(
        "customer_id doc_type due_date doc_id doc_date dunning_level",
        *((2, "C1", days_ago(days)) for ages in bands.values() for days in ages),
        *[(2, "SA"), (2, None), (1, "F1"), (3, "F1")],
        **LINE_DEFAULTS | {"side": "H", "amount": 5},
    )
    result_df = portfolio.open_portfolio(lines, customers, commercial, credit, TODAY)
    expected = [
        (band, days or None, -5) for band, ages in bands.items() for days in ages
    ]
    assert_same_rows(
        rows_of(result_df, "band", "days_overdue", "signed_amount"), expected
    )


def test_amount_owed_is_aged_and_net_of_credits(rows):
    records = [
        (days_ago(days), 2**i) for i, days in enumerate((None, 0, 1, 30, 31, 90, 91))
    ]
    debts = rows("due_date amount", *records, customer_id=1)
    credits = rows("customer_id amount", (1, -27), (2, -1))
    assert rows_of(portfolio.amount_owed(debts, credits, TODAY)) == [
        ("1", 7, 3, 12, 48, 64, -27, 100),
        ("2", 0, 0, 0, 0, 0, -1, -1),
    ]


def test_trend_and_utilisation_are_ratios_of_sums(rows, credit):
    aging_columns = (
        "not_due",
        "grace",
        "overdue_17_31",
        "overdue_32_180",
        "overdue_181_plus",
    )
    balances = rows(
        "snapshot_date customer_id balance overdue credit_version",
        (JANUARY, 1, 150, 50, 1),
        (JANUARY, 3, 50, 0, 1),
        (FEBRUARY, 2, 0, 0),
        **dict.fromkeys(aging_columns, 0),
    )
    trend = portfolio.portfolio_trend(balances).drop(*aging_columns)
    assert rows_of(trend) == [
        (JANUARY, 2, 200, 50, 0.25, None),
        (FEBRUARY, 1, 0, 0, None, -200),
    ]
    assert rows_of(portfolio.credit_utilisation(balances, credit)) == [
        (JANUARY, "ANA", 2, 200, 400, 0.5, 1),
        (FEBRUARY, "(SIN ASIGNAR)", 1, 0, 0, None, 0),
    ]


def test_days_to_pay_excludes_intermediaries(rows, customers, commercial):
    records = [(1, 0, 30), (1, 20, 10), (1, None, 99), (2, 500, 99)]
    dates = {"paid_date": FEBRUARY, "posting_date": JANUARY}
    invoices = rows("customer_id days_to_pay amount", *records, **dates)
    assert rows_of(behaviour.days_to_pay(invoices, customers, commercial)) == [
        (FEBRUARY, "10", 2, 40, 10, 5, 0.75)
    ]


def test_delay_distribution_band_boundaries(rows):
    delays = (-1, 0, 1, 15, 16, 30, 31, 60, 61, None)
    invoices = rows("days_to_pay amount", *zip(delays, delays), paid_date=JANUARY)
    assert dict(
        rows_of(behaviour.compute_delay_distribution(invoices), "band", "amount")
    ) == {
        "EARLY": -1,
        "ON_DUE_DATE": 0,
        "LATE_1_15": 1 + 15,
        "LATE_16_30": 16 + 30,
        "LATE_31_60": 31 + 60,
        "LATE_OVER_60": 61,
    }


def test_collections_report_retains_open_and_recent_payments(
    rows, commercial, credit, rules
):
    payments = rows(
        "line_id is_cleared doc_date outcome cash_account posting_date clearing_date amount",
        ("a", True, "2023-09-01", bridge.APPLIED, "0000113010", JANUARY),
        ("b", False, days_ago(7), "PENDIENTE_DE_APLICAR", "0000111010"),
        ("c", False, days_ago(8), "LINEA_TECNICA", "0000118010"),
        ("d", False, "2020-01-01", "LINEA_TECNICA"),
        ("too old", True, "2023-08-31", bridge.APPLIED),
        customer_id=1,
    )
    result_df = reporting.collections(payments, commercial, credit, TODAY, rules)
    columns = ("line_id", "account_kind", "applied_status", "waiting_band")
    assert rows_of(result_df, *columns, "channel", "analyst_key") == [
        ("a", "Banco", "APLICADO", None, "10", "ANA"),
        ("b", "Pasarela de pago", "SIN APLICACION", "0-7 d", *UNKNOWN_MEMBER_KEYS),
        ("c", "Otra cuenta", "SIN APLICACION", "8-30 d", *UNKNOWN_MEMBER_KEYS),
        (
            "d",
            "Sin cuenta de efectivo",
            "SIN APLICACION",
            "+90 d",
            *UNKNOWN_MEMBER_KEYS,
        ),
    ]


def test_invoices_use_current_dimensions_if_open_and_historical_if_cleared(
    rows, commercial, credit, rules
):
    invoices = rows(
        "line_id is_cleared due_date clearing_date paid_date cohort slice_no days_to_pay amount",
        ("a", True, TODAY, "2023-09-01"),
        ("b", False, TODAY),
        ("c", False, "2026-09-30"),
        ("d", False, "2026-10-01"),
        ("e", False),
        ("too old", True, TODAY, "2023-08-31"),
        **{"customer_id": 1, "posting_date": JANUARY, "doc_date": JANUARY},
    )
    result_df = reporting.invoices(invoices, commercial, credit, TODAY, rules)
    assert rows_of(
        result_df, "line_id", "invoice_status", "channel", "days_overdue", "bucket"
    ) == [
        ("a", "COBRADA", "10", None, None),
        ("b", "ABIERTA", "20", 0, "B"),
        ("c", "ABIERTA", "20", -26, "A1"),
        ("d", "ABIERTA", "20", -27, "A2"),
        ("e", "ABIERTA", "20", None, None),
    ]


def test_open_credits_include_all_open_lines_except_invoices(rows, commercial, credit):
    line_types = [("DZ", "H"), ("C2", "H"), ("SA", "S"), ("F1", "H"), ("F1", "S")]
    lines = rows(
        "customer_id doc_type side doc_id posting_key doc_date line_text",
        *((1, *line_type) for line_type in line_types),
        (9, "DZ", "H"),
        **LINE_DEFAULTS | {"amount": 5},
    )
    result_df = reporting.open_credits(lines, commercial, credit)
    assert rows_of(result_df, "credit_kind", "amount", "channel") == [
        ("Ajuste contable", 5, "20"),
        ("Nota de credito", -5, "20"),
        ("Otro", -5, "20"),
        ("Pago o deposito abierto", -5, "20"),
    ]


def test_slot_weight_is_mean_share_of_business_day_cash(rows):
    calendar_df = rows(
        "cal_date month_start slot is_business_day",
        *(
            (date(2026, month, day), date(2026, month, 1), slot, slot is not None)
            for month in (1, 2, 3)
            for day, slot in ((1, "I01"), (2, "I02"), (3, None))
        ),
    )
    cash = rows(
        "doc_date cash",
        (JANUARY, 1),
        ("2026-01-02", 3),
        ("2026-01-03", 99),
        (FEBRUARY, 7),
    )
    profile = forecast.daily_cash_profile(calendar_df, cash)
    assert rows_of(profile) == [("I01", 2, 0.625), ("I02", 2, 0.375)]


def test_budget_terms_and_analyst_attainment_are_derived_from_segments(spark, rows):
    totals = rows(
        "bucket amount collected is_collectable",
        *[("B", 100, 25, True), ("C", 40, 0, False), ("no history", 9, 9, True)],
        **{"month_start": JANUARY, "analyst_key": "ANA"},
    )
    rates = rows(
        "bucket rate rate_origin", ("B", 0.5, "SEGMENTO"), ("C", 0.25, "BUCKET")
    )
    segments = forecast.apply_rates(totals, rates, "bucket")
    schema = "month_start DATE, cutoff DATE, t1 DOUBLE, t2 DOUBLE, k DOUBLE"
    months = frame(spark, schema, (JANUARY, JANUARY, 60.0, None, 0.5))

    assert rows_of(forecast.summarize_budget_terms(months, segments, JANUARY)) == [
        (JANUARY, JANUARY, 60, 0, 0.5, 30, 90, 50, 2, 1)
    ]
    assert rows_of(forecast.compare_budget_to_actual_by_analyst(segments)) == [
        ("ANA", "B", True, 100, 50, 25, 0.5),
        ("ANA", "C", False, 40, 10, 0, 0),
    ]


def test_daily_attainment_is_cumulative_and_null_for_zero_budget(rows):
    budget = rows(
        "cal_date amount origin", (JANUARY, 0), ("2026-01-02", 8), month_start=JANUARY
    )
    result_df = forecast.compare_budget_to_actual_daily(
        budget, rows("doc_date cash", (JANUARY, 2))
    )
    assert rows_of(result_df.drop("cal_date", "origin")) == [
        (0, 2, 0, 2, None),
        (8, 0, 8, 2, 0.25),
    ]


def test_opposite_errors_cancel_in_bias_but_not_in_mape(spark):
    errors_df = frame(spark, "error_pct DOUBLE", (10.0,), (-30.0,), (None,))
    assert rows_of(backtest.scores({"MODEL": errors_df})) == [("MODEL", 2, 20, -10)]


def test_roll_rates_track_aging_band_transitions_between_extracts(rows):
    march = date(2026, 3, 1)
    lines = rows(
        "extract_date doc_id due_date amount doc_type side",
        *[(JANUARY, "rolls", JANUARY, 30, "F1")] * 2,
        (march, "rolls", JANUARY, 25, "F1"),
        (JANUARY, "paid", None, 10, "F1"),
        (JANUARY, "debit", "2025-12-31", 5, "F1"),
        (JANUARY, "credit", "2025-12-16", 5, "C1", "H"),
        (march, "new", "2026-02-12", 7, "DZ", "H"),
        (FEBRUARY, "adjustment", None, 99, "SA"),
        (march, "paid", None, 10, None),
        **LINE_DEFAULTS,
    )
    assert rows_of(portfolio.roll_rates(lines)) == [
        (JANUARY, march, "ABSENT", "VENCIDO_17_31", 1, 0, -7, None),
        (JANUARY, march, "GRACIA_1_16", "ABSENT", 2, 0, 0, None),
        (JANUARY, march, "NO_VENCIDO", "ABSENT", 1, 10, 0, 0.25),
        (JANUARY, march, "NO_VENCIDO", "VENCIDO_32_180", 1, 30, 25, 0.75),
    ]


def test_cash_is_aggregated_by_outcome_and_by_customer(rows, customers):
    payments = rows(
        "customer_id doc_date outcome amount",
        (1, "2026-01-31", "APLICADO", 50),
        (1, JANUARY, "SIN_APLICACION", 25),
        (9, JANUARY, "APLICADO", 25),
        (1, FEBRUARY, "APLICADO", 25),
    )
    assert rows_of(breakdown.aggregate_cash_by_outcome(payments)) == [
        (JANUARY, "APLICADO", 2, 75, 75.0),
        (JANUARY, "SIN_APLICACION", 1, 25, 25.0),
        (FEBRUARY, "APLICADO", 1, 25, 100.0),
    ]
    assert rows_of(breakdown.aggregate_unapplied_by_customer(payments, customers)) == [
        ("1", 3, 100, 1, 25, 0.25, "Uno", "PADRE"),
        ("9", 1, 25, 0, 0, 0.0, None, None),
    ]


def test_bank_receipts_are_reconciled_with_payments(rows):
    records = [("DZ", "S", 100), ("DZ", "H", 10), ("SA", "S", 999)]
    bank_lines = rows(
        "doc_type side amount", *records, account="113", posting_date=JANUARY
    )
    payments = rows("cash_account amount", ("113", 70), (None, 5), posting_date=JANUARY)
    assert rows_of(breakdown.reconcile_bank_cash(bank_lines, payments)) == [
        (JANUARY, "113", 2, 90, 1, 70, 20),
        (JANUARY, "SIN CUENTA", 0, 0, 1, 5, -5),
    ]


def test_profiles_and_coverage_report_amounts_excluded_from_days_to_pay(
    rows, customers
):
    invoices = rows(
        "customer_id amount is_cleared due_date clearing_date paid_date days_to_pay",
        (1, 30, True, None, "2026-01-11", JANUARY, 0),
        (1, 10, True, None, "2026-01-03", JANUARY, 8),
        (1, 60, True, None, "2026-01-20"),
        (1, 7, False, days_ago(40)),
        (1, 2, False, TODAY),
        (2, 500, True, None, JANUARY, JANUARY, 1),
    )
    profiles = behaviour.build_customer_payment_profile(invoices, customers, TODAY)
    amount_columns = (
        f"{prefix}_amount" for prefix in ("paid", "unmeasured", "open", "overdue")
    )
    assert rows_of(profiles, "paid_invoices", *amount_columns, "worst_days") == [
        (2, 40, 60, 9, 7, 40)
    ]
    coverage = behaviour.compute_days_to_pay_coverage(invoices, customers)
    assert rows_of(coverage) == [(JANUARY, 3, 100, 40, 8.0, 0.4)]


def test_manual_baseline_assumes_all_amounts_due_are_collected(rows):
    totals = rows(
        "bucket amount", ("A2", 500), ("A1", 60), ("G", 40), month_start=JANUARY
    )
    cash = rows("month_start cash", (JANUARY, 80), (FEBRUARY, 1))
    baseline_df = backtest.run_baseline_backtest(
        totals, cash, MonthRange(JANUARY, JANUARY)
    )
    assert rows_of(backtest.scores({"MANUAL": baseline_df})) == [
        ("MANUAL", 1, 20.0, -20.0)
    ]
