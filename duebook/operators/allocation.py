"""Prorated reconciliation: an older model that allocates each deposit across invoices by amount.

It defines payments and invoices differently from the bridge, so the two share no tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, when

from duebook.functions.dates import truncate_to_month
from duebook.functions.labels import NO_ANALYST, like_any
from duebook.functions.ledger import (
    DOCUMENT_KEY,
    CLEARING_GROUP_KEY,
    HAS_CLEARING_GROUP,
    IS_PAYMENT,
    LINE_ID,
)
from duebook.functions.money import safe_divide, total
from duebook.operators.bridge import cohort
from duebook.operators.customers import with_customer, exclude_customer_types
from duebook.operators.ledger import CLEARING_COLUMNS
from duebook.operators.skew import fan_out_join, skew_join
from duebook.operators.versions import (
    combined_history,
    filter_in_scope_on,
    join_version_as_of,
)
from duebook.rules import Rules

# Ledger columns required to build the invoice and payment fact tables.
INVOICE_INPUT_COLUMNS = (
    "customer_id",
    "doc_type",
    "amount",
    "doc_date",
    "due_date",
    *CLEARING_COLUMNS,
)
PAYMENT_INPUT_COLUMNS = (
    "customer_id",
    "doc_type",
    "side",
    "amount",
    "doc_date",
    "posting_date",
    "line_text",
    *CLEARING_COLUMNS,
)

_RESOLVED_GROUP_KEY = ("resolved_doc", "resolved_year")
_IS_BILLING = "doc_type IN ('F1', 'F2', 'F3', 'F4', 'F5', 'F6')"


def _to_fact_rows(lines: DataFrame, date_col: str, rules: Rules) -> DataFrame:
    return lines.filter(f"clearing_date >= DATE '{rules.history_start}'").selectExpr(
        f"{LINE_ID} AS line_id",
        "customer_id",
        "doc_date",
        date_col,
        *CLEARING_COLUMNS,
        "amount",
    )


def settled_payments(cleared_lines: DataFrame, rules: Rules) -> DataFrame:
    """Return cleared deposits, excluding those offset by an equal debit in the same document."""
    has_deposit_text = col("line_text") == rules.deposit_text
    deposits = cleared_lines.filter(
        f"{IS_PAYMENT} AND side != 'S' AND amount > 0"
    ).filter(has_deposit_text | like_any("line_text", rules.transfer_text_like))
    join_keys = [*DOCUMENT_KEY, "customer_id", "amount"]
    debits = (
        cleared_lines.filter(f"{IS_PAYMENT} AND side = 'S'")
        .select(join_keys)
        .distinct()
    )
    valid_deposits = skew_join(
        deposits, debits, join_keys, "left_anti", residual="clearing_doc = doc_id"
    )
    return _to_fact_rows(valid_deposits, "posting_date", rules)


def settled_invoices(cleared_lines: DataFrame, rules: Rules) -> DataFrame:
    """Return cleared debit and credit billing lines for all customers."""
    return _to_fact_rows(cleared_lines.filter(_IS_BILLING), "due_date", rules)


def _aggregate_group_totals(facts: DataFrame, name: str) -> DataFrame:
    return (
        facts.filter(HAS_CLEARING_GROUP)
        .groupBy(*CLEARING_GROUP_KEY)
        .agg(expr(f"count(*) AS {name}_count"), total("amount").alias(f"{name}_total"))
    )


def _summarize_group_members(
    cleared_lines: DataFrame, customers: DataFrame, rules: Rules
) -> DataFrame:
    """Return each group's refund total and whether its known customers are one legal entity."""
    is_refund = expr("doc_type = 'SA'") & like_any("line_text", rules.refund_text_like)
    customer_refunds = (
        cleared_lines.filter(HAS_CLEARING_GROUP)
        .groupBy(*CLEARING_GROUP_KEY, "customer_id")
        .agg(F.sum(when(is_refund, col("amount"))).alias("refunded"))
    )
    identity_expr = (
        "coalesce(concat('tax ', tax_id), concat('customer ', customer_id)) AS identity"
    )
    return (
        with_customer(customer_refunds, customers, identity_expr)
        .groupBy(*CLEARING_GROUP_KEY)
        .agg(
            expr("(min(identity) = max(identity)) IS TRUE AS single_identity"),
            expr("sum(refunded) AS refunded"),
        )
    )


def _find_downstream_groups(
    cleared_lines: DataFrame, invoice_totals: DataFrame
) -> DataFrame:
    """Find documents whose credit lines clear into exactly one other group, if it has invoices."""
    single_target_docs = (
        cleared_lines.filter("side = 'H' AND clearing_doc != doc_id")
        .groupBy("doc_id")
        .agg(
            expr("min(clearing_doc) = max(clearing_doc) AS is_single"),
            expr("min(clearing_doc) AS clearing_doc"),
            expr("min(clearing_year) AS clearing_year"),
        )
        .filter("is_single")
    )
    return (
        skew_join(single_target_docs, invoice_totals, CLEARING_GROUP_KEY)
        .select("doc_id", *CLEARING_GROUP_KEY, "invoice_count", "invoice_total")
        .toDF(
            "clearing_doc", "onward_doc", "onward_year", "onward_count", "onward_total"
        )
    )


def settled_groups(
    payments: DataFrame,
    invoices: DataFrame,
    cleared_lines: DataFrame,
    customers: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Summarize the allocation eligibility of each clearing group that has a deposit.

    Payments may be prorated only within one legal entity, and only if they were not refunded. The
    *resolved* group contains the invoices: the group itself or, if it has none, its downstream group.
    """
    invoice_totals = _aggregate_group_totals(invoices, "invoice")
    groups = (
        _aggregate_group_totals(payments, "payment")
        .join(
            _summarize_group_members(cleared_lines, customers, rules),
            list(CLEARING_GROUP_KEY),
        )
        .join(invoice_totals, list(CLEARING_GROUP_KEY), "left")
        .join(
            _find_downstream_groups(cleared_lines, invoice_totals),
            "clearing_doc",
            "left",
        )
    )
    is_refunded = (
        f"abs(payment_total - refunded) * 100 < {rules.refund_tolerance_cents}"
    )
    use_downstream = "invoice_count IS NULL AND onward_doc IS NOT NULL"
    return groups.selectExpr(
        *CLEARING_GROUP_KEY,
        "payment_count",
        "coalesce(invoice_count, 0) AS invoice_count",
        "single_identity",
        f"(payment_count = 1 AND {is_refunded}) IS TRUE AS is_refund",
        f"if({use_downstream}, onward_doc, clearing_doc) AS resolved_doc",
        f"if({use_downstream}, onward_year, clearing_year) AS resolved_year",
        "coalesce(invoice_total, onward_total) AS resolved_total",
        "coalesce(invoice_count, onward_count) AS resolved_count",
    )


def payments_to_allocate(
    payments: DataFrame, groups: DataFrame, customers: DataFrame, commercial: DataFrame
) -> DataFrame:
    """Return in-scope deposits of identified payers, with a ``reason`` if they cannot be split."""
    identified_customers = customers.filter("customer_type != 'SIN_RFC'").select(
        "customer_id"
    )
    versions = commercial.join(identified_customers, "customer_id", "left_semi")
    payments = filter_in_scope_on(payments, versions, "doc_date")
    reason_expr = """CASE
        WHEN payment_count > 1 AND invoice_count > 1 THEN 'LOTE_CONCILIACION'
        WHEN resolved_count IS NULL THEN 'SIN_FACTURA_IDENTIFICADA'
    END"""
    eligible_groups = groups.filter("single_identity AND NOT is_refund")
    return skew_join(payments, eligible_groups, CLEARING_GROUP_KEY).selectExpr(
        "line_id AS payment_id",
        "customer_id",
        "doc_date",
        "posting_date AS paid_date",
        "amount",
        "resolved_doc",
        "resolved_year",
        "resolved_total",
        f"{reason_expr} AS reason",
    )


def _filter_allocatable_invoices(
    invoices: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the invoices eligible for allocation, keyed by resolved group."""
    return exclude_customer_types(invoices, customers, ["SIN_RFC"]).selectExpr(
        "line_id AS invoice_id",
        "amount AS invoice_amount",
        "due_date",
        "clearing_doc AS resolved_doc",
        "clearing_year AS resolved_year",
    )


def _prorated_amount(weight_expr: str) -> Column:
    return safe_divide(f"double(amount) * double({weight_expr})", "resolved_total")


def allocate_payments(
    payments: DataFrame, invoices: DataFrame, customers: DataFrame
) -> DataFrame:
    """Prorate ``payments_to_allocate`` across the invoices of their resolved group by amount."""
    allocatable = payments.filter("reason IS NULL")
    allocations = fan_out_join(
        allocatable,
        _filter_allocatable_invoices(invoices, customers),
        _RESOLVED_GROUP_KEY,
    ).select(
        "payment_id",
        "invoice_id",
        "customer_id",
        "paid_date",
        "invoice_amount",
        _prorated_amount("invoice_amount").alias("allocated"),
        expr("datediff(paid_date, due_date) AS days_to_pay"),
        cohort().alias("cohort"),
        "reason",
    )
    unsplit_payments = payments.filter("reason IS NOT NULL").selectExpr(
        "payment_id",
        "customer_id",
        "paid_date",
        "double(amount) AS allocated",
        "reason",
    )
    return allocations.unionByName(unsplit_payments, allowMissingColumns=True)


def _aggregate_invoices_by_due_date(
    invoices: DataFrame, customers: DataFrame
) -> DataFrame:
    return (
        _filter_allocatable_invoices(invoices, customers)
        .groupBy(*_RESOLVED_GROUP_KEY, "due_date")
        .agg(expr("count(*) AS invoices"), total("invoice_amount").alias("debt"))
    )


def summarize_allocation_timing(
    payments: DataFrame, invoices: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count ``allocate_payments`` pairs by cohort and days to pay, without materializing them."""
    payment_counts = (
        payments.filter("reason IS NULL")
        .groupBy(*_RESOLVED_GROUP_KEY, "paid_date")
        .count()
    )
    return skew_join(
        _aggregate_invoices_by_due_date(invoices, customers),
        payment_counts,
        _RESOLVED_GROUP_KEY,
    ).select(
        cohort().alias("cohort"),
        expr("datediff(paid_date, due_date) AS days_to_pay"),
        expr("invoices * count AS pairs"),
        expr("debt * count AS invoice_amount"),
    )


def allocate_by_cohort(
    payments: DataFrame, invoices: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate ``allocate_payments`` by payment and ``outcome`` without materializing its pairs.

    The outcome is the cohort, or the reason the payment was not split. ``timed`` is the part of
    ``allocated`` with known days to pay, and ``timed_days`` is that part weighted by those days.
    An invoice's cohort depends only on the month paid, so invoices are pre-aggregated once per
    group and payment month.
    """
    group_month_keys = [*_RESOLVED_GROUP_KEY, "paid_month"]
    # Wrap the month in a struct for a null-safe join, so payments without a date still match.
    paid_month_expr = "struct(trunc(paid_date, 'month') AS start) AS paid_month"
    allocatable = payments.filter("reason IS NULL").selectExpr("*", paid_month_expr)
    group_months = allocatable.select(group_month_keys).distinct()
    cohort_totals = (
        skew_join(
            _aggregate_invoices_by_due_date(invoices, customers),
            group_months,
            _RESOLVED_GROUP_KEY,
        )
        .withColumn("paid_date", col("paid_month.start"))
        .withColumn("days", datediff("paid_date", "due_date"))
        .groupBy(*group_month_keys, cohort().alias("outcome"))
        .agg(
            expr("sum(debt) AS debt"),
            expr("sum(debt) FILTER (WHERE days IS NOT NULL) AS timed_debt"),
            expr("sum(debt * days) AS debt_days"),
        )
    )
    payment_cols = ("payment_id", "customer_id", "doc_date", "paid_date")
    allocations = skew_join(allocatable, cohort_totals, group_month_keys).select(
        *payment_cols,
        "outcome",
        _prorated_amount("debt").alias("allocated"),
        _prorated_amount("timed_debt").alias("timed"),
        _prorated_amount("debt_days + timed_debt * (day(paid_date) - 1)").alias(
            "timed_days"
        ),
    )
    unsplit_payments = payments.filter("reason IS NOT NULL").selectExpr(
        *payment_cols, "reason AS outcome", "double(amount) AS allocated"
    )
    return allocations.unionByName(unsplit_payments, allowMissingColumns=True)


def aggregate_allocated_cash_by_segment(
    allocations: DataFrame,
    commercial: DataFrame,
    credit: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Aggregate ``allocate_by_cohort`` into monthly cash and days to pay by point-in-time segment."""
    history = combined_history(
        commercial, ["channel", "status"], credit, ["analyst_key"]
    )
    enriched_allocations = join_version_as_of(
        allocations.filter("paid_date IS NOT NULL"), history, "doc_date"
    )
    segment_cols = ("channel", "status", "analyst_key", "report_type")
    weighted_days_expr = (
        "CASE WHEN abs(sum(timed)) >= 0.005 THEN sum(timed_days) / sum(timed) END"
    )
    return (
        with_customer(enriched_allocations, customers, "report_type")
        .fillna({"analyst_key": NO_ANALYST})
        .groupBy(truncate_to_month("paid_date"), *segment_cols, "outcome")
        .agg(
            expr("count(*) AS payments"),
            expr("coalesce(sum(allocated), 0) AS allocated"),
            expr(f"{weighted_days_expr} AS weighted_days"),
        )
    )
