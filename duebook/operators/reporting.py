"""Fact tables of the reporting star schema, covering recent history with non-null conformed keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from duebook.functions.ageing import ageing_bucket
from duebook.functions.dates import first_of_month
from duebook.functions.labels import (
    NO_ANALYST,
    NO_CHANNEL,
    NO_DATA,
    NO_REGION,
    band,
    first_matching_label,
)
from duebook.functions.ledger import DEBT_AMOUNT, IS_INVOICE, IS_PAYMENT, LINE_ID
from duebook.operators.bridge import (
    APPLIED,
    SOURCE_KEY,
    TARGET_KEY,
    expand_routes,
    with_source_key,
    with_target_key,
)
from duebook.operators.customers import ever_in_scope
from duebook.operators.skew import skew_join
from duebook.operators.versions import combined_history, join_version_as_of
from duebook.rules import Rules

_UNKNOWN_MEMBERS = {
    "channel": NO_CHANNEL,
    "region_key": NO_REGION,
    "status": NO_DATA,
    "analyst_key": NO_ANALYST,
}
_WAITING_LIMITS = {"0-7 d": 7, "8-30 d": 30, "31-90 d": 90}

# Only the current version is open-ended, so an as-of join on the maximum date selects it.
_MAX_DATE_SQL = f"DATE '{date.max}'"


def history_start_sql(as_of: date, rules: Rules) -> str:
    """Return the start date of the reporting period as a SQL literal."""
    return f"DATE '{first_of_month(as_of, -rules.report_months)}'"


def _add_dimension_keys(
    facts: DataFrame, commercial: DataFrame, credit: DataFrame, date_sql: str
) -> DataFrame:
    """Add dimension keys from the customer versions valid on ``date_sql``."""
    commercial_keys = ["channel", "region_key", "status"]
    key_history = combined_history(commercial, commercial_keys, credit, ["analyst_key"])
    return join_version_as_of(facts, key_history, date_sql).fillna(_UNKNOWN_MEMBERS)


def collections(
    outcomes: DataFrame,
    commercial: DataFrame,
    credit: DataFrame,
    as_of: date,
    rules: Rules,
) -> DataFrame:
    """Build the payments fact table with account kind, application status and days waiting."""
    recent_payments = outcomes.filter(
        f"NOT is_cleared OR doc_date >= {history_start_sql(as_of, rules)}"
    )
    account = col("cash_account")
    account_kind = first_matching_label(
        {
            "Sin cuenta de efectivo": account.isNull(),
            "Banco": account.startswith(rules.bank_account_prefix),
            "Pasarela de pago": account.startswith(rules.gateway_account_prefix),
        },
        otherwise="Otra cuenta",
    )
    is_open = expr("NOT is_cleared")
    days_waiting = f"datediff(DATE '{as_of}', doc_date)"
    return _add_dimension_keys(
        recent_payments, commercial, credit, "posting_date"
    ).select(
        "line_id",
        "customer_id",
        "is_cleared",
        "doc_date",
        "posting_date",
        "clearing_date",
        *_UNKNOWN_MEMBERS,
        "cash_account",
        account_kind.alias("account_kind"),
        expr(f"if(outcome = '{APPLIED}', outcome, 'SIN APLICACION') AS applied_status"),
        expr("outcome AS reason"),
        when(is_open, expr(days_waiting)).alias("days_waiting"),
        when(is_open, band(days_waiting, _WAITING_LIMITS, "+90 d")).alias(
            "waiting_band"
        ),
        "amount",
    )


def invoices(
    paid_invoices: DataFrame,
    commercial: DataFrame,
    credit: DataFrame,
    as_of: date,
    rules: Rules,
) -> DataFrame:
    """Build the invoices fact table with each invoice's slice and, if open, ageing at ``as_of``.

    Open invoices use the customer's current dimension keys; cleared invoices use the keys valid
    on the posting date.
    """
    as_of_sql = f"DATE '{as_of}'"
    recent_invoices = paid_invoices.filter(
        f"NOT is_cleared OR clearing_date >= {history_start_sql(as_of, rules)}"
    )
    is_open = expr("NOT is_cleared")
    facts = _add_dimension_keys(
        recent_invoices,
        commercial,
        credit,
        f"if(is_cleared, posting_date, {_MAX_DATE_SQL})",
    )
    return facts.select(
        "line_id",
        "customer_id",
        expr("if(is_cleared, 'COBRADA', 'ABIERTA') AS invoice_status"),
        "doc_date",
        "due_date",
        "clearing_date",
        "paid_date",
        *_UNKNOWN_MEMBERS,
        "cohort",
        "slice_no",
        "days_to_pay",
        when(is_open, expr(f"datediff({as_of_sql}, due_date)")).alias("days_overdue"),
        when(is_open, ageing_bucket(as_of_sql)).alias("bucket"),
        "amount",
    )


def open_credit_lines(open_items: DataFrame, commercial: DataFrame) -> DataFrame:
    """Return open non-invoice lines, signed as debt, for customers who were ever in scope."""
    non_invoice_lines = open_items.filter(f"NOT {IS_INVOICE}").withColumn(
        "amount", expr(DEBT_AMOUNT)
    )
    return ever_in_scope(non_invoice_lines, commercial)


def open_credits(
    open_items: DataFrame, commercial: DataFrame, credit: DataFrame
) -> DataFrame:
    """Return open deposits, credit notes and adjustments with current customer dimension keys."""
    credit_kind = f"""CASE
        WHEN {IS_PAYMENT} THEN 'Pago o deposito abierto'
        WHEN doc_type LIKE 'C%' THEN 'Nota de credito'
        WHEN doc_type IN ('SA', 'AB') THEN 'Ajuste contable'
        ELSE 'Otro'
    END"""
    lines = open_credit_lines(open_items, commercial)
    return _add_dimension_keys(lines, commercial, credit, _MAX_DATE_SQL).selectExpr(
        f"{LINE_ID} AS line_id",
        "customer_id",
        *_UNKNOWN_MEMBERS,
        "doc_type",
        "posting_key",
        "doc_date",
        "line_text",
        f"{credit_kind} AS credit_kind",
        "amount",
    )


def payment_trace(
    payments: DataFrame,
    routes: DataFrame,
    invoice_lines: DataFrame,
    as_of: date,
    rules: Rules,
) -> DataFrame:
    """Return recent bridge rows, denormalized with payment and invoice attributes.

    Amounts are not prorated, so they repeat across rows. Invoices per payment and payments per
    invoice are aggregated over the routes before the routes are expanded to pairs.
    """
    invoice_counts = routes.groupBy(*SOURCE_KEY).agg(
        expr("sum(invoice_count) AS invoices_of_payment")
    )
    payment_counts = routes.groupBy(*TARGET_KEY).agg(
        expr("sum(payment_count) AS payments_of_invoice")
    )
    routes_with_counts = skew_join(
        skew_join(routes, invoice_counts, SOURCE_KEY), payment_counts, TARGET_KEY
    )
    source_payments = with_source_key(
        payments.filter(f"clearing_date >= {history_start_sql(as_of, rules)}"),
        "line_id AS payment_id",
        "clearing_date",
        "customer_id AS payer_id",
        "doc_date AS payment_date",
        "amount AS payment_amount",
    )
    target_invoices = with_target_key(
        invoice_lines,
        "line_id AS invoice_id",
        "customer_id AS debtor_id",
        "due_date",
        "amount AS invoice_amount",
    )
    return expand_routes(source_payments, routes_with_counts, target_invoices).select(
        "payment_id",
        "invoice_id",
        "link_rule",
        "clearing_doc",
        "clearing_date",
        "payer_id",
        "payment_date",
        "payment_amount",
        "debtor_id",
        "due_date",
        "invoice_amount",
        "invoices_of_payment",
        "payments_of_invoice",
    )
