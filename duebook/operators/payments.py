"""Classify ledger lines as cash payments or invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from duebook.functions.labels import first_matching_label
from duebook.functions.ledger import (
    COLLECTION_AMOUNT,
    DOCUMENT_KEY,
    IS_DEPOSIT,
    IS_INVOICE,
    IS_PAYMENT,
)
from duebook.operators.customers import ever_in_scope, with_scope_flag
from duebook.operators.key_sets import KeySet
from duebook.operators.ledger import CLEARING_COLUMNS
from duebook.operators.skew import skew_join
from duebook.rules import Rules
from duebook.sources.scratch import materialize_compressed

# Reversal indicator 1 marks the original document, and 2 marks its reversal.
IS_REVERSED = "(reversal_indicator IN ('1', '2'))"
IS_GATEWAY = "(customer_type = 'TRANSITORIA')"

_LINE_COLUMNS = ("company", "fiscal_year", "doc_id", "line_no", "customer_id")

PAYMENT_COLUMNS = (
    *_LINE_COLUMNS,
    "is_cleared",
    "posting_key",
    "line_text",
    "doc_date",
    "posting_date",
    *CLEARING_COLUMNS,
    "amount",
    "cash_account",
)
INVOICE_COLUMNS = (
    *_LINE_COLUMNS,
    "doc_type",
    "is_cleared",
    "doc_date",
    "posting_date",
    "due_date",
    *CLEARING_COLUMNS,
    "amount",
)


def invoices(current_lines: DataFrame, commercial: DataFrame) -> DataFrame:
    """Return the open and cleared invoice lines of customers who were ever in scope."""
    invoice_lines = current_lines.filter(IS_INVOICE).select(*INVOICE_COLUMNS)
    return ever_in_scope(invoice_lines, commercial)


def cash_accounts(bank_lines: DataFrame) -> DataFrame:
    """Return the cash account of each payment document, taking the lowest if it has several."""
    return (
        bank_lines.filter(IS_PAYMENT)
        .groupBy("doc_id", "fiscal_year")
        .agg(expr("min(account) AS cash_account"))
    )


def reversed_documents(headers: DataFrame) -> DataFrame:
    """Return the headers of reversed documents and their reversals."""
    return headers.filter(IS_REVERSED).select(
        *DOCUMENT_KEY, "reversal_indicator", "reversal_doc", "reversal_year"
    )


def _join_on_document(
    lines: DataFrame, documents: DataFrame, *extra_keys: str
) -> DataFrame:
    """Left join on ``doc_id`` and ``extra_keys``. Consecutive calls shuffle ``lines`` only once.

    ``doc_id`` cannot be a hot key, because line numbers are limited to three digits.
    """
    key_aliases = {name: f"_{name}" for name in ("doc_id", *extra_keys)}
    # Spark partitions by all equi-join keys, so match the extra keys with range predicates.
    range_predicates = (
        f"{name} >= _{name} AND {name} <= _{name}" for name in extra_keys
    )
    join_condition = expr(" AND ".join(["doc_id = _doc_id", *range_predicates]))
    return lines.join(
        documents.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())


def screen_payments(
    ledger: DataFrame,
    accounts: DataFrame,
    commercial: DataFrame,
    customers: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Return current payment lines with their signed amount, cash account and rejection reason.

    A *candidate* is a line with a null ``rejection``: a deposit from a customer who was ever in
    scope. Three kinds of deposit line are rejected to avoid double counting or misstating cash:
    lines of a child document (which only re-applies an earlier deposit), payment gateway lines,
    and lines on an excluded account.
    """
    gateway_keys = KeySet(customers.filter(IS_GATEWAY).select("customer_id"))
    child_documents = (
        ledger.filter(f"is_cleared AND {IS_DEPOSIT}")
        .selectExpr("clearing_doc AS doc_id")
        .distinct()
        .withColumn("is_child", lit(True))
    )
    lines = ledger.filter(f"is_current AND {IS_PAYMENT}").withColumn(
        "amount", expr(COLLECTION_AMOUNT)
    )
    lines = gateway_keys.mark(with_scope_flag(lines, commercial), "is_gateway")
    lines = _join_on_document(lines, child_documents)
    lines = _join_on_document(lines, accounts, "fiscal_year")

    has_deposit_text = col("line_text").eqNullSafe(rules.deposit_text)
    is_deposit_without_text = expr("line_text IS NULL AND posting_key <=> '11'")
    rejection_rules = {
        "OUT_OF_SCOPE": ~col("ever_in_scope"),
        "OTHER_TEXT": ~(has_deposit_text | is_deposit_without_text),
        "CHILD_DOCUMENT": col("is_child"),
        "GATEWAY_SETTLEMENT": col("is_gateway"),
        "EXCLUDED_ACCOUNT": col("cash_account").isin(*rules.excluded_accounts),
    }
    return lines.select(
        *PAYMENT_COLUMNS,
        "side",
        first_matching_label(rejection_rules).alias("rejection"),
    )


def select_netting_lines(screened_lines: DataFrame, reversals: DataFrame) -> DataFrame:
    """Select candidates and cleared reversals. Each reversal references its original document."""
    reversal_headers = reversals.filter("reversal_indicator = '2'")
    return (
        _join_on_document(screened_lines, reversal_headers, "fiscal_year", "company")
        .selectExpr(
            "* EXCEPT (reversal_indicator, side, rejection)",
            "rejection IS NULL AS is_candidate",
            "is_cleared AND reversal_indicator IS NOT NULL AS is_reversal",
        )
        .filter("is_candidate OR is_reversal")
    )


def _matching_reversals(reversals: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the reversals that match a line in ``originals`` with the opposite amount."""
    expected_reversals = originals.selectExpr(
        "doc_id AS reversal_doc",
        "fiscal_year AS reversal_year",
        "company",
        "line_no",
        "customer_id",
        "-amount AS amount",
    )
    return skew_join(
        reversals, expected_reversals, expected_reversals.columns, "left_semi"
    )


def net_reversals(lines: DataFrame) -> DataFrame:
    """Return payments net of reversals, given the output of ``select_netting_lines``.

    A reversal line is included if and only if its original line is, regardless of its own text,
    so a reversed payment nets to zero and an excluded payment is not subtracted.

    The included reversals are materialized, so the result is as cheap to re-read as ``lines``.
    """
    reversals = lines.filter("is_reversal")
    reversed_doc_ids = KeySet(reversals.selectExpr("reversal_doc AS doc_id"))
    matched_reversals = _matching_reversals(
        reversals, reversed_doc_ids.among(lines.filter("is_candidate AND is_cleared"))
    )
    non_candidate_reversals = matched_reversals.filter("NOT is_candidate")
    chained_reversals = _matching_reversals(
        reversals.filter("is_candidate"), non_candidate_reversals
    )
    counted_reversals = matched_reversals.unionByName(chained_reversals).select(
        *PAYMENT_COLUMNS
    )
    non_reversals = lines.filter("NOT is_reversal").select(*PAYMENT_COLUMNS)
    return non_reversals.unionByName(
        materialize_compressed(counted_reversals, "counted_reversals")
    )
