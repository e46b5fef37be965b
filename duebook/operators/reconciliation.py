"""Reconcile the ledger's payment lines with the cash counted by the payment models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebook.functions.dates import truncate_to_month
from duebook.functions.ledger import (
    COLLECTION_AMOUNT,
    CLEARING_GROUP_KEY,
    IS_COUNTER_PAYMENT,
    LINE_KEY,
)
from duebook.functions.money import total
from duebook.operators.skew import skew_join


def ledger_cash_waterfall(
    ledger: DataFrame, screened_lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate current payment lines by posting month and the first rule that excludes them.

    COUNTED takes precedence over any rejection reason, because a reversal is counted with its
    original regardless of its own screening result.
    """
    counted_lines = payments.selectExpr(*LINE_KEY, "'COUNTED' AS counted")
    bank_payments = screened_lines.join(
        counted_lines, list(LINE_KEY), "left"
    ).selectExpr(
        "posting_date",
        "side",
        "amount",
        "coalesce(counted, rejection, 'UNMATCHED_REVERSAL') AS verdict",
    )
    counter_payments = ledger.filter(f"is_current AND {IS_COUNTER_PAYMENT}").selectExpr(
        "posting_date", "side", COLLECTION_AMOUNT, "'COUNTER_PAYMENT'"
    )
    return (
        bank_payments.union(counter_payments)
        .filter("posting_date IS NOT NULL")
        .groupBy(truncate_to_month("posting_date"), "verdict")
        .agg(
            expr("count(*) AS line_count"),
            total("amount", "side = 'H'").alias("credits"),
            total("-amount", "side IS DISTINCT FROM 'H'").alias("debits"),
            total("amount").alias("net"),
        )
    )


def payment_models(
    payments: DataFrame,
    allocations: DataFrame,
    settled_payments: DataFrame,
    clearing_groups: DataFrame,
) -> DataFrame:
    """Compare monthly cash in the application and prorated models, by match or mismatch reason."""
    prorated_totals = allocations.groupBy(
        expr("payment_id AS line_id"), "paid_date"
    ).agg(expr("coalesce(sum(allocated), 0) AS prorated"))
    settled_with_groups = skew_join(
        settled_payments.select("line_id", *CLEARING_GROUP_KEY),
        clearing_groups,
        CLEARING_GROUP_KEY,
        "left",
    )
    verdict_sql = """CASE
        WHEN is_applied IS NULL THEN 'PRORATED_ONLY'
        WHEN prorated IS NOT NULL THEN 'BOTH'
        WHEN is_settled IS NULL THEN 'NOT_SETTLED'
        WHEN single_identity IS NULL THEN 'NO_GROUP'
        WHEN NOT single_identity THEN 'MIXED_IDENTITY'
        WHEN is_refund THEN 'REFUND'
        ELSE 'OUT_OF_SCOPE'
    END AS verdict"""
    settlement_flags = settled_with_groups.selectExpr(
        "line_id", "true AS is_settled", "single_identity", "is_refund"
    )
    return (
        payments.selectExpr("line_id", "posting_date", "amount", "true AS is_applied")
        .join(settlement_flags, "line_id", "left")
        .join(prorated_totals, "line_id", "full")
        .groupBy(
            truncate_to_month("if(is_applied, posting_date, paid_date)"),
            expr(verdict_sql),
        )
        .agg(
            expr("count(*) AS payments"),
            total("amount").alias("application_cash"),
            expr("coalesce(sum(prorated), 0) AS prorated_cash"),
        )
        .filter("month_start IS NOT NULL")
    )
