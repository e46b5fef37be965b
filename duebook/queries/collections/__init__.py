"""Queries for daily and monthly cash collections and their breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs.checks import check_paid_invoice_partitions
from duebook.jobs.log import JobRun
from duebook.operators import breakdown
from duebook.queries.defaults import Source, resolve_model, scratch_store
from duebook.sources.scratch import materialize


def daily_collections(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily cash, payment counts and payer counts for customers in scope on each date."""
    model = resolve_model(spark, source)
    return breakdown.aggregate_daily_collections(
        *model.gather("payments", "commercial_history")
    )


def cash_by_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly cash received, split into applied cash and unapplied cash by reason."""
    return breakdown.aggregate_cash_by_outcome(resolve_model(spark, source).outcomes)


def unapplied_by_reason(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate unapplied cash by month and reason, largest first."""
    return breakdown.aggregate_unapplied_by_reason(
        resolve_model(spark, source).unapplied_payments
    )


def unapplied_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the cash that could not be matched to an invoice, by payer."""
    return breakdown.aggregate_unapplied_by_customer(
        *resolve_model(spark, source).gather("outcomes", "customers")
    )


def cash_by_date_basis(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly cash by payment date, by clearing date and by posting date."""
    return breakdown.aggregate_cash_by_date_basis(resolve_model(spark, source).payments)


def monthly_cash_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Return ten line items per month that reconcile paid invoices with cash received."""
    model = resolve_model(spark, source)
    return breakdown.build_monthly_cash_breakdown(
        *model.gather("paid_invoices", "outcomes")
    )


def collection_slices(spark: SparkSession, source: Source) -> DataFrame:
    """Split monthly paid invoices into due, newly billed, early and overdue; validate the split."""
    columns = (
        "line_id",
        "customer_id",
        "doc_date",
        "due_date",
        "paid_date",
        "slice_no",
        "amount",
    )
    invoices = resolve_model(spark, source).paid_invoices.filter(
        "paid_date IS NOT NULL"
    )
    invoices = materialize(invoices.select(*columns), "paid_invoices")
    check_paid_invoice_partitions(
        JobRun(scratch_store(spark), "collection_slices"), invoices
    )
    return breakdown.collection_slices(invoices)


def top_invoices_by_slice(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 100 largest paid invoices per month and slice."""
    model = resolve_model(spark, source)
    return breakdown.get_top_invoices_by_slice(
        *model.gather("paid_invoices", "customers")
    )


def unapplied_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Return the collectors' worklist: all unapplied payments, ranked within month and reason."""
    return breakdown.build_unapplied_worklist(
        *resolve_model(spark, source).gather("outcomes", "customers")
    )


def payment_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly cash by whether its matched invoices were fully paid in the same month."""
    return breakdown.aggregate_cash_by_payment_class(
        *resolve_model(spark, source).gather("payments", "payment_routes")
    )


def collections_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly cash by channel, salesperson, collector and customer type."""
    model = resolve_model(spark, source)
    inputs = model.gather(
        "payments_fact", "commercial_history", "credit_history", "customers"
    )
    return breakdown.aggregate_collections_by_segment(*inputs)


def bank_cash_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile monthly bank and gateway account receipts against recorded payments."""
    model = resolve_model(spark, source)
    bank_lines = model.clean.bank_lines("doc_type", "posting_date", "side", "amount")
    return breakdown.reconcile_bank_cash(bank_lines, model.payments)
