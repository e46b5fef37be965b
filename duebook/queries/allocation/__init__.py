"""Queries for the prorated reconciliation of deposits and invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs import tables
from duebook.operators import allocation
from duebook.queries.defaults import Source, read_or_load_table, resolve_model


def settled_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleared deposits for all customers, excluding self-cancelling ones."""
    return read_or_load_table(spark, source, tables.SETTLED_PAYMENTS)


def settled_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleared billing lines for all customers."""
    return read_or_load_table(spark, source, tables.SETTLED_INVOICES)


def settled_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each clearing group that contains a deposit.

    Reports whether it spans multiple customer identities, whether it is a refund, and its invoices.
    """
    return resolve_model(spark, source).settled_groups.drop("resolved_count")


def payment_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Prorate each deposit over its invoices by amount, leaving batches and unidentified cash unsplit."""
    return resolve_model(spark, source).payment_allocation


def allocated_cash_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly prorated cash and days to pay by channel, status, analyst, type and cohort."""
    inputs = resolve_model(spark, source).gather(
        "allocation_by_cohort", "commercial_history", "credit_history", "customers"
    )
    return allocation.aggregate_allocated_cash_by_segment(*inputs)
