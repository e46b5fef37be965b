"""Payment application queries: payment and invoice facts, and the links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.ledger import CLEARING_GROUP_KEY, IS_INVOICE, IS_PAYMENT
from duebook.operators import bridge, chains
from duebook.operators.ledger import CLEARING_COLUMNS
from duebook.queries.defaults import Source, resolve_model

_LINE_TYPE_COLUMNS = ("doc_type", "posting_key", "side")


def payment_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Return cash receipt lines from in-scope customers, before reversals are netted."""
    return resolve_model(spark, source).payment_candidates


def payments_fact(spark: SparkSession, source: Source) -> DataFrame:
    """Return open and cleared payments, net of reversals and joined to customer versions."""
    return resolve_model(spark, source).payments_fact


def invoices_fact(spark: SparkSession, source: Source) -> DataFrame:
    """Return open and cleared invoices, joined to customer versions as of the posting date."""
    return resolve_model(spark, source).invoices_fact


def clearing_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Return each child document's onward clearing hops and its count of source payments."""
    model = resolve_model(spark, source)
    cleared = model.clean.cleared_items(*_LINE_TYPE_COLUMNS, *CLEARING_GROUP_KEY)
    lines = cleared.filter(IS_PAYMENT).select(
        "doc_id", *_LINE_TYPE_COLUMNS, *CLEARING_GROUP_KEY
    )
    return bridge.build_clearing_hops(model.merged_once(lines, "payment_lines"))


def payment_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payment-to-invoice bridge table, with the matching rule for each pair."""
    return resolve_model(spark, source).payment_bridge


def invoice_paid_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice with its actual paid date, days to pay, cohort and collection slice."""
    return resolve_model(spark, source).invoice_paid_dates


def unapplied_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return payments that were not applied to any invoice, with the reason for each."""
    return resolve_model(spark, source).unapplied_payments


def clearing_chain_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of clearing hops from each deposit to invoices, with no depth limit."""
    model = resolve_model(spark, source)
    lines = model.ledger(
        "customer_id", "amount", *_LINE_TYPE_COLUMNS, *CLEARING_COLUMNS
    )
    cleared = lines.filter(f"is_cleared AND ({IS_PAYMENT} OR {IS_INVOICE})")
    return chains.compute_clearing_chain_reach(
        model.merged_once(cleared, "cleared_lines")
    )


def settlement_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Return settlements as connected components of clearing groups that share documents."""
    cleared = resolve_model(spark, source).clean.cleared_items(
        "customer_id", *CLEARING_GROUP_KEY
    )
    return chains.build_settlement_clusters(cleared)
