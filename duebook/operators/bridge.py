"""Link payments to invoices, and classify the payments that match no invoice.

The ERP clears payments and invoices many-to-many, so the pairs can outnumber the ledger rows.
The link rules are therefore applied to groups of equivalent lines:

* a *source* is the payments of one clearing group with the same ``can_pass_on`` flag;
* a *target* is the invoices of one clearing group, or the open lines of one invoice document;
* a *route* links every payment of a source to every invoice of a target.

Paid dates, outcomes and classes are derived from routes. Only the bridge table expands to pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from duebook.functions.ledger import (
    IS_CASH_POSTING,
    DOCUMENT_KEY,
    IS_TRANSFER,
    IS_PAYMENT,
)
from duebook.operators.skew import fan_out_join, skew_join

SOURCE_KEY = ("source_doc", "source_year", "can_pass_on")
TARGET_KEY = ("target_doc", "target_year", "target_is_cleared")

# Year 0 is the sentinel for a null clearing year.
PAYMENT_SOURCE_EXPRS = (
    "clearing_doc AS source_doc",
    "coalesce(clearing_year, 0) AS source_year",
    f"{IS_CASH_POSTING} IS TRUE AS can_pass_on",
)
INVOICE_TARGET_EXPRS = (
    "if(is_cleared, clearing_doc, doc_id) AS target_doc",
    "if(is_cleared, clearing_year, fiscal_year) AS target_year",
    "is_cleared AS target_is_cleared",
)

APPLIED = "APLICADO"


def with_source_key(payments: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the payments, plus the ``SOURCE_KEY`` columns."""
    return payments.selectExpr(*columns, *PAYMENT_SOURCE_EXPRS)


def with_target_key(invoices: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the invoices, plus the ``TARGET_KEY`` columns."""
    return invoices.selectExpr(*columns, *INVOICE_TARGET_EXPRS)


def invoice_targets(invoices: DataFrame) -> DataFrame:
    """Return one row per non-null target key, with its ``invoice_count``."""
    return (
        with_target_key(invoices)
        .dropna()
        .groupBy(*TARGET_KEY)
        .agg(expr("count(*) AS invoice_count"))
    )


def with_funding_doc_count(
    child_docs: DataFrame, cleared_items: DataFrame
) -> DataFrame:
    """Add ``feeders``, the number of distinct payment documents that fund each ``child_doc``."""
    funding_counts = (
        cleared_items.filter(f"{IS_PAYMENT} AND {IS_CASH_POSTING} AND side = 'H'")
        .groupBy(expr("clearing_doc AS child_doc"))
        .agg(expr("count(DISTINCT doc_id) AS feeders"))
    )
    return skew_join(child_docs, funding_counts, ["child_doc"], "left").fillna(
        {"feeders": 0}
    )


def _select_hops(cleared_items: DataFrame) -> DataFrame:
    return cleared_items.filter(
        f"{IS_TRANSFER} AND clearing_doc IS NOT NULL"
    ).selectExpr(
        "doc_id AS child_doc",
        "clearing_doc AS final_doc",
        "clearing_year AS final_year",
    )


def build_clearing_hops(cleared_items: DataFrame) -> DataFrame:
    """Return the distinct child-document-to-clearing-group hops, with funding document counts."""
    return with_funding_doc_count(_select_hops(cleared_items).distinct(), cleared_items)


def passes(ledger: DataFrame) -> DataFrame:
    """Return the transfers from child documents to other clearing groups or to open invoices."""
    hops = _select_hops(ledger.filter("is_cleared")).selectExpr(
        "*", "true", "'SEGUNDO_SALTO'"
    )
    partial_payments = ledger.filter(
        f"NOT is_cleared AND {IS_TRANSFER} AND ref_doc != 'V'"
    )
    references = partial_payments.selectExpr(
        "doc_id", "ref_doc", "ref_year", "false", "'REFERENCIA'"
    )
    return hops.union(references).toDF("child_doc", *TARGET_KEY, "link_rule")


def onward_steps(ledger: DataFrame) -> DataFrame:
    """Deduplicate the transfers from ``passes`` and add each child's funding document count."""
    return with_funding_doc_count(
        passes(ledger).distinct(), ledger.filter("is_cleared")
    )


def routes(payments: DataFrame, targets: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return one row per linked source and target, with their payment and invoice counts.

    GRUPO links within a clearing group. SEGUNDO_SALTO follows the child document when the
    payment's own group has no invoice. REFERENCIA follows a partial payment to the open invoice
    it references. Both skip children funded by several payments, as the allocation is ambiguous.
    """
    sources = (
        with_source_key(payments.filter("clearing_doc IS NOT NULL"), "doc_date")
        .groupBy(*SOURCE_KEY)
        .agg(
            expr("count(*) AS payment_count"),
            expr("max(doc_date) AS last_payment_date"),
        )
    )
    group_invoice_counts = targets.filter("target_is_cleared").selectExpr(
        "target_doc AS source_doc",
        "target_year AS source_year",
        "invoice_count AS own_invoices",
    )
    group_key = ["source_doc", "source_year"]
    direct_routes = skew_join(sources, group_invoice_counts, group_key).selectExpr(
        *sources.columns,
        "source_doc AS target_doc",
        "source_year AS target_year",
        "true AS target_is_cleared",
        "own_invoices AS invoice_count",
        "'GRUPO' AS link_rule",
    )
    traceable_transfers = skew_join(
        transfers.filter("feeders <= 1"), targets, TARGET_KEY
    )
    candidate_routes = skew_join(
        traceable_transfers.withColumnRenamed("child_doc", "source_doc"),
        sources.filter("can_pass_on"),
        ["source_doc"],
    )
    indirect_routes = skew_join(
        candidate_routes, group_invoice_counts, group_key, "left"
    ).filter("link_rule = 'REFERENCIA' OR own_invoices IS NULL")
    return direct_routes.unionByName(indirect_routes.select(direct_routes.columns))


def expand_routes(
    payments: DataFrame, routes: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Expand routes to one row per linked payment-invoice pair.

    ``payments`` must come from ``with_source_key`` and ``invoices`` from ``with_target_key``.
    """
    pairs = fan_out_join(skew_join(payments, routes, SOURCE_KEY), invoices, TARGET_KEY)
    return pairs.selectExpr(
        "*", "if(target_is_cleared, target_doc, source_doc) AS clearing_doc"
    )


def payment_bridge(
    payments: DataFrame, routes: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Build the payment-invoice bridge table.

    Pairs have no amount because the ledger does not record how payments were allocated.
    """
    keyed_payments = with_source_key(
        payments, "line_id AS payment_id", "customer_id", "clearing_date"
    )
    keyed_invoices = with_target_key(invoices, "line_id AS invoice_id")
    return expand_routes(keyed_payments, routes, keyed_invoices).select(
        "payment_id",
        "invoice_id",
        "link_rule",
        "customer_id",
        "clearing_doc",
        "clearing_date",
    )


def build_payment_links(payments: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row per linked payment and link rule, without expanding to invoices."""
    link_rules = routes.select(*SOURCE_KEY, "link_rule").distinct()
    linked = skew_join(
        with_source_key(payments, "line_id AS payment_id"), link_rules, SOURCE_KEY
    )
    return linked.select("payment_id", "link_rule")


def get_target_paid_dates(routes: DataFrame) -> DataFrame:
    """Return the latest payment date for each target."""
    return routes.groupBy(*TARGET_KEY).agg(expr("max(last_payment_date) AS paid_date"))


def cohort() -> Column:
    """Classify an invoice as paid after, in or before the calendar month of its due date."""
    return expr("""CASE
            WHEN due_date < trunc(paid_date, 'month') THEN 'PAGO_A_VENCIMIENTO'
            WHEN due_date <= last_day(paid_date) THEN 'PAGO_A_MES'
            ELSE 'PAGO_ANTICIPADO'
        END""")


def with_paid_dates(invoices: DataFrame, routes: DataFrame) -> DataFrame:
    """Add each invoice's actual payment date, which may be well before its clearing date.

    ``slice_no`` segments a month's paid invoices: 2 if billed that month; otherwise 1 if due that
    month, 3 if paid early and 4 if overdue. The added columns are null if there is no payment.
    """
    slice_no_sql = """CASE
        WHEN doc_date >= trunc(paid_date, 'month') THEN 2
        WHEN cohort = 'PAGO_A_MES' THEN 1
        WHEN cohort = 'PAGO_ANTICIPADO' THEN 3
        WHEN cohort = 'PAGO_A_VENCIMIENTO' THEN 4
    END"""
    return (
        skew_join(
            with_target_key(invoices, "*"),
            get_target_paid_dates(routes),
            TARGET_KEY,
            "left",
        )
        .select(
            *invoices.columns,
            "paid_date",
            expr("datediff(paid_date, due_date) AS days_to_pay"),
            when(expr("paid_date IS NOT NULL"), cohort()).alias("cohort"),
        )
        .selectExpr("*", f"{slice_no_sql} AS slice_no")
    )


def with_outcomes(
    payments: DataFrame,
    routes: DataFrame,
    targets: DataFrame,
    transfers: DataFrame,
    reversals: DataFrame,
) -> DataFrame:
    """Add each payment's ``outcome``: applied, or the reason it settled no invoice.

    Only payments without a route go through the joins that determine the reason.
    """
    keyed_payments = with_source_key(payments, "*")
    linked_sources = routes.select(*SOURCE_KEY).distinct()
    hops = skew_join(
        transfers.filter("link_rule = 'SEGUNDO_SALTO'"), targets, TARGET_KEY, "left"
    )
    child_doc_stats = hops.groupBy(expr("child_doc AS source_doc")).agg(
        expr("count(invoice_count) > 0 AS reaches_invoice"),
        expr("max(feeders) AS feeders"),
    )
    outcome_sql = f"""CASE
        WHEN is_cleared AND reversal_indicator IS NOT NULL THEN 'REVERSADO'
        WHEN NOT {IS_CASH_POSTING} THEN 'LINEA_TECNICA'
        WHEN NOT is_cleared THEN 'PENDIENTE_DE_APLICAR'
        WHEN reaches_invoice IS NULL THEN 'SIN_APLICACION'
        WHEN NOT reaches_invoice THEN 'LIQUIDA_NO_FACTURA'
        WHEN feeders > 1 THEN 'CADENA_AMBIGUA'
        ELSE 'REVISAR'
    END"""
    reversal_flags = reversals.select(*DOCUMENT_KEY, "reversal_indicator")
    unmatched = skew_join(keyed_payments, linked_sources, SOURCE_KEY, "left_anti")
    unmatched = skew_join(unmatched, child_doc_stats, ["source_doc"], "left")
    unmatched = skew_join(unmatched, reversal_flags, DOCUMENT_KEY, "left")
    unapplied = unmatched.selectExpr(*payments.columns, f"{outcome_sql} AS outcome")
    applied = skew_join(keyed_payments, linked_sources, SOURCE_KEY, "left_semi")
    return unapplied.union(applied.selectExpr(*payments.columns, f"'{APPLIED}'"))


def unapplied_payments(outcomes: DataFrame) -> DataFrame:
    """Return the payment lines that settled no invoice, each with its reason."""
    return outcomes.filter(f"outcome != '{APPLIED}'").selectExpr(
        "line_id",
        "customer_id",
        "outcome AS reason",
        "is_cleared",
        "doc_date",
        "clearing_date",
        "clearing_doc",
        "amount",
    )


def with_stored_outcomes(payments: DataFrame, unapplied: DataFrame) -> DataFrame:
    """Add ``outcome`` as ``with_outcomes`` does, using precomputed ``unapplied_payments``."""
    reasons = unapplied.selectExpr("line_id", "reason AS outcome")
    return payments.join(reasons, "line_id", "left").fillna({"outcome": APPLIED})
