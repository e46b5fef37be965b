"""Lookups of the lines linked to a given payment or invoice, or the reason it has no links."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duebook.operators.skew import skew_join

NOT_FOUND = "NOT_FOUND"


def get_payment_states(payments: DataFrame, unapplied: DataFrame) -> DataFrame:
    """Return each payment with its unapplied reason as the fallback outcome, ``if_unlinked``."""
    reasons = unapplied.selectExpr("line_id", "reason AS if_unlinked")
    return payments.select("line_id", "customer_id", "amount").join(
        reasons, "line_id", "left"
    )


def get_invoice_states(invoices: DataFrame) -> DataFrame:
    """Return each invoice with its clearing status as the fallback outcome, ``if_unlinked``."""
    state = "if(is_cleared, 'CLEARED_UNLINKED', 'OPEN') AS if_unlinked"
    return invoices.selectExpr("line_id", "customer_id", "amount", state)


def resolve_lookup_requests(
    requests: DataFrame, states: DataFrame, links: DataFrame, counterparts: DataFrame
) -> DataFrame:
    """Return one row per link of each ``request_id``, with the linked line and its full amount.

    ``links`` has ``request_id``, ``link_rule`` and ``other_id``. A request with no links gets a
    single row whose ``outcome`` gives the reason.
    """
    request_states = requests.join(
        states.withColumnRenamed("line_id", "request_id"), "request_id", "left"
    )
    counterpart_details = counterparts.selectExpr(
        "line_id AS other_id",
        "customer_id AS other_customer_id",
        "doc_date AS other_date",
        "amount AS other_amount",
    )
    linked = skew_join(
        skew_join(links, counterpart_details, ["other_id"], "left"),
        request_states,
        ["request_id"],
    )
    unlinked = request_states.join(
        links.select("request_id").distinct(), "request_id", "left_anti"
    )
    return linked.unionByName(unlinked, allowMissingColumns=True).selectExpr(
        *("request_id", "customer_id", "amount"),
        f"coalesce(link_rule, if_unlinked, '{NOT_FOUND}') AS outcome",
        *counterpart_details.columns,
    )
