"""Point lookups of payments or invoices across the full history of the warehouse.

The ID filter is pushed down to sorted files with a Bloom filter per row group, so nearly all row
groups are skipped. Related rows that share a matched row's month are read from that partition
only, using dynamic partition pruning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from duebook.functions.ledger import parse_document_key
from duebook.jobs import locator, tables
from duebook.operators.key_sets import KeySet
from duebook.operators.lookup import (
    resolve_lookup_requests,
    get_invoice_states,
    get_payment_states,
)
from duebook.sources.scratch import materialize
from duebook.sources.store import TableStore


def _read_payment_details(
    store: TableStore, ids: list[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    is_requested = col("line_id").isin(ids)
    payments_df = materialize(
        store.read(tables.PAYMENTS_FACT).filter(is_requested), "asked_payments"
    )
    reasons_df = locator.read_matching_partitions(
        store, tables.UNAPPLIED_PAYMENTS, payments_df
    ).filter(is_requested)
    links_df = materialize(
        locator.read_matching_partitions(store, tables.PAYMENT_BRIDGE, payments_df)
        .filter(col("payment_id").isin(ids))
        .selectExpr("payment_id AS request_id", "link_rule", "invoice_id AS other_id"),
        "links",
    )
    document_keys = KeySet(links_df.selectExpr(*parse_document_key("other_id")))
    [invoices_df] = locator.find(store, (locator.INVOICES_BY_DOCUMENT, document_keys))
    return get_payment_states(payments_df, reasons_df), links_df, invoices_df


def _read_invoice_details(
    store: TableStore, ids: list[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    invoices_df = store.read(tables.INVOICES_FACT).filter(col("line_id").isin(ids))
    bridge_df = store.read(tables.PAYMENT_BRIDGE).filter(col("invoice_id").isin(ids))
    bridge_df = materialize(bridge_df, "links")
    payments_df = locator.read_matching_partitions(
        store, tables.PAYMENTS_FACT, bridge_df
    )
    payments_df = KeySet(bridge_df.selectExpr("payment_id AS line_id")).among(
        payments_df
    )
    links_df = bridge_df.selectExpr(
        "invoice_id AS request_id", "link_rule", "payment_id AS other_id"
    )
    return (
        get_invoice_states(materialize(invoices_df, "asked_invoices")),
        links_df,
        payments_df,
    )


_READERS = {"PAYMENT": _read_payment_details, "INVOICE": _read_invoice_details}
DIRECTIONS = tuple(_READERS)


def look_up_links(
    store: TableStore, direction: str, line_ids: Iterable[str]
) -> DataFrame:
    """Return the invoices for each PAYMENT or the payments for each INVOICE, or why it is unlinked.

    IDs are deduplicated and matched exactly.
    """
    if direction not in _READERS:
        raise ValueError(
            f"the direction must be one of {DIRECTIONS}, not {direction!r}"
        )
    ids = sorted(set(line_ids))
    request_id_col = explode(lit(ids).cast("array<string>")).alias("request_id")
    requests_df = store.spark.range(1, numPartitions=1).select(request_id_col)
    results_df = resolve_lookup_requests(requests_df, *_READERS[direction](store, ids))
    return results_df.select(lit(direction).alias("direction"), "*")
