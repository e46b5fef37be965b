"""Incremental fact table updates, with cost proportional to the changes in their inputs.

Affected keys are derived from the change feed. The locator maps those keys to monthly partitions,
and only those partitions are read. The matching rows are recomputed with the same logic as a full
rebuild, then diffed against the stored rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from duebook.functions.ledger import (
    DOCUMENT_KEY,
    CLEARING_GROUP_KEY,
    IS_DEPOSIT,
    IS_PAYMENT,
    LINE_ID,
    LINE_KEY,
)
from duebook.jobs import locator, tables
from duebook.jobs.changes import ChangeFeed, MaterializedSubset, read_changes_since
from duebook.jobs.locator import find
from duebook.jobs.updates import apply_changes, sync_table
from duebook.operators import allocation, bridge, impact, payments
from duebook.operators.key_sets import KeySet
from duebook.operators.ledger import combine_ledger
from duebook.operators.merging import difference
from duebook.plans.model import MATCHING_COLUMNS, Receivables
from duebook.session import run_concurrently
from duebook.sources.metrics import observe_metrics
from duebook.sources.scratch import materialize
from duebook.sources.store import StagedWrite, Table, TableStore

_ITEM_TABLES = (tables.CLEAN_CLEARED_ITEMS, tables.CLEAN_OPEN_ITEMS)
_HEADER_TABLES = (tables.CLEAN_DOC_HEADERS,)
_BANK_LINE_TABLES = (tables.CLEAN_CLEARED_BANK_LINES, tables.CLEAN_OPEN_BANK_LINES)
_CUSTOMER_TABLES = (tables.CUSTOMER_DIMENSION,)
_HISTORY_TABLES = (tables.COMMERCIAL_HISTORY, tables.CREDIT_HISTORY)

_ITEM_COLUMNS = (*LINE_KEY, *MATCHING_COLUMNS, "ref_doc", "ref_year")
_REVERSAL_COLUMNS = ("reversal_indicator", "reversal_doc", "reversal_year")
_HEADER_COLUMNS = (*DOCUMENT_KEY, "posting_date", *_REVERSAL_COLUMNS)
_SOURCE_GROUP_KEY = bridge.SOURCE_KEY[:2]


@dataclass(frozen=True)
class DerivedTableGroup:
    """Tables built in ``stages``, then incrementally updated as a group by ``catch_up``."""

    stages: tuple[tuple[Table, ...], ...]
    inputs: tuple[Table, ...]
    catch_up: Callable[[Receivables, ChangeFeed, int], list[StagedWrite]]

    @property
    def tables(self) -> tuple[Table, ...]:
        return tuple(chain(*self.stages))


def _model_with_overrides(model: Receivables, **overrides: DataFrame) -> Receivables:
    """Return a model with the same dimensions that derives its other tables from ``overrides``."""
    submodel = model.over(model.clean)
    shared = [
        *(table.name for table in _CUSTOMER_TABLES + _HISTORY_TABLES),
        "reversed_documents",
    ]
    for name, df in (
        {name: getattr(model, name) for name in shared} | overrides
    ).items():
        submodel.use_stored(name, df)
    return submodel


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    writes = [partial(materialize, df, "excerpt") for df in dfs]
    return run_concurrently(dfs[0].sparkSession, writes)


def _get_changed_lines(feed: ChangeFeed, version: int) -> MaterializedSubset:
    return feed.since(version, _ITEM_TABLES, _ITEM_COLUMNS)


def _get_changed_reversals(feed: ChangeFeed, version: int) -> MaterializedSubset:
    return feed.since(version, _HEADER_TABLES, _HEADER_COLUMNS, payments.IS_REVERSED)


def model_of_documents(
    model: Receivables, store: TableStore, judged: KeySet
) -> Receivables:
    """Build a model from the lines of the ``judged`` documents and the deposits they clear.

    Payments and invoices are correct only for documents whose originals are also in ``judged``.
    """
    clearing_docs = KeySet(judged.keys.selectExpr("doc_id AS clearing_doc"))
    doc_lines, incoming_lines, *bank_lines = find(
        store,
        (locator.LINES_BY_DOCUMENT, judged),
        (locator.PAYMENT_LINES_BY_CLEARING_DOC, clearing_docs),
        *((lookup, judged) for lookup in locator.BANK_LINES_BY_DOCUMENT),
    )
    cleared = doc_lines.union(
        judged.without(incoming_lines.filter(IS_DEPOSIT))
    ).selectExpr(*_ITEM_COLUMNS)
    open_lines = judged.among(model.clean.latest_open_items).selectExpr(*_ITEM_COLUMNS)
    ledger = combine_ledger(cleared, open_lines, model.rules)
    ledger, accounts = _materialize_all(
        ledger, payments.cash_accounts(_union_all(*bank_lines))
    )
    return _model_with_overrides(model, matching_lines=ledger, cash_accounts=accounts)


def _get_changed_customers(
    model: Receivables, store: TableStore, version: int
) -> tuple[DataFrame, str | None]:
    """Return the affected customers and the earliest effective date of any new version."""
    customers = impact.affected_customers(
        read_changes_since(
            store, version, _CUSTOMER_TABLES, ["customer_id"], payments.IS_GATEWAY
        ),
        read_changes_since(
            store, version, _HISTORY_TABLES, ["customer_id", "version_no", "valid_from"]
        ),
        model.commercial_history,
    )
    customers, observation = observe_metrics(
        customers, since=F.min("since").cast("string")
    )
    return materialize(customers, "changed_customers"), observation.get["since"]


def _find_affected_documents(
    model: Receivables, feed: ChangeFeed, version: int
) -> DataFrame:
    """Find documents whose payments or invoices may change, without expanding to reversals."""
    store = feed.store
    tasks = [
        partial(fn, feed, version)
        for fn in (_get_changed_lines, _get_changed_reversals)
    ]
    tasks.append(partial(_get_changed_customers, model, store, version))
    lines, reversals, (customers, since) = run_concurrently(model.spark, tasks)
    children = KeySet(impact.possible_children(lines.rows))
    full_refresh_customers = KeySet(
        customers.filter("since IS NULL").select("customer_id")
    )
    open_lines = model.clean.latest_open_items.selectExpr(*_ITEM_COLUMNS)
    recent = store.read(_ITEM_TABLES[0]).filter(
        col("posting_date") >= lit(since).cast("date")
    )
    affected_dfs = (
        lines.rows,
        reversals.rows,
        read_changes_since(
            store, version, _BANK_LINE_TABLES, [*impact.DOCUMENT, "account"], IS_PAYMENT
        ),
        children.among(open_lines.filter(IS_PAYMENT)),
        impact.posted_since(
            open_lines.union(recent.selectExpr(*_ITEM_COLUMNS)), customers
        ),
        *find(
            store,
            (locator.PAYMENT_LINES_BY_DOC_ID, children),
            (locator.LINES_BY_CUSTOMER, full_refresh_customers),
        ),
    )
    documents = impact.united(*(df.selectExpr(*impact.DOCUMENT) for df in affected_dfs))
    return materialize(documents, "documents")


def _update_line_facts(
    model: Receivables, feed: ChangeFeed, version: int
) -> list[StagedWrite]:
    store = feed.store
    reversals = model.reversed_documents
    affected = impact.with_reversals(
        _find_affected_documents(model, feed, version), reversals
    )
    documents, input_documents = map(
        KeySet, _materialize_all(affected, impact.with_originals(affected, reversals))
    )
    lookups = [
        (locator.PAYMENTS_BY_DOCUMENT, documents),
        (locator.INVOICES_BY_DOCUMENT, documents),
    ]
    reads = [
        partial(model_of_documents, model, store, input_documents),
        partial(find, store, *lookups),
    ]
    submodel, existing_dfs = run_concurrently(model.spark, reads)

    def stage_table(table: Table, existing_df: DataFrame) -> StagedWrite:
        recomputed_df = table.conform(documents.among(getattr(submodel, table.name)))
        changes = MaterializedSubset.of(difference(existing_df, recomputed_df), table)
        feed.record(
            table, staged_write := apply_changes(store, table, changes), changes
        )
        return staged_write

    tasks = [
        partial(stage_table, *fact)
        for fact in zip(LINE_FACTS.tables, existing_dfs, strict=True)
    ]
    return run_concurrently(model.spark, tasks)


def _update_settled_facts(
    model: Receivables, feed: ChangeFeed, version: int
) -> list[StagedWrite]:
    """Recompute settled facts for changed documents. A line depends only on its own document."""
    changes = _get_changed_lines(feed, version)
    [doc_lines] = find(
        feed.store, (locator.LINES_BY_DOCUMENT, changes.keys(*impact.DOCUMENT))
    )
    lines = MaterializedSubset.of(doc_lines.selectExpr(*_ITEM_COLUMNS), _ITEM_TABLES[0])
    line_keys = lines.rows.select(*LINE_KEY).union(changes.rows.select(*LINE_KEY))
    keys = KeySet(line_keys.selectExpr(f"{LINE_ID} AS line_id"))
    partitions = lines.slices | changes.slices

    def stage_table(table: Table) -> StagedWrite:
        recomputed_df = getattr(allocation, table.name)(lines.rows, model.rules)
        return sync_table(feed.store, table, recomputed_df, keys, within=partitions)

    return run_concurrently(
        model.spark, [partial(stage_table, table) for table in SETTLED_FACTS.tables]
    )


def _get_transfer_edges(model: Receivables, cleared: DataFrame) -> DataFrame:
    """Return the transfer edges from the given cleared lines and all open lines."""
    open_lines = model.clean.latest_open_items.selectExpr(*_ITEM_COLUMNS, "false")
    return bridge.passes(
        cleared.selectExpr(*_ITEM_COLUMNS, "true AS is_cleared").union(open_lines)
    )


def _combine_with_changes(
    existing_df: DataFrame, changes: MaterializedSubset, table: Table
) -> MaterializedSubset:
    """Apply ``changes`` to ``existing_df``, tracking the previous partitions of all the lines."""
    unchanged = changes.keys("line_id").without(existing_df).distinct()
    combined = _union_all(
        unchanged.selectExpr("*", "false AS is_new"), changes.rows.filter("is_new")
    )
    df, partitions, previous_partitions = MaterializedSubset.of(combined, table)
    return MaterializedSubset(
        df.drop("is_new"), partitions, previous_partitions | changes.former_slices
    )


def _find_affected_payments(
    model: Receivables, store: TableStore, changes: list[MaterializedSubset]
) -> MaterializedSubset:
    """Find payments whose links or unapplied reason may change, with the rest of their groups."""
    lines, reversals, payment_changes, invoice_changes = changes
    targets = bridge.with_target_key(invoice_changes.rows)
    groups = targets.filter("target_is_cleared").selectExpr("target_doc", "target_year")
    sources = (
        bridge.with_source_key(payment_changes.rows)
        .selectExpr(*_SOURCE_GROUP_KEY)
        .union(groups)
    )
    funded_lines, incoming_transfers, reversal_payments, group_payments = find(
        store,
        (locator.PAYMENT_LINES_BY_DOC_ID, KeySet(impact.fed_documents(lines.rows))),
        (locator.TRANSFERS_BY_CLEARING_GROUP, KeySet(groups.toDF(*CLEARING_GROUP_KEY))),
        (locator.PAYMENTS_BY_DOCUMENT, reversals.keys(*impact.DOCUMENT)),
        (locator.PAYMENTS_BY_SOURCE, KeySet(sources)),
    )
    edges = (
        _get_transfer_edges(model, funded_lines),
        _get_transfer_edges(model, incoming_transfers),
    )
    children = impact.redirected_children(lines.rows, targets, *edges)
    clearing_docs = KeySet.of(children.union(reversal_payments.select("clearing_doc")))
    [redirected] = find(store, (locator.PAYMENTS_BY_CLEARING_DOC, clearing_docs))
    return _combine_with_changes(
        _union_all(group_payments, reversal_payments, redirected),
        payment_changes,
        tables.PAYMENTS_FACT,
    )


def _build_model_for_payments(
    model: Receivables, store: TableStore, affected_payments: MaterializedSubset
) -> Receivables:
    """Build a model from the given payments and the transfers and invoices reachable from them."""
    children = affected_payments.keys("clearing_doc AS doc_id")
    [child_lines] = find(store, (locator.PAYMENT_LINES_BY_DOC_ID, children))
    child_edges = affected_payments.keys("clearing_doc AS child_doc").among(
        _get_transfer_edges(model, child_lines)
    )
    edges = materialize(child_edges.distinct(), "passes")
    direct_targets = affected_payments.rows.selectExpr(*CLEARING_GROUP_KEY, "true")
    funding_lines, invoices = find(
        store,
        (
            locator.PAYMENT_LINES_BY_CLEARING_DOC,
            KeySet(edges.selectExpr("child_doc AS clearing_doc")),
        ),
        (
            locator.INVOICES_BY_TARGET,
            KeySet(edges.select(*bridge.TARGET_KEY).union(direct_targets)),
        ),
    )
    steps, invoices = _materialize_all(
        bridge.with_funding_doc_count(edges, funding_lines), invoices
    )
    facts = {"payments_fact": affected_payments.rows, "invoices_fact": invoices}
    targets = bridge.invoice_targets(invoices)
    return _model_with_overrides(
        model, **facts, onward_steps=steps, invoice_targets=targets
    )


def _sync_lines(
    store: TableStore,
    table: Table,
    recomputed_df: DataFrame,
    lines: MaterializedSubset,
    changes: MaterializedSubset,
) -> StagedWrite:
    """Upsert rows derived from ``lines``; delete those whose line is gone or now yields no rows."""
    ids = (
        lines.rows.select("line_id")
        .union(changes.rows.select("line_id"))
        .toDF(table.key[0])
    )
    return sync_table(
        store, table, recomputed_df, KeySet(ids), within=lines.former_slices
    )


def _stage_paid_dates(
    model: Receivables,
    store: TableStore,
    rerouted: DataFrame,
    debts: MaterializedSubset,
) -> StagedWrite:
    """Recompute paid dates for changed invoices and invoices whose payment routes changed."""
    targets = KeySet(
        rerouted.select(*bridge.TARGET_KEY).union(bridge.with_target_key(debts.rows))
    )
    existing_invoices, existing_routes = find(
        store,
        (locator.INVOICES_BY_TARGET, targets),
        (locator.ROUTES_BY_TARGET, targets),
    )
    stale_keys = KeySet(
        rerouted.filter("NOT is_new").select(*tables.PAYMENT_ROUTES.key)
    )
    routes = _union_all(
        stale_keys.without(existing_routes), rerouted.filter("is_new").drop("is_new")
    )
    invoices = _combine_with_changes(existing_invoices, debts, tables.INVOICES_FACT)
    submodel = _model_with_overrides(
        model, invoices_fact=invoices.rows, payment_routes=routes
    )
    table = tables.INVOICE_PAID_DATES
    return _sync_lines(store, table, submodel.invoice_paid_dates, invoices, debts)


def _update_payment_links(
    model: Receivables, feed: ChangeFeed, version: int
) -> list[StagedWrite]:
    spark, store = model.spark, feed.store
    reads = [
        partial(fn, feed, version)
        for fn in (_get_changed_lines, _get_changed_reversals)
    ]
    reads += [partial(feed.since, version, (table,)) for table in LINE_FACTS.tables]
    *_, payment_changes, invoice_changes = changes = run_concurrently(spark, reads)
    affected = _find_affected_payments(model, store, changes)
    submodel = _build_model_for_payments(model, store, affected)

    def stage_payment_table(table: Table) -> list[StagedWrite]:
        return [
            _sync_lines(
                store, table, getattr(submodel, table.name), affected, payment_changes
            )
        ]

    def stage_routes_and_paid_dates(table: Table) -> list[StagedWrite]:
        sources = KeySet(
            bridge.with_source_key(affected.rows).union(
                bridge.with_source_key(payment_changes.rows)
            )
        )
        [existing_routes] = find(store, (locator.ROUTES_BY_SOURCE, sources))
        route_changes = MaterializedSubset.of(
            difference(existing_routes, table.conform(submodel.payment_routes)), table
        )
        paid_dates_task = partial(
            _stage_paid_dates, model, store, route_changes.rows, invoice_changes
        )
        return run_concurrently(
            spark,
            [partial(apply_changes, store, table, route_changes), paid_dates_task],
        )

    tasks = [
        partial(stage_routes_and_paid_dates, tables.PAYMENT_ROUTES),
        partial(stage_payment_table, tables.PAYMENT_BRIDGE),
        partial(stage_payment_table, tables.UNAPPLIED_PAYMENTS),
    ]
    return list(chain(*run_concurrently(spark, tasks)))


SETTLED_FACTS = DerivedTableGroup(
    stages=((tables.SETTLED_PAYMENTS, tables.SETTLED_INVOICES),),
    inputs=_ITEM_TABLES,
    catch_up=_update_settled_facts,
)
LINE_FACTS = DerivedTableGroup(
    stages=((tables.PAYMENTS_FACT, tables.INVOICES_FACT),),
    inputs=_ITEM_TABLES
    + _HEADER_TABLES
    + _BANK_LINE_TABLES
    + _CUSTOMER_TABLES
    + _HISTORY_TABLES,
    catch_up=_update_line_facts,
)
PAYMENT_LINKS = DerivedTableGroup(
    stages=(
        (tables.PAYMENT_ROUTES,),
        (tables.PAYMENT_BRIDGE, tables.INVOICE_PAID_DATES, tables.UNAPPLIED_PAYMENTS),
    ),
    inputs=_ITEM_TABLES + _HEADER_TABLES + LINE_FACTS.tables,
    catch_up=_update_payment_links,
)
