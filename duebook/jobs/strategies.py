"""Load strategies for the warehouse tables.

A strategy takes the model, the store and the table, and returns a staged write, or None if no
extract has landed since the table was last loaded.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from duebook.functions.ledger import IS_PAYMENT
from duebook.jobs import tables
from duebook.jobs.updates import sync_table
from duebook.operators import allocation
from duebook.operators.merging import insert_new_members, upsert_members
from duebook.operators.versions import attach_versions
from duebook.plans.model import Receivables
from duebook.session import run_concurrently
from duebook.sources.store import StagedWrite, Table, TableStore


def _full_refresh(model: Receivables, store: TableStore, table: Table) -> StagedWrite:
    """Recompute the whole table. Suitable for small tables and the initial load of large ones."""
    return sync_table(store, table, getattr(model, table.name))


def _full_refresh_routes(
    model: Receivables, store: TableStore, table: Table
) -> StagedWrite:
    return sync_table(store, table, model.derive_routes())


def _insert_only(model: Receivables, store: TableStore, table: Table) -> StagedWrite:
    members_df = insert_new_members(
        store.read_if_exists(table), getattr(model, table.name), table.key
    )
    return sync_table(store, table, members_df)


def prepare_credit(model: Receivables, store: TableStore) -> None:
    """Precompute the credit history input that does not depend on the commercial history."""
    incremental_model = model.after(store.loaded_through(tables.CREDIT_HISTORY))
    if incremental_model.clean.dates("credit_control"):
        incremental_model.gather("credit_people")


def _upsert_dimension_rows(
    model: Receivables, store: TableStore, table: Table, watermark: date | None
) -> DataFrame:
    incremental_model = model.after(watermark)
    existing_df = store.read(table) if watermark else None
    if table == tables.COMMERCIAL_HISTORY:
        return incremental_model.extend_commercial_history(existing_df)
    if table == tables.CREDIT_HISTORY:
        input_tasks = [
            lambda: model.commercial_history,
            lambda: incremental_model.credit_people,
        ]
        incremental_model.use_stored(
            "commercial_history", run_concurrently(model.spark, input_tasks)[0]
        )
        return incremental_model.extend_credit_history(existing_df)
    return upsert_members(
        existing_df, getattr(incremental_model, table.name), table.key
    )


def _update_dimension(
    source: str, model: Receivables, store: TableStore, table: Table
) -> StagedWrite | None:
    """Incrementally update a dimension from its existing rows and the new extracts of ``source``."""
    watermark = store.loaded_through(table)
    extract_dates = model.clean.after(watermark).dates(source)
    if not extract_dates and store.exists(table):
        return None
    dimension_df = _upsert_dimension_rows(model, store, table, watermark)
    return store.draft(
        table, dimension_df, loaded_through=max(extract_dates, default=None)
    )


def _add_balance_snapshots(
    model: Receivables, store: TableStore, table: Table
) -> StagedWrite | None:
    """Append a balance snapshot for each new extract. A rerun overwrites that day's snapshot."""
    watermark = store.loaded_through(table)
    incremental_model = model.after(
        watermark and min(watermark, model.as_of - timedelta(1))
    )
    extract_dates = incremental_model.clean.dates("open_items")
    if not extract_dates and store.exists(table):
        return None
    history_dfs = model.gather("commercial_history", "credit_history")
    snapshots_df = attach_versions(
        incremental_model.aged_balances, *history_dfs, "snapshot_date"
    )
    new_watermark = max(filter(None, [*extract_dates, watermark]), default=None)
    partitions = [str(extract_date) for extract_date in extract_dates]
    if watermark in extract_dates:
        return sync_table(
            store, table, snapshots_df, loaded_through=new_watermark, within=partitions
        )
    return store.draft(table, snapshots_df, partitions, new_watermark)


def _full_refresh_settled(
    model: Receivables, store: TableStore, table: Table
) -> StagedWrite:
    """Recompute settled invoices or payments, reading only the required ledger columns."""
    if table == tables.SETTLED_INVOICES:
        lines_df = model.clean.cleared_items(*allocation.INVOICE_INPUT_COLUMNS)
        return sync_table(
            store, table, allocation.settled_invoices(lines_df, model.rules)
        )
    lines_df = model.clean.cleared_items(*allocation.PAYMENT_INPUT_COLUMNS).filter(
        IS_PAYMENT
    )
    lines_df = model.merged_once(lines_df, "payment_lines")
    return sync_table(store, table, allocation.settled_payments(lines_df, model.rules))


_LOAD_STRATEGIES: dict[
    Table, Callable[[Receivables, TableStore, Table], StagedWrite | None]
] = {
    tables.EMPLOYEE_DIMENSION: partial(_update_dimension, "employees"),
    tables.CUSTOMER_DIMENSION: partial(_update_dimension, "customer_master"),
    tables.COMMERCIAL_HISTORY: partial(_update_dimension, "sales_areas"),
    tables.CREDIT_HISTORY: partial(_update_dimension, "credit_control"),
    tables.ANALYST_DIMENSION: _insert_only,
    tables.REGION_CHANNEL_MEMBERS: _insert_only,
    tables.SETTLED_PAYMENTS: _full_refresh_settled,
    tables.SETTLED_INVOICES: _full_refresh_settled,
    tables.BALANCE_SNAPSHOT: _add_balance_snapshots,
    tables.PAYMENT_ROUTES: _full_refresh_routes,
}


def apply_load_strategy(
    model: Receivables, store: TableStore, table: Table
) -> StagedWrite | None:
    """Apply the table's load strategy, defaulting to a full refresh."""
    return _LOAD_STRATEGIES.get(table, _full_refresh)(model, store, table)
