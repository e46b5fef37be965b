"""Daily refresh of the dimension, fact, bridge and monitoring tables from landed extracts."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from duebook.jobs import checks, star, tables
from duebook.jobs.catch_up import (
    LINE_FACTS,
    PAYMENT_LINKS,
    SETTLED_FACTS,
    DerivedTableGroup,
)
from duebook.jobs.changes import ChangeFeed
from duebook.jobs.clean import (
    LEDGER_SOURCES,
    StoredLedger,
    is_ledger_current,
    load_source,
)
from duebook.jobs.locator import update_locator
from duebook.jobs.log import JobRun
from duebook.jobs.quarantine import gated
from duebook.jobs.strategies import apply_load_strategy, prepare_credit
from duebook.operators.payments import reversed_documents
from duebook.plans.clean import CleanLayer
from duebook.plans.model import Receivables
from duebook.rules import Rules
from duebook.session import run_concurrently
from duebook.sources.extracts import Extracts
from duebook.sources.schemas import SOURCE_TABLES
from duebook.sources.store import Lineage, Table, TableStore

_SOURCE_NAMES = tuple(name for name in SOURCE_TABLES if name != "company_data")

# Data quality checks that run after a table is loaded and log their results.
_POST_LOAD_CHECKS = {
    tables.CALENDAR_DIMENSION: checks.check_holidays,
    tables.ANALYST_DIMENSION: checks.note_unreviewed_analysts,
}

# Tables depend only on earlier stages, so the tables within a stage load concurrently.
_DIMENSION_STAGES = (
    (
        tables.CALENDAR_DIMENSION,
        tables.EMPLOYEE_DIMENSION,
        tables.CUSTOMER_DIMENSION,
        tables.COMMERCIAL_HISTORY,
    ),
    (tables.CREDIT_HISTORY, tables.REGION_CHANNEL_MEMBERS),
    (tables.ANALYST_DIMENSION,),
)
LEDGER_SUMMARIES = (*SETTLED_FACTS.tables, tables.BALANCE_SNAPSHOT)

DIMENSION_TABLES = tuple(chain(*_DIMENSION_STAGES))
FACT_TABLES = (
    *LEDGER_SUMMARIES,
    *LINE_FACTS.tables,
    *PAYMENT_LINKS.tables,
    tables.AMBIGUOUS_CUSTOMERS,
)
WAREHOUSE_TABLES = DIMENSION_TABLES + FACT_TABLES

# All warehouse tables except the internal helper tables.
AUDITED_TABLES = tuple(
    table
    for table in WAREHOUSE_TABLES
    if table not in (tables.PAYMENT_ROUTES, tables.REGION_CHANNEL_MEMBERS)
)


def load_table(
    run: JobRun, model: Receivables, table: Table, origin: Lineage | None = None
) -> DataFrame:
    """Load and return one warehouse table, and point the model at the stored table."""
    store = run.store
    with run.step(table.name) as step:
        if staged_write := apply_load_strategy(model, store, table):
            step.commit(staged_write.built_from(origin) if origin else staged_write)
        else:
            step.skip()
    stored_df = store.read(table)
    model.use_stored(table.name, stored_df)
    if table in _POST_LOAD_CHECKS:
        _POST_LOAD_CHECKS[table](run, stored_df)
    return stored_df


def load_dimensions(run: JobRun, model: Receivables) -> None:
    def load_stages() -> None:
        for stage in _DIMENSION_STAGES:
            run_concurrently(
                model.spark, [partial(load_table, run, model, table) for table in stage]
            )

    run_concurrently(
        model.spark, [load_stages, partial(prepare_credit, model, run.store)]
    )


def _get_common_origin(
    store: TableStore, derivation: DerivedTableGroup, rules: Rules
) -> Lineage | None:
    """Return the lineage shared by all tables in the group, if known and built with ``rules``."""
    lineage, *other_lineages = {store.origin(table) for table in derivation.tables}
    return (
        None
        if other_lineages or lineage is None or lineage.rules != rules.digest()
        else lineage
    )


def load_derivation(
    run: JobRun, model: Receivables, feed: ChangeFeed, derivation: DerivedTableGroup
) -> None:
    """Bring a group of derived tables up to date with their stored inputs.

    Changes are applied incrementally. The tables are fully rebuilt only when they have no usable
    common lineage: on the initial load, after a partial load, or when the rules have changed.
    """
    store = run.store
    current_lineage = Lineage(store.version(derivation.inputs), model.rules.digest())
    if (stored_lineage := _get_common_origin(store, derivation, model.rules)) is None:
        for stage in derivation.stages:
            load_tasks = [
                partial(load_table, run, model, table, current_lineage)
                for table in stage
            ]
            run_concurrently(model.spark, load_tasks)
        return
    with run.step(", ".join(table.name for table in derivation.tables)) as step:
        if stored_lineage == current_lineage:
            step.skip("no input has changed")
        else:
            staged_writes = derivation.catch_up(model, feed, stored_lineage.version)
            step.commit(
                *(
                    staged_write.built_from(current_lineage)
                    for staged_write in staged_writes
                )
            )
    for table in derivation.tables:
        model.use_stored(table.name, store.read(table))


def build_model_for_date(
    extracts: Extracts, store: TableStore, run_date: date, rules: Rules
) -> Receivables:
    if (
        loaded_through := store.loaded_through(tables.CLEAN_CLEARED_ITEMS)
    ) and loaded_through > run_date:
        raise ValueError(
            f"the store is already loaded through {loaded_through}, which is after {run_date}"
        )
    return Receivables(extracts, run_date, rules)


def build_model_from_store(
    extracts: Extracts,
    store: TableStore,
    run_date: date,
    rules: Rules,
    rebuilt: Collection[Table] = (),
) -> Receivables:
    """Build the model for ``run_date`` from the stored tables, except those in ``rebuilt``.

    The stored ledger is used only if it has no pending extracts.
    """
    model = build_model_for_date(extracts, store, run_date, rules)
    if is_ledger_current(model.extracts, store):
        model.clean = StoredLedger(model.extracts, rules, store)
    for table in WAREHOUSE_TABLES:
        if table not in rebuilt and store.exists(table):
            model.use_stored(table.name, store.read(table))
    model.budget_months = star.budget_months(store)
    return model


def refresh_table(
    extracts: Extracts, store: TableStore, run_date: date, rules: Rules, table: Table
) -> DataFrame:
    """Refresh a single warehouse table, using stored inputs where available."""
    model = build_model_from_store(extracts, store, run_date, rules, rebuilt=[table])
    run = JobRun(store, "refresh_table")
    refreshed_df = load_table(run, model, table)
    star.keep_current(run, model)
    return refreshed_df


def use_stored_reversals(model: Receivables, store: TableStore) -> None:
    """Make the model read only the reversal partitions of the stored document headers."""
    table = tables.CLEAN_DOC_HEADERS
    partitions = [
        name
        for name in store.folders(table)
        if name.startswith(tables.REVERSAL_PARTITION_PREFIX)
    ]
    model.use_stored(
        "reversed_documents", reversed_documents(store.read(table, partitions))
    )


def load_fact_inputs(run: JobRun, model: Receivables) -> None:
    """Validate the extracts, then load the clean ledger and dimensions for the model to read."""
    extracts = gated(model.extracts, run.store)
    rules = model.rules
    model.clean = CleanLayer(extracts, rules)
    ledger_tasks = [
        partial(load_source, run, extracts, name, rules) for name in LEDGER_SOURCES
    ]
    validation_task = partial(extracts.judge, _SOURCE_NAMES)
    run_concurrently(
        model.spark,
        [*ledger_tasks, partial(load_dimensions, run, model), validation_task],
    )
    model.clean = StoredLedger(extracts, rules, run.store)
    use_stored_reversals(model, run.store)


def finalize_load(run: JobRun, model: Receivables) -> None:
    """Check payments and update the locator and any published star schema after a fact load."""
    tasks = (
        checks.check_payments,
        update_locator,
        partial(star.keep_current, model=model),
    )
    run_concurrently(model.spark, [partial(task, run) for task in tasks])


def load_facts(run: JobRun, model: Receivables) -> None:
    """Load facts, then link and monitoring tables, from the stored ledger and dimensions."""
    load = partial(load_table, run, model)
    load_derived = partial(load_derivation, run, model, ChangeFeed(run.store))
    snapshot_task = partial(load, tables.BALANCE_SNAPSHOT)
    fact_tasks = [
        partial(load_derived, LINE_FACTS),
        partial(load_derived, SETTLED_FACTS),
        snapshot_task,
    ]
    if _get_common_origin(run.store, PAYMENT_LINKS, model.rules) is None:
        fact_tasks.append(partial(model.gather, "onward_steps"))
    run_concurrently(model.spark, fact_tasks)
    monitoring_task = partial(load, tables.AMBIGUOUS_CUSTOMERS)
    run_concurrently(
        model.spark,
        [
            partial(load_derived, PAYMENT_LINKS),
            monitoring_task,
            partial(update_locator, run),
        ],
    )
    finalize_load(run, model)


def refresh_model(model: Receivables, store: TableStore) -> None:
    """Persist the clean ledger and all warehouse tables. ``model`` must not have been read yet."""
    run = JobRun(store, "refresh_warehouse")
    load_fact_inputs(run, model)
    load_facts(run, model)


def refresh_warehouse(
    extracts: Extracts, store: TableStore, run_date: date, rules: Rules
) -> None:
    """Incrementally refresh the clean ledger and all warehouse tables through ``run_date``.

    The result matches a full rebuild, but only rows that new extracts can affect are recomputed,
    only their monthly partitions are read, and only changed partitions are rewritten. A failed step
    fails the run but keeps the tables already loaded; rerunning completes the remaining work.
    """
    refresh_model(build_model_for_date(extracts, store, run_date, rules), store)
