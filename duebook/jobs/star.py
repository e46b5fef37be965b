"""The reporting star schema, published once for SQL clients and refreshed by every later load.

Its three large fact tables are partitioned by clearing month. A load recomputes only the months its
changes can affect, plus the open rows, whose ageing depends on the as-of date. Only partitions with
changed rows are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from duebook.functions.literals import isin_sql
from duebook.functions.money import TOTAL_TYPE, total
from duebook.jobs import locator, tables
from duebook.jobs.catch_up import LINE_FACTS, PAYMENT_LINKS
from duebook.jobs.changes import read_changes_since
from duebook.jobs.locator import find
from duebook.jobs.log import JobRun
from duebook.jobs.updates import get_partitions_for_rows, sync_table
from duebook.operators import bridge, quality, reporting
from duebook.operators.calendars import report_calendar
from duebook.operators.key_sets import KeySet
from duebook.operators.members import ageing_buckets
from duebook.plans import star
from duebook.plans.model import Receivables
from duebook.session import run_concurrently
from duebook.sources.buckets import register_external_table
from duebook.sources.scratch import literal_rows, materialize
from duebook.sources.store import StagedWrite, Lineage, Table, TableStore

# One row per database that has star schema views. A null database means temporary views.
_PUBLICATIONS = Table(
    "star_publications", (), "concat('in-', database)", "database STRING"
)

_FACT_TABLES = LINE_FACTS.tables + PAYMENT_LINKS.tables
_INPUT_TABLES = (
    *_FACT_TABLES,
    *(
        tables.CALENDAR_DIMENSION,
        tables.CUSTOMER_DIMENSION,
        tables.REGION_CHANNEL_MEMBERS,
    ),
    *(tables.ANALYST_DIMENSION, tables.COMMERCIAL_HISTORY, tables.CREDIT_HISTORY),
    *(tables.CLEAN_OPEN_ITEMS, tables.SEGMENT_BUDGET, tables.DAILY_BUDGET),
)
_OPEN_PARTITION = "none"
_PERIOD_EXPR = f"if(slice = '{_OPEN_PARTITION}', 'OPEN', slice) AS period"

# The column summed for each relation's audit total.
_AUDIT_AMOUNT_COLUMNS = {
    "report_collections": "amount",
    "report_invoices": "amount",
    "report_open_credits": "amount",
    "segment_budget": "portfolio",
}
# The category column that each fact table is grouped by in the period audit.
_AUDIT_CATEGORY_COLUMNS = {
    "report_collections": "reason",
    "report_invoices": "bucket",
    "report_open_credits": "credit_kind",
    "payment_trace": "link_rule",
}


def budget_months(store: TableStore) -> list[date]:
    """Return the months for which a budget has been issued."""
    return sorted(map(date.fromisoformat, store.folders(tables.DAILY_BUDGET)))


def _build_calendar(model: Receivables, store: TableStore) -> DataFrame:
    return report_calendar(model.calendar_dimension, budget_months(store), model.as_of)


_RELATION_BUILDERS: dict[str, Callable[[Receivables, TableStore], DataFrame]] = {
    "report_calendar": _build_calendar,
    "customer_dimension": lambda model, _: model.customer_dimension,
    "region_channel_members": lambda model, _: model.region_channel_members,
    "analyst_dimension": lambda model, _: model.analyst_dimension,
    "ageing_buckets": lambda model, _: ageing_buckets(model.spark),
    "report_collections": lambda model, _: star.report_collections(model),
    "report_invoices": lambda model, _: star.report_invoices(model),
    "report_open_credits": lambda model, _: star.report_open_credits(model),
    "payment_trace": lambda model, _: star.payment_trace(model),
    "segment_budget": lambda _, store: store.read_or_empty(tables.SEGMENT_BUDGET),
    "monthly_budget_issue": lambda _, store: store.read_or_empty(tables.DAILY_BUDGET),
}


def star_table(name: str) -> Table:
    return Table(
        f"star_{name}",
        slice_by=tables.CLEARING_MONTH if name in _MONTHLY_BUILDERS else None,
    )


def _find_stale_months(
    store: TableStore, version: int, *input_tables: Table
) -> set[str]:
    return {_OPEN_PARTITION}.union(
        *(store.slices_changed_since(table, version) for table in input_tables)
    )


def _find_expired_months(
    model: Receivables, store: TableStore, name: str, date_column: str
) -> set[str]:
    """Return the months with rows older than the history cutoff. File statistics prune the rest."""
    table = star_table(name)
    cutoff_expr = reporting.history_start_sql(model.as_of, model.rules)
    if cutoff_expr == reporting.history_start_sql(
        store.loaded_through(table), model.rules
    ):
        return set()
    return get_partitions_for_rows(
        table, store.read(table).filter(f"{date_column} < {cutoff_expr}")
    )


def _build_collections(
    model: Receivables, store: TableStore, version: int
) -> tuple[set[str], DataFrame]:
    input_tables = (tables.PAYMENTS_FACT, tables.UNAPPLIED_PAYMENTS)
    months = _find_stale_months(store, version, *input_tables)
    months |= _find_expired_months(model, store, "report_collections", "doc_date")
    outcomes_df = bridge.with_stored_outcomes(
        *(store.read(table, months) for table in input_tables)
    )
    history_dfs = (model.commercial_history, model.credit_history)
    return months, reporting.collections(
        outcomes_df, *history_dfs, model.as_of, model.rules
    )


def _build_invoices(
    model: Receivables, store: TableStore, version: int
) -> tuple[set[str], DataFrame]:
    input_tables = (tables.INVOICES_FACT, tables.INVOICE_PAID_DATES)
    months = _find_stale_months(store, version, *input_tables)
    months |= _find_expired_months(model, store, "report_invoices", "clearing_date")
    invoices_df, paid_dates_df = (store.read(table, months) for table in input_tables)
    joined_df = paid_dates_df.join(
        invoices_df.select("line_id", "posting_date"), "line_id"
    )
    history_dfs = (model.commercial_history, model.credit_history)
    return months, reporting.invoices(joined_df, *history_dfs, model.as_of, model.rules)


def _find_stale_trace_months(store: TableStore, version: int) -> set[str]:
    """Return the months of payments whose invoices changed, or gained or lost other payments."""
    changed_routes_df = read_changes_since(
        store, version, [tables.PAYMENT_ROUTES]
    ).select(*bridge.TARGET_KEY)
    changed_invoices_df = bridge.with_target_key(
        read_changes_since(store, version, [tables.INVOICES_FACT])
    )
    [routes_df] = find(
        store,
        (
            locator.ROUTES_BY_TARGET,
            KeySet.of(changed_routes_df.union(changed_invoices_df)),
        ),
    )
    source_keys_df = materialize(
        routes_df.select(*locator.PAYMENTS_BY_SOURCE.key), "sources"
    )
    return locator.find_partitions_for_keys(
        store, locator.PAYMENTS_BY_SOURCE, source_keys_df
    )


def _build_payment_trace(
    model: Receivables, store: TableStore, version: int
) -> tuple[set[str], DataFrame]:
    months = _find_stale_months(
        store, version, tables.PAYMENTS_FACT, tables.PAYMENT_BRIDGE
    )
    months |= _find_expired_months(model, store, "payment_trace", "clearing_date")
    months |= _find_stale_trace_months(store, version)
    payments_df = store.read(tables.PAYMENTS_FACT, months)
    source_keys = KeySet.of(bridge.with_source_key(payments_df))
    [source_routes_df] = find(store, (locator.ROUTES_BY_SOURCE, source_keys))
    target_keys = KeySet.of(source_routes_df.select(*bridge.TARGET_KEY))
    matched_dfs = find(
        store,
        (locator.ROUTES_BY_TARGET, target_keys),
        (locator.INVOICES_BY_TARGET, target_keys),
    )
    routes_df, invoices_df = (materialize(df, "traced") for df in matched_dfs)
    return months, reporting.payment_trace(
        payments_df, routes_df, invoices_df, model.as_of, model.rules
    )


# Incremental builders for the large fact tables. Each returns the months that may have changed
# since a version, and their recomputed rows.
_MONTHLY_BUILDERS = {
    "report_collections": _build_collections,
    "report_invoices": _build_invoices,
    "payment_trace": _build_payment_trace,
}


def _register_views(store: TableStore, name: str, database: str | None) -> None:
    """Point a relation's views at its current folders. Clients see each view switch atomically."""
    table = star_table(name)
    columns_by_view = {name: ["* EXCEPT (slice)"]}
    if name in _MONTHLY_BUILDERS:
        columns_by_view[f"{name}_by_month"] = ["* EXCEPT (slice)", _PERIOD_EXPR]
    if database is None:
        for view, columns in columns_by_view.items():
            store.read_with_slice(table).selectExpr(*columns).createOrReplaceTempView(
                view
            )
        return
    folders = store.slices_by_folder(table)
    external_table = f"{database}.{name}_folders"
    register_external_table(
        store.root, external_table, store.read(table).schema, folders
    )
    current_rows_sql = f"SELECT * EXCEPT (folder) FROM {external_table} WHERE {isin_sql('folder', folders)}"
    for view, columns in columns_by_view.items():
        view_sql = f"SELECT {', '.join(columns)} FROM ({current_rows_sql})"
        store.spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {view_sql}")


def _list_published_databases(store: TableStore) -> list[str | None]:
    return [
        name[3:] if name.startswith("in-") else None
        for name in store.folders(_PUBLICATIONS)
    ]


def keep_current(run: JobRun, model: Receivables) -> None:
    """Refresh the star schema from the model in a single commit. Do nothing if it is unpublished.

    Fact tables are fully rebuilt only when their lineage does not allow an incremental refresh.
    """
    store = run.store
    if not store.exists(_PUBLICATIONS):
        return
    uses_stored_facts = all(table.name in model.stored for table in _FACT_TABLES)
    lineage = Lineage(store.version(_INPUT_TABLES), model.rules.digest())
    calendar_table = star_table("report_calendar")
    last_lineage = store.origin(calendar_table)
    last_as_of = store.loaded_through(calendar_table)
    is_incremental = (
        uses_stored_facts
        and last_lineage
        and last_lineage.rules == lineage.rules
        and last_as_of <= model.as_of
    )

    def stage_relation(name: str) -> StagedWrite:
        if is_incremental and name in _MONTHLY_BUILDERS:
            months, df = _MONTHLY_BUILDERS[name](model, store, last_lineage.version)
        else:
            months = None
            df = _RELATION_BUILDERS[name](model, store)
        staged_write = sync_table(
            store, star_table(name), df, loaded_through=model.as_of, within=months
        )
        return staged_write.built_from(lineage) if uses_stored_facts else staged_write

    with run.step("reporting star") as step:
        if (
            is_incremental
            and model.clean.is_stored
            and (last_lineage, last_as_of) == (lineage, model.as_of)
        ):
            step.skip("no input has changed")
        else:
            step.commit(
                *run_concurrently(
                    store.spark,
                    [partial(stage_relation, name) for name in _RELATION_BUILDERS],
                )
            )
        for database in _list_published_databases(store):
            if database:
                store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            view_tasks = [
                partial(_register_views, store, name, database)
                for name in _RELATION_BUILDERS
            ]
            run_concurrently(store.spark, view_tasks)


def _uses_in_memory_catalog(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation") == "in-memory"


def read_published_relations(store: TableStore) -> dict[str, DataFrame]:
    """Read the current version of each relation in the star schema."""
    return {name: store.read(star_table(name)) for name in _RELATION_BUILDERS}


def publish_star(
    model: Receivables, store: TableStore, database: str | None = None
) -> dict[str, DataFrame]:
    """Store the star schema's eleven relations and expose each as a view that later loads refresh.

    Views are named after their relations. They are temporary by default, or permanent views in
    ``database`` of the session's catalog, which is created if needed. Each large fact table also
    gets a ``<name>_by_month`` view with an extra ``period`` column for partition pruning. Only
    stored budgets are included.
    """
    spark = model.spark
    run = JobRun(store, "publish_star")
    with run.step(_PUBLICATIONS.name) as step:
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            if _uses_in_memory_catalog(spark):
                step.status = "WARNING"
                step.message = (
                    "the catalog is in memory; afterwards, query the star_* tables"
                )
        database_rows = [
            (name,) for name in {database, *_list_published_databases(store)}
        ]
        step.commit(
            store.draft(
                _PUBLICATIONS, literal_rows(spark, database_rows, _PUBLICATIONS.columns)
            )
        )
    keep_current(run, model)
    return read_published_relations(store)


def audit_star(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return each published relation's row count and, where applicable, its total amount."""
    totals = {
        name: quality.table_totals(df, _AUDIT_AMOUNT_COLUMNS.get(name)).drop(
            "open_rows"
        )
        for name, df in relations.items()
    }
    return quality.union_with_label("relation_name", totals)


def audit_periods(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts and total amounts for the four fact tables, by clearing month and category."""

    def aggregate_totals(name: str, category_column: str) -> DataFrame:
        df = relations[name]
        month_expr = tables.CLEARING_MONTH if "clearing_date" in df.columns else "NULL"
        amount_total = (
            total("amount")
            if name in _AUDIT_AMOUNT_COLUMNS
            else lit(None).cast(TOTAL_TYPE)
        )
        return df.groupBy(
            expr(f"coalesce({month_expr}, 'OPEN') AS period"),
            expr(f"coalesce({category_column}, 'NONE') AS category"),
        ).agg(expr("count(*) AS row_count"), amount_total.alias("amount_total"))

    audits = {
        name: aggregate_totals(name, category_column)
        for name, category_column in _AUDIT_CATEGORY_COLUMNS.items()
    }
    return quality.union_with_label("relation_name", audits)
