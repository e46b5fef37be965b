"""Data quality checks that jobs run on their output, and audits of stored tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebook.jobs import tables
from duebook.jobs.log import JobRun
from duebook.operators import quality
from duebook.operators.key_sets import sparse_difference
from duebook.sources.store import Lineage, Table, TableStore

_AMOUNT_COLUMNS = ("amount", "balance")
_TABLES_WITH_OPEN_ROWS = (tables.PAYMENTS_FACT, tables.INVOICES_FACT)

_PAYMENT_CHECK_INPUTS = (
    tables.PAYMENTS_FACT,
    tables.PAYMENT_BRIDGE,
    tables.UNAPPLIED_PAYMENTS,
)
# Empty checkpoint table. Its lineage records the last version that was checked.
_PAYMENT_CHECK = Table("payment_check", columns="line_id STRING")


def audit_tables(store: TableStore, stored_tables: Iterable[Table]) -> DataFrame:
    """Return each table's row count, total amount and, for the two fact tables, open row count."""
    totals = {}
    for table in stored_tables:
        df = store.read(table)
        amount_column = next(
            (name for name in _AMOUNT_COLUMNS if name in df.columns), None
        )
        totals[table.name] = quality.table_totals(
            df, amount_column, table in _TABLES_WITH_OPEN_ROWS
        )
    return quality.union_with_label("table_name", totals)


def audit_changes(store: TableStore, table: Table, version: int) -> DataFrame:
    """Count keys inserted, updated and deleted since ``version``, and current rows, per partition."""
    changes_df = (
        sparse_difference(*store.rewritten_since(table, version))
        .groupBy(table.slice_column(), *table.key)
        .agg(
            expr("bool_or(is_new) AS is_there"),
            expr("bool_or(NOT is_new) AS was_there"),
        )
        .drop(*table.key)
    )
    current_df = store.read(table).select(table.slice_column())
    return (
        changes_df.unionByName(current_df, allowMissingColumns=True)
        .groupBy("slice")
        .agg(
            expr("count_if(NOT was_there) AS rows_inserted"),
            expr("count_if(was_there AND is_there) AS rows_updated"),
            expr("count_if(NOT is_there) AS rows_deleted"),
            expr("count_if(is_there IS NULL) AS rows_stored"),
        )
    )


def log_payment_invariants(run: JobRun, invariants_df: DataFrame) -> None:
    """Log each check result from the single-row ``payment_invariants`` DataFrame."""
    result = invariants_df.first()
    cash_summary = f"{result.linked_cash} linked and {result.unapplied_cash} unapplied of {result.cash}"
    run.check("cash is conserved", int(not result.is_conserved), cash_summary)
    run.check("payments both linked and unapplied", result.in_both)
    run.check("payments neither linked nor unapplied", result.in_neither)
    run.check("payments to review", result.to_review)
    run.note("documents kept out by mixed money", row_count=result.guard_excluded_docs)


def check_payments(run: JobRun) -> None:
    """Check that every stored payment is in the bridge table or has an unapplied reason.

    A payment, its links and its reason share a partition, so the check reads only the partitions
    rewritten since its last run, and is skipped if there are none.
    """
    store = run.store
    version = store.version(_PAYMENT_CHECK_INPUTS)
    checkpoint = store.origin(_PAYMENT_CHECK)
    changed = (
        store.slices_changed_since(table, checkpoint.version if checkpoint else 0)
        for table in _PAYMENT_CHECK_INPUTS
    )
    if not (partitions := set().union(*changed)):
        run.note(
            "check payments",
            "SKIPPED",
            message="no payment, link or reason has changed",
        )
        return
    payments_df, links_df, reasons_df = (
        store.read(table, partitions) for table in _PAYMENT_CHECK_INPUTS
    )
    ambiguous_docs_df = reasons_df.filter("reason = 'CADENA_AMBIGUA'").select(
        "clearing_doc"
    )
    log_payment_invariants(
        run,
        quality.check_payment_invariants(
            payments_df, links_df, reasons_df, ambiguous_docs_df
        ),
    )
    store.commit(store.draft_unchanged(_PAYMENT_CHECK).built_from(Lineage(version, "")))


def check_paid_invoice_partitions(run: JobRun, paid_invoices_df: DataFrame) -> None:
    """Check that each month's partitions contain every paid invoice exactly once."""
    invalid_months_df = quality.slice_partition_check(paid_invoices_df).filter(
        "NOT is_sound"
    )
    run.check("months whose slices do not add up", invalid_months_df.count())


def check_holidays(run: JobRun, calendar: DataFrame) -> None:
    """Check that the manually maintained holiday list covers every year in the calendar."""
    holiday_counts_df = calendar.groupBy("cal_year").agg(
        expr("count_if(is_holiday) AS holidays")
    )
    run.check(
        "calendar years without holidays",
        holiday_counts_df.filter("holidays = 0").count(),
    )


def note_unreviewed_analysts(run: JobRun, analysts: DataFrame) -> None:
    run.note(
        "unreviewed analysts", row_count=analysts.filter("NOT is_reviewed").count()
    )
