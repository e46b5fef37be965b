"""Data-quality monitors and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.ledger import BANK_LINE_KEY, LINE_KEY
from duebook.jobs import tables
from duebook.jobs.checks import log_payment_invariants
from duebook.jobs.log import JobRun
from duebook.operators import allocation, bridge, cleaning, quality, reconciliation
from duebook.queries.defaults import (
    Source,
    read_or_load_table,
    resolve_model,
    scratch_store,
)
from duebook.sources.extracts import latest_extract
from duebook.sources.schemas import SOURCE_TABLES
from duebook.sources.scope import is_cash_account
from duebook.sources.scratch import materialize


def ambiguous_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monitoring table of customers that are active in more than one sales area."""
    return read_or_load_table(spark, source, tables.AMBIGUOUS_CUSTOMERS)


def cohort_boundary_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the effect of month boundaries on this year's early and same-month cohorts."""
    model = resolve_model(spark, source)
    deposits = model.payments_to_allocate.filter(
        f"paid_date >= DATE '{model.as_of.year}-01-01'"
    )
    timing = allocation.summarize_allocation_timing(
        deposits, model.settled_invoices, model.customers
    )
    return quality.cohort_boundary_effect(timing)


def payment_invariants(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the payment model conserves cash, then log and return the single-row result."""
    payments, routes, unapplied, steps = resolve_model(spark, source).gather(
        "payments", "payment_routes", "unapplied_payments", "onward_steps"
    )
    links = bridge.build_payment_links(payments, routes)
    result = materialize(
        quality.payment_invariants(payments, links, unapplied, steps), "invariants"
    )
    log_payment_invariants(JobRun(scratch_store(spark), "payment_invariants"), result)
    return result


def slice_partition_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check, per month, that every paid invoice is in exactly one collection slice."""
    return quality.slice_partition_check(resolve_model(spark, source).paid_invoices)


def ledger_cash_waterfall(spark: SparkSession, source: Source) -> DataFrame:
    """Break down monthly ledger payment lines into those counted and those each rule excludes."""
    inputs = resolve_model(spark, source).gather(
        "matching_lines", "screened_payments", "payments"
    )
    return reconciliation.ledger_cash_waterfall(*inputs)


def payment_models_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the cash reported by payment application and proration, by month and cause."""
    inputs = resolve_model(spark, source).gather(
        "payments", "allocation_by_cohort", "settled_payments", "settled_groups"
    )
    return reconciliation.payment_models(*inputs)


def layer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile raw and clean row counts and net amounts of cleared lines per posting year."""
    clean = resolve_model(spark, source).clean
    columns = ("posting_date", "side", "amount")
    layers = {
        "cleared_items": (clean.raw("cleared_items"), clean.cleared_items(*columns)),
        "bank_lines": (
            clean.raw("bank_lines")
            .filter("src = 'BSAS'")
            .filter(is_cash_account(clean.rules)),
            clean.bank_lines(*columns).filter("is_cleared"),
        ),
    }
    results = {
        name: quality.reconcile_layers(
            raw_df, SOURCE_TABLES[name].key, clean_df, clean.rules
        )
        for name, (raw_df, clean_df) in layers.items()
    }
    return quality.union_with_label("table_name", results)


def open_cleared_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer and bank lines that are currently open but appear as cleared in any extract."""
    clean = resolve_model(spark, source).clean
    line_columns = ("fiscal_year", "doc_id", "line_no", "amount")
    open_items = clean.latest_open_items.selectExpr(
        "company", "customer_id AS account", *line_columns
    )
    cleared_items = cleaning.parse_items(clean.raw("cleared_items"), clean.rules)
    raw_bank = clean.raw("bank_lines")
    open_bank = cleaning.parse_bank_lines(
        latest_extract(raw_bank).filter("src = 'BSIS'"), clean.rules
    )
    open_bank = open_bank.select("company", "account", *line_columns).distinct()
    cleared_bank = cleaning.parse_bank_lines(
        raw_bank.filter("src = 'BSAS'"), clean.rules
    )
    overlaps = {
        "CUSTOMER": quality.open_cleared_overlap(open_items, cleared_items, LINE_KEY),
        "BANK": quality.open_cleared_overlap(open_bank, cleared_bank, BANK_LINE_KEY),
    }
    return quality.union_with_label("ledger_name", overlaps)


def key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Check every landed extract for duplicate keys, other tenants' rows and malformed keys."""
    model = resolve_model(spark, source)
    results = {
        name: quality.key_violations(model.extracts.read(name), table.key, model.rules)
        for name, table in SOURCE_TABLES.items()
    }
    return quality.union_with_label("table_name", results)


def version_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Check customer and employee histories for multiple current or overlapping versions."""
    model = resolve_model(spark, source)
    employees = quality.employee_versions(
        latest_extract(model.extracts.read("employees")), model.rules
    )
    results = {
        "commercial_history": quality.version_violations(
            model.commercial_history, "customer_id"
        ),
        "credit_history": quality.version_violations(
            model.credit_history, "customer_id"
        ),
        "employees": quality.version_violations(employees, "employee_id"),
    }
    return quality.union_with_label("table_name", results)


def orphan_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer and employee foreign keys in facts or histories that have no dimension row."""
    model = resolve_model(spark, source)
    balances, payments, invoices, commercial, credit = model.gather(
        "aged_balances", "payments", "invoices", "commercial_history", "credit_history"
    )
    customer_ref = (model.customers, "customer_id")
    employee_ref = (model.employee_dimension, "employee_id")
    results = {
        "BALANCE_CUSTOMER": quality.orphan_keys(balances, "customer_id", *customer_ref),
        "PAYMENT_CUSTOMER": quality.orphan_keys(payments, "customer_id", *customer_ref),
        "INVOICE_CUSTOMER": quality.orphan_keys(invoices, "customer_id", *customer_ref),
        "SALESPERSON": quality.orphan_keys(commercial, "salesperson_id", *employee_ref),
        "ANALYST": quality.orphan_keys(credit, "analyst_id", *employee_ref),
    }
    return quality.union_with_label("check_name", results)
