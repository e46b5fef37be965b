"""Data quality checks and reconciliations. Findings are returned as rows and never fail a load.

Parquet has no constraints, so these checks also validate primary, unique and foreign keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit

from duebook.functions.dates import truncate_to_month
from duebook.functions.ledger import NET_DEBIT_AMOUNT, IS_CASH_POSTING
from duebook.functions.money import TOTAL_TYPE, share_pct, total
from duebook.functions.parsing import day, has_digits
from duebook.operators.cleaning import (
    IS_CURRENT_RECORD,
    has_well_formed_key,
    is_configured_tenant,
    filter_valid_rows,
)
from duebook.operators.merging import get_latest_per_key
from duebook.operators.skew import skew_join
from duebook.rules import Rules


def union_with_label(
    label_column: str, results: Mapping[str | date, DataFrame]
) -> DataFrame:
    """Union one check's results across tables, with each mapping key in a leading label column."""
    labelled_dfs = [
        df.select(lit(name).alias(label_column), "*") for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def table_totals(
    df: DataFrame, amount_column: str | None = None, count_open: bool = False
) -> DataFrame:
    """Return one row of control totals: row count, sum of ``amount_column`` and open row count."""
    amount_total = total(amount_column) if amount_column else lit(None).cast(TOTAL_TYPE)
    open_rows_sql = "count_if(NOT is_cleared)" if count_open else "bigint(NULL)"
    return df.agg(
        expr("count(*) AS row_count"),
        amount_total.alias("amount_total"),
        expr(f"{open_rows_sql} AS open_rows"),
    )


def rejection_counts(raw: DataFrame, rules: Rules) -> dict[str, Column]:
    """Return aggregates that count rows from other tenants and rows with malformed keys."""
    matches_tenant = is_configured_tenant(rules)
    return {
        "other_tenant_rows": count_if(~matches_tenant),
        "malformed_rows": count_if(matches_tenant & ~has_well_formed_key(raw)),
    }


def rejected_rows(raw: DataFrame, rules: Rules, *group_columns: str) -> DataFrame:
    """Return the row count and ``rejection_counts`` per extract and ``group_columns``."""
    counts = (count.alias(name) for name, count in rejection_counts(raw, rules).items())
    return raw.groupBy(*group_columns, "extract_date").agg(
        expr("count(*) AS row_count"), *counts
    )


def key_violations(raw: DataFrame, key: Sequence[str], rules: Rules) -> DataFrame:
    """Validate each extract of a raw table against its primary key."""
    return (
        rejected_rows(raw, rules, *key)
        .groupBy("extract_date")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("count_if(row_count > 1) AS repeated_keys"),
            expr("sum(row_count - 1) AS surplus_rows"),
            expr("sum(other_tenant_rows) AS other_tenant_rows"),
            expr("sum(malformed_rows) AS malformed_rows"),
            expr(
                "count_if(row_count > other_tenant_rows + malformed_rows) AS usable_keys"
            ),
        )
        .selectExpr("*", "surplus_rows = 0 AND malformed_rows = 0 AS is_clean")
    )


def employee_versions(raw: DataFrame, rules: Rules) -> DataFrame:
    """Convert one extract's employee records to versions. Invalid dates null out ``valid_from``."""
    return (
        filter_valid_rows(raw, rules)
        .distinct()
        .selectExpr(
            "pernr AS employee_id",
            f"{day('endda')} AS valid_to",
            f"CASE WHEN valid_to IS NOT NULL THEN {day('begda')} END AS valid_from",
            f"{IS_CURRENT_RECORD} AS is_current",
        )
    )


def version_violations(versions: DataFrame, member_key: str) -> DataFrame:
    """Count members with overlapping or multiple current versions, which would fan out a join.

    A version with a null ``valid_from``, or one that ends before it starts, never counts as an
    overlap. Versions are pre-aggregated by start date to bound each member's window partition.
    """
    end_date = f"coalesce(valid_to, DATE '{date.max}')"
    member_window = Window.partitionBy(member_key).orderBy("valid_from")
    preceding_window = member_window.rowsBetween(Window.unboundedPreceding, -1)
    is_overlapping = "starting > 1 OR starting = 1 AND valid_from <= covered_until"
    return (
        versions.selectExpr(
            "*", f"CASE WHEN valid_from <= {end_date} THEN {end_date} END AS last_day"
        )
        .groupBy(member_key, "valid_from")
        .agg(
            expr("count(*) AS versions"),
            expr("count_if(is_current) AS current_versions"),
            expr("count(last_day) AS starting"),
            expr("max(last_day) AS last_day"),
        )
        .withColumn("covered_until", F.max("last_day").over(preceding_window))
        .groupBy(member_key)
        .agg(
            expr("sum(versions) AS versions"),
            expr("sum(current_versions) > 1 AS has_several_current"),
            expr(f"bool_or({is_overlapping}) AS has_overlap"),
        )
        .selectExpr(
            "count(*) AS members",
            "coalesce(sum(versions), 0) AS versions",
            "count_if(has_several_current) AS several_current",
            "count_if(has_overlap) AS overlapping",
        )
    )


def orphan_keys(
    facts: DataFrame, key: str, dimension: DataFrame, member_key: str
) -> DataFrame:
    """Return foreign ``key`` values missing from the dimension's ``member_key``, with row counts."""
    return (
        facts.filter(f"{key} IS NOT NULL")
        .groupBy(expr(f"{key} AS missing_key"))
        .agg(expr("count(*) AS row_count"))
        .join(
            dimension.selectExpr(f"{member_key} AS missing_key"),
            "missing_key",
            "left_anti",
        )
    )


def ambiguous_customers(status: DataFrame) -> DataFrame:
    """Return customers that are active in more than one sales area within a single extract."""
    return (
        status.filter("status = 'ACTIVO'")
        .groupBy("customer_id")
        .agg(expr("count(*) AS active_areas"))
        .filter("active_areas > 1")
    )


def reconcile_layers(
    raw: DataFrame, key: Sequence[str], clean: DataFrame, rules: Rules
) -> DataFrame:
    """Compare row counts and net debits by posting year: latest raw row per key vs. clean layer."""
    raw_year = "substr(budat, 1, 4)"
    raw_amounts = (
        raw.filter(is_configured_tenant(rules))
        .selectExpr(
            "*",
            f"CASE WHEN {has_digits(raw_year, 4)} THEN try_cast({raw_year} AS INT) END AS year",
            "coalesce(if(shkzg = 'S', dmbtr, -dmbtr), 0) AS net",
        )
        .groupBy(*key)
        .agg(
            expr("nullif(max_by(year, extract_date), 0) AS year"),
            expr("max_by(net, extract_date) AS raw_amount"),
        )
        .drop(*key)
    )
    clean_amounts = clean.selectExpr(
        "year(posting_date) AS year", f"{NET_DEBIT_AMOUNT} AS clean_amount"
    )
    return (
        raw_amounts.unionByName(clean_amounts, allowMissingColumns=True)
        .groupBy("year")
        .agg(
            expr("count(raw_amount) AS raw_rows"),
            expr("count(clean_amount) AS clean_rows"),
            total("raw_amount").alias("raw_net"),
            total("clean_amount").alias("clean_net"),
        )
        .selectExpr(
            "coalesce(lpad(year, 4, '0'), 'NONE') AS posting_year",
            "* EXCEPT (year)",
            "if(raw_rows = clean_rows AND raw_net = clean_net, 'OK', 'DIFIERE') AS verdict",
        )
    )


def open_cleared_overlap(
    open_lines: DataFrame, cleared_lines: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``open_lines`` that appear as cleared in any extract, with the latest reset clearing."""
    clearings = cleared_lines.selectExpr(
        *key,
        "extract_date",
        "clearing_date AS stale_clearing_date",
        "clearing_doc AS stale_clearing_doc",
    )
    return get_latest_per_key(skew_join(clearings, open_lines, key), key).select(
        *open_lines.columns, "stale_clearing_date", "stale_clearing_doc"
    )


def cohort_boundary_effect(
    timing: DataFrame, max_days_early: int = 3, grace_days: int = 16
) -> DataFrame:
    """Measure how much of each ``summarize_allocation_timing`` cohort is due to month boundaries.

    Boundary cases are early payments made at most ``max_days_early`` days ahead, and same-month
    payments made after the grace period.
    """
    is_boundary = f"""CASE cohort
        WHEN 'PAGO_ANTICIPADO' THEN days_to_pay >= -{max_days_early}
        ELSE days_to_pay > {grace_days}
    END IS TRUE"""
    return (
        timing.filter("cohort IN ('PAGO_ANTICIPADO', 'PAGO_A_MES')")
        .groupBy("cohort", expr(f"{is_boundary} AS is_boundary"))
        .agg(expr("sum(pairs) AS row_count"), total("invoice_amount").alias("amount"))
        .withColumn("share_pct", share_pct("amount", "cohort"))
    )


def slice_partition_check(invoices: DataFrame) -> DataFrame:
    """Check per payment month that the four slices cover each invoice once and sum to the total."""
    has_valid_slice = "slice_no BETWEEN 1 AND 4"
    return (
        invoices.filter("paid_date IS NOT NULL")
        .groupBy(truncate_to_month("paid_date"))
        .agg(
            expr("count(*) AS invoices"),
            expr("count(*) - count(DISTINCT line_id) AS repeated"),
            expr(f"count(*) - count_if({has_valid_slice}) AS unclassified"),
            total("amount").alias("amount"),
            total("amount", has_valid_slice).alias("sliced_amount"),
        )
        .selectExpr(
            "*",
            "repeated = 0 AND unclassified = 0 AND amount = sliced_amount AS is_sound",
        )
    )


def _join_link_summary(payments: DataFrame, links: DataFrame) -> DataFrame:
    """Join bridge links to payments, pre-aggregated per payment to avoid double counting cash."""
    link_summary = links.groupBy(expr("payment_id AS line_id")).agg(
        expr("count(*) AS links"), expr("bool_or(link_rule = 'GRUPO') AS is_direct")
    )
    return payments.join(link_summary, "line_id", "left")


def link_coverage(payments: DataFrame, bridge: DataFrame) -> DataFrame:
    """Summarize how much cash the bridge table links to invoices, per clearing year."""
    clearing_period = (
        "coalesce(lpad(year(clearing_date), 4, '0'), 'OPEN') AS clearing_period"
    )
    return (
        _join_link_summary(payments, bridge)
        .groupBy(expr(clearing_period))
        .agg(
            expr("count(*) AS payments"),
            total("amount").alias("cash"),
            expr("count(links) AS linked_payments"),
            total("amount", "links IS NOT NULL").alias("linked_cash"),
            total("amount", "links IS NULL").alias("unapplied_cash"),
            expr("coalesce(sum(links), 0) AS links"),
        )
    )


def payment_invariants(
    payments: DataFrame, links: DataFrame, unapplied: DataFrame, steps: DataFrame
) -> DataFrame:
    """Check that every payment is either linked or has an unapplied reason, but never both.

    Returns one summary row, which also counts the documents left unlinked because their child
    document combines several payments.
    """
    mixed_child_docs = steps.filter(
        "link_rule = 'SEGUNDO_SALTO' AND feeders > 1"
    ).select("child_doc")
    return check_payment_invariants(payments, links, unapplied, mixed_child_docs)


def check_payment_invariants(
    payments: DataFrame,
    links: DataFrame,
    unapplied: DataFrame,
    mixed_child_docs: DataFrame,
) -> DataFrame:
    """Compute ``payment_invariants`` given one column of child documents that combine payments."""
    mixed_flags = mixed_child_docs.toDF("clearing_doc").withColumn(
        "is_mixed", lit(True)
    )
    reasons = unapplied.select("line_id", "reason")
    lines = _join_link_summary(payments, links).join(reasons, "line_id", "left")
    is_linked = "links IS NOT NULL"
    has_reason = "reason IS NOT NULL"
    is_guard_excluded = f"is_mixed AND {IS_CASH_POSTING} AND is_direct IS NOT TRUE"
    total_cash = total("amount")
    linked_cash = total("amount", is_linked)
    unapplied_cash = total("amount", has_reason)
    return skew_join(lines, mixed_flags.distinct(), ["clearing_doc"], "left").agg(
        expr("count(*) AS payments"),
        total_cash.alias("cash"),
        linked_cash.alias("linked_cash"),
        unapplied_cash.alias("unapplied_cash"),
        (linked_cash + unapplied_cash == total_cash).alias("is_conserved"),
        expr(f"count_if({is_linked} AND {has_reason}) AS in_both"),
        expr(f"count_if(NOT ({is_linked} OR {has_reason})) AS in_neither"),
        expr("count_if(reason = 'REVISAR') AS to_review"),
        expr(
            f"count(DISTINCT CASE WHEN {is_guard_excluded} THEN doc_id END) AS guard_excluded_docs"
        ),
    )
