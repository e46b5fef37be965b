"""Breakdowns and reconciliations of actual monthly collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, desc, expr, row_number, when

from duebook.functions.dates import truncate_to_month
from duebook.functions.labels import NO_ACCOUNT, NO_DATA
from duebook.functions.ledger import NET_DEBIT_AMOUNT, IS_PAYMENT
from duebook.functions.money import TOTAL_TYPE, safe_divide, share_pct, total
from duebook.operators.bridge import (
    APPLIED,
    SOURCE_KEY,
    TARGET_KEY,
    get_target_paid_dates,
    with_source_key,
)
from duebook.operators.customers import with_customer
from duebook.operators.skew import row_number_within_groups, skew_join
from duebook.operators.versions import filter_in_scope_on, join_recorded_version

# The ten line items of the monthly breakdown, in order.
_BREAKDOWN_ITEMS = (
    "slice_1",
    "slice_2",
    "slice_3",
    "slice_4",
    "paid_invoices",
    "unapplied_cash",
    "cash_by_document - paid_invoices - unapplied_cash",
    "cash_by_document",
    "cash_by_clearing",
    "cash_by_posting",
)


def _aggregate_monthly_cash(
    payments: DataFrame, *group_cols: str, day: str = "doc_date"
) -> DataFrame:
    return (
        payments.filter(f"{day} IS NOT NULL")
        .groupBy(truncate_to_month(day), *group_cols)
        .agg(expr("count(*) AS payments"), total("amount").alias("cash"))
    )


def _unpivot_date_basis(payments: DataFrame) -> DataFrame:
    return payments.selectExpr(
        "*",
        "stack(3, 'DOCUMENT', doc_date, 'CLEARING', clearing_date, 'POSTING', posting_date) "
        "AS (date_basis, day)",
    )


def aggregate_daily_collections(
    payments: DataFrame, commercial: DataFrame
) -> DataFrame:
    """Aggregate daily cash from customers who were in scope on the document date."""
    return (
        filter_in_scope_on(payments, commercial, "doc_date")
        .groupBy("doc_date")
        .agg(
            total("amount").alias("cash"),
            expr("count(*) AS payments"),
            expr("count(DISTINCT customer_id) AS customers"),
        )
    )


def aggregate_cash_by_date_basis(payments: DataFrame) -> DataFrame:
    """Aggregate monthly cash by document, clearing and posting date, whose totals differ."""
    return _aggregate_monthly_cash(
        _unpivot_date_basis(payments), "date_basis", day="day"
    )


def aggregate_cash_by_outcome(outcomes: DataFrame) -> DataFrame:
    """Aggregate monthly cash by outcome: applied to an invoice, or the reason it was not."""
    monthly_cash = _aggregate_monthly_cash(outcomes, "outcome")
    return monthly_cash.withColumn("share_pct", share_pct("cash", "month_start"))


def aggregate_unapplied_by_reason(unapplied: DataFrame) -> DataFrame:
    """Aggregate monthly unapplied cash by reason, ranked by descending amount."""
    rank_expr = (
        "row_number() OVER (PARTITION BY month_start ORDER BY cash DESC, reason)"
    )
    return _aggregate_monthly_cash(unapplied, "reason").selectExpr(
        "*", f"{rank_expr} AS rank_no"
    )


def aggregate_unapplied_by_customer(
    outcomes: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate unapplied cash by customer. It tends to be concentrated in a few accounts."""
    is_unapplied = f"outcome != '{APPLIED}'"
    customer_totals = outcomes.groupBy("customer_id").agg(
        expr("count(*) AS payments"),
        total("amount").alias("cash"),
        expr(f"count_if({is_unapplied}) AS unapplied_payments"),
        total("amount", is_unapplied).alias("unapplied_cash"),
    )
    customer_totals = customer_totals.withColumn(
        "unapplied_share", safe_divide("unapplied_cash", "cash")
    )
    return with_customer(customer_totals, customers, "customer_name", "customer_type")


def collection_slices(invoices: DataFrame) -> DataFrame:
    """Aggregate paid invoices at face value by month paid and slice."""
    return (
        invoices.filter("paid_date IS NOT NULL")
        .groupBy(truncate_to_month("paid_date"), "slice_no")
        .agg(
            expr("count(*) AS invoices"),
            expr("count(DISTINCT customer_id) AS customers"),
            total("amount").alias("amount"),
            expr("min(doc_date) AS oldest_doc_date"),
            expr("min(due_date) AS oldest_due_date"),
        )
        .select(
            expr("* EXCEPT (oldest_doc_date, oldest_due_date)"),
            share_pct("amount", "month_start").alias("share_pct"),
            "oldest_doc_date",
            "oldest_due_date",
        )
    )


def build_monthly_cash_breakdown(invoices: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build ten line items per month that reconcile paid invoices to cash.

    Items 1 to 4 are the slices and 5 is their total; 6 is unapplied cash; 7 is the residual,
    such as partial payments; 8 to 10 are cash by document, clearing and posting date.
    """
    paid_invoices = invoices.selectExpr("paid_date AS day", "slice_no", "amount")
    cash = _unpivot_date_basis(outcomes).select(
        "day", "date_basis", "outcome", "amount"
    )
    item_conditions = {
        **{f"slice_{slice_no}": f"slice_no = {slice_no}" for slice_no in (1, 2, 3, 4)},
        "paid_invoices": "slice_no IS NOT NULL",
        "unapplied_cash": f"date_basis = 'DOCUMENT' AND outcome != '{APPLIED}'",
        "cash_by_document": "date_basis = 'DOCUMENT'",
        "cash_by_clearing": "date_basis = 'CLEARING'",
        "cash_by_posting": "date_basis = 'POSTING'",
    }
    item_no = col("position") + 1
    share = when(item_no <= 4, safe_divide("amount", "paid_invoices") * 100).when(
        item_no == 5, 100.0
    )
    return (
        paid_invoices.unionByName(cash, allowMissingColumns=True)
        .filter("day IS NOT NULL")
        .groupBy(truncate_to_month("day"))
        .agg(
            *(
                total("amount", condition).alias(name)
                for name, condition in item_conditions.items()
            )
        )
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(_BREAKDOWN_ITEMS)})) AS (position, amount)",
        )
        .select(
            "month_start",
            item_no.alias("item_no"),
            col("amount").cast(TOTAL_TYPE),
            share.alias("share_pct"),
        )
    )


def get_top_invoices_by_slice(
    invoices: DataFrame, customers: DataFrame, count: int = 100
) -> DataFrame:
    """Return the largest paid invoices per month and slice. Spark applies the limit pre-shuffle."""
    rank_window = Window.partitionBy("month_start", "slice_no").orderBy(
        desc("amount"), "line_id"
    )
    top_invoices = (
        invoices.filter("paid_date IS NOT NULL")
        .select(truncate_to_month("paid_date"), "*")
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(f"rank_no <= {count}")
    )
    return with_customer(top_invoices, customers, "customer_name").select(
        "month_start",
        "slice_no",
        "rank_no",
        "line_id",
        "customer_id",
        "customer_name",
        "doc_date",
        "due_date",
        "paid_date",
        "days_to_pay",
        "amount",
    )


def build_unapplied_worklist(outcomes: DataFrame, customers: DataFrame) -> DataFrame:
    """List unapplied payments, ranked by amount within each month and reason."""
    detail_cols = ("doc_date", "amount", "line_text")
    unapplied = outcomes.filter(
        f"outcome != '{APPLIED}' AND doc_date IS NOT NULL"
    ).select(
        "line_id",
        truncate_to_month("doc_date"),
        expr("outcome AS reason"),
        "customer_id",
        *detail_cols,
    )
    sort_order = [desc("amount"), asc("line_id")]
    ranked = row_number_within_groups(
        unapplied, ["month_start", "reason"], sort_order, "rank_no"
    )
    return with_customer(ranked, customers, "customer_name").select(
        "line_id",
        "month_start",
        "reason",
        "rank_no",
        "customer_id",
        "customer_name",
        *detail_cols,
    )


def aggregate_cash_by_payment_class(
    payments: DataFrame, routes: DataFrame
) -> DataFrame:
    """Aggregate monthly cash by whether a payment's invoices were paid off in that month.

    Class A means all were, B some, C none, and D that the payment has no invoice. An invoice is
    never paid off before any of its payments, so the earliest and latest paid dates are sufficient.
    """
    paid_date_ranges = (
        skew_join(routes, get_target_paid_dates(routes), TARGET_KEY)
        .groupBy(*SOURCE_KEY)
        .agg(expr("min(paid_date) AS first_paid"), expr("max(paid_date) AS last_paid"))
    )
    payment_class_expr = """CASE
        WHEN last_paid IS NULL THEN 'D'
        WHEN last_paid <= last_day(doc_date) THEN 'A'
        WHEN first_paid <= last_day(doc_date) THEN 'B'
        ELSE 'C'
    END"""
    payment_lines = skew_join(
        with_source_key(payments, "doc_date", "amount"),
        paid_date_ranges,
        SOURCE_KEY,
        "left",
    )
    classified_payments = payment_lines.selectExpr(
        "*", f"{payment_class_expr} AS payment_class"
    )
    monthly_cash = _aggregate_monthly_cash(classified_payments, "payment_class")
    return monthly_cash.withColumn("share_pct", share_pct("cash", "month_start"))


def aggregate_collections_by_segment(
    payments: DataFrame, commercial: DataFrame, credit: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate monthly cash by channel, salesperson, collector and customer type, as of each payment."""
    cash = _aggregate_monthly_cash(
        payments, "customer_id", "commercial_version", "credit_version"
    )
    cash = join_recorded_version(
        cash, commercial, "commercial_version", "channel", "salesperson_id"
    )
    cash = join_recorded_version(cash, credit, "credit_version", "collector_id")
    return (
        with_customer(cash, customers, "report_type")
        .selectExpr(
            "*",
            "stack(4, 'CHANNEL', channel, 'SALESPERSON', salesperson_id, 'COLLECTOR', "
            "collector_id, 'CUSTOMER_TYPE', report_type) AS (dimension_name, member_key)",
        )
        .fillna({"member_key": NO_DATA})
        .groupBy("month_start", "dimension_name", "member_key")
        .agg(expr("sum(payments) AS payments"), total("cash").alias("cash"))
    )


def reconcile_bank_cash(bank_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile net bank receipts against ledger payments per cash account and posting month."""
    bank_entries = bank_lines.filter(IS_PAYMENT).selectExpr(
        "posting_date", "account", f"{NET_DEBIT_AMOUNT} AS received"
    )
    ledger_entries = payments.selectExpr(
        "posting_date",
        f"coalesce(cash_account, '{NO_ACCOUNT}') AS account",
        "amount AS counted",
    )
    return (
        bank_entries.unionByName(ledger_entries, allowMissingColumns=True)
        .filter("posting_date IS NOT NULL")
        .groupBy(truncate_to_month("posting_date"), "account")
        .agg(
            expr("count(received) AS bank_rows"),
            total("received").alias("bank_net"),
            expr("count(counted) AS payments"),
            total("counted").alias("cash"),
            total("coalesce(received, -counted)").alias("difference"),
        )
    )
