"""Customer payment behaviour metrics: punctuality and paying customer counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg

from duebook.functions.dates import truncate_to_month
from duebook.functions.labels import NO_CHANNEL, band
from duebook.functions.money import safe_divide, total
from duebook.operators.customers import INTERMEDIARY_TYPES, exclude_customer_types
from duebook.operators.versions import validity_periods, join_version_as_of

# Inclusive upper bound on days to pay for each lateness band.
_LATENESS_LIMITS = {
    "EARLY": -1,
    "ON_DUE_DATE": 0,
    "LATE_1_15": 15,
    "LATE_16_30": 30,
    "LATE_31_60": 60,
}

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# 2**14 HyperLogLog registers give distinct counts with a standard error below one percent.
_SKETCH_BITS = 14


def _punctuality_metrics(amount_expr: str) -> list[Column]:
    """Return aggregates for days to pay and on-time share, both weighted by ``amount_expr``."""
    on_time_amount = f"sum(if(days_to_pay <= 0, {amount_expr}, 0))"
    return [
        safe_divide(f"sum(days_to_pay * {amount_expr})", f"sum({amount_expr})").alias(
            "weighted_days"
        ),
        safe_divide(f"coalesce({on_time_amount}, 0)", f"sum({amount_expr})").alias(
            "on_time_share"
        ),
    ]


def _filter_measurable_invoices(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    return exclude_customer_types(
        invoices.filter("days_to_pay IS NOT NULL"), customers, INTERMEDIARY_TYPES
    )


def days_to_pay(
    invoices: DataFrame, customers: DataFrame, commercial: DataFrame
) -> DataFrame:
    """Aggregate punctuality metrics by month paid and channel as of the invoice's posting date."""
    return (
        join_version_as_of(
            _filter_measurable_invoices(invoices, customers),
            validity_periods(commercial, "channel"),
            "posting_date",
        )
        .fillna({"channel": NO_CHANNEL})
        .groupBy(truncate_to_month("paid_date"), "channel")
        .agg(
            expr("count(*) AS invoices"),
            total("amount").alias("amount"),
            expr("avg(days_to_pay) AS mean_days"),
            *_punctuality_metrics("amount"),
        )
    )


def compute_days_to_pay_coverage(
    invoices: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the share of the cleared amount with known days to pay, per clearing month.

    Invoices settled without a traceable payment have no days to pay. For the rest, ``clearing_lag``
    is the number of days by which measuring to the clearing date would overstate the delay.
    """
    measured_amount = "CASE WHEN days_to_pay IS NOT NULL THEN amount END"
    weighted_lag_sum = f"sum(datediff(clearing_date, paid_date) * {measured_amount})"
    return (
        exclude_customer_types(
            invoices.filter("is_cleared"), customers, INTERMEDIARY_TYPES
        )
        .groupBy(truncate_to_month("clearing_date"))
        .agg(
            expr("count(*) AS invoices"),
            total("amount").alias("cleared_amount"),
            total(measured_amount).alias("measured_amount"),
            safe_divide(weighted_lag_sum, f"sum({measured_amount})").alias(
                "clearing_lag"
            ),
        )
        .withColumn("coverage", safe_divide("measured_amount", "cleared_amount"))
    )


def compute_days_to_pay_quantiles(
    invoices: DataFrame, customers: DataFrame
) -> DataFrame:
    """Approximate the monthly p50, p90 and p99 of days to pay using a mergeable sketch."""
    quantiles_expr = (
        f"percentile_approx(days_to_pay, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        _filter_measurable_invoices(invoices, customers)
        .groupBy(truncate_to_month("paid_date"))
        .agg(expr("count(*) AS invoices"), expr(f"{quantiles_expr} AS days"))
        .selectExpr(
            "month_start",
            "invoices",
            "days[0] AS p50",
            "days[1] AS p90",
            "days[2] AS p99",
        )
    )


def compute_delay_distribution(invoices: DataFrame) -> DataFrame:
    """Aggregate paid invoices by month and lateness band."""
    lateness_band = band("days_to_pay", _LATENESS_LIMITS, "LATE_OVER_60")
    return (
        invoices.filter("days_to_pay IS NOT NULL")
        .groupBy(truncate_to_month("paid_date"), lateness_band.alias("band"))
        .agg(expr("count(*) AS invoices"), total("amount").alias("amount"))
    )


def build_customer_payment_profile(
    invoices: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Summarize both paid and open invoices per customer, so that non-payers are included."""
    as_of_literal = f"DATE '{as_of}'"
    is_paid = "is_cleared AND days_to_pay IS NOT NULL"
    is_overdue = f"NOT is_cleared AND due_date < {as_of_literal}"
    profiles = invoices.groupBy("customer_id").agg(
        expr(f"count_if({is_paid}) AS paid_invoices"),
        total("amount", is_paid).alias("paid_amount"),
        *_punctuality_metrics(f"CASE WHEN {is_paid} THEN amount END"),
        total("amount", "is_cleared AND days_to_pay IS NULL").alias(
            "unmeasured_amount"
        ),
        total("amount", "NOT is_cleared").alias("open_amount"),
        total("amount", is_overdue).alias("overdue_amount"),
        expr(
            f"datediff({as_of_literal}, min(due_date) FILTER (WHERE {is_overdue})) AS worst_days"
        ),
    )
    return exclude_customer_types(profiles, customers, INTERMEDIARY_TYPES)


def estimate_paying_customers(
    payments: DataFrame, trailing_months: int = 12
) -> DataFrame:
    """Estimate distinct paying customers per month and over a trailing window.

    One HyperLogLog sketch is built per month, and trailing counts merge the sketches in the window.
    """
    monthly_sketches = (
        payments.filter("doc_date IS NOT NULL AND amount > 0")
        .groupBy(truncate_to_month("doc_date"))
        .agg(
            expr("count(*) AS payments"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("payers"),
        )
    )
    return (
        monthly_sketches.selectExpr(
            "*", f"explode(sequence(0, {trailing_months - 1})) AS age"
        )
        .groupBy(expr("add_months(month_start, age) AS month_start"))
        .agg(
            expr("max(payments) FILTER (WHERE age = 0) AS payments"),
            expr(
                "max(hll_sketch_estimate(payers)) FILTER (WHERE age = 0) AS month_customers"
            ),
            expr("hll_sketch_estimate(hll_union_agg(payers)) AS trailing_customers"),
        )
        .filter("payments IS NOT NULL")
    )
