"""Payment behaviour queries: payment delays and paying customer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import behaviour
from duebook.queries.defaults import Source, resolve_model


def days_to_pay(spark: SparkSession, source: Source) -> DataFrame:
    """Return simple and weighted average days to pay and the on-time rate, by month and channel."""
    inputs = resolve_model(spark, source).gather(
        "paid_invoices", "customers", "commercial_history"
    )
    return behaviour.days_to_pay(*inputs)


def days_to_pay_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days-to-pay metric's coverage of cleared debt and the payment-to-clearing lag."""
    inputs = resolve_model(spark, source).gather("paid_invoices", "customers")
    return behaviour.compute_days_to_pay_coverage(*inputs)


def days_to_pay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of days to pay by month."""
    inputs = resolve_model(spark, source).gather("paid_invoices", "customers")
    return behaviour.compute_days_to_pay_quantiles(*inputs)


def delay_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate paid invoices by month and delay bucket."""
    return behaviour.compute_delay_distribution(
        resolve_model(spark, source).paid_invoices
    )


def customer_payment_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's payment timeliness and outstanding balance."""
    model = resolve_model(spark, source)
    inputs = model.gather("paid_invoices", "customers")
    return behaviour.build_customer_payment_profile(*inputs, model.as_of)


def paying_customers_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct payer count for each month and its trailing 12-month window."""
    return behaviour.estimate_paying_customers(resolve_model(spark, source).payments)
