"""The monthly collections budget.

A month's budget is fixed on its cut-off date, a few business days in, as the sum of three terms:

* ``t1``: the open portfolio multiplied by its historical recovery rates;
* ``t2``: cash received before the cut-off;
* ``t3``: cash from invoices not yet billed, estimated as ``k`` times ``t1``.

Only the portfolio scales with the ledger. It is aggregated early, so all downstream steps work
on one row per segment, month or day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from duebook.functions.ageing import BUCKETS, ageing_bucket
from duebook.functions.dates import (
    MonthRange,
    month_index,
    month_index_from_date,
    truncate_to_month,
)
from duebook.functions.labels import NO_ANALYST
from duebook.functions.money import TOTAL_TYPE, safe_divide, total
from duebook.operators.skew import skew_join
from duebook.operators.versions import combined_history, join_version_as_of
from duebook.rules import Rules

SEGMENT_KEY = ("analyst_key", "region_key", "channel", "status")


def get_month_cutoffs(budget_days: DataFrame, months: MonthRange) -> DataFrame:
    """Return one row per month with its ``month_start`` and ``cutoff``."""
    first_days = budget_days.filter("cal_date = month_start").filter(months.covers())
    return first_days.select("month_start", "cutoff")


def build_aged_portfolio(
    invoices: DataFrame, cutoffs: DataFrame, months: MonthRange
) -> DataFrame:
    """Return the invoices open at each cut-off, with the amount collected later that month.

    Each invoice is exploded into only the months in which it was open, at its full amount. Invoices
    with no such month are dropped by a filter that Spark pushes below the joins in ``invoices``.
    """
    first_month = greatest(
        month_index("doc_date") + 1, lit(month_index_from_date(months.first))
    )
    last_month = least(
        month_index("clearing_date"), lit(month_index_from_date(months.last))
    )
    open_months = when(first_month <= last_month, sequence(first_month, last_month))
    # Safe to broadcast: there is one cut-off per month, so ``months`` bounds the row count.
    cutoffs_by_month = broadcast(
        cutoffs.withColumn("month_no", month_index("month_start"))
    )
    is_collected = "paid_date BETWEEN cutoff AND last_day(cutoff)"
    return (
        invoices.filter("doc_date IS NOT NULL AND due_date IS NOT NULL")
        .filter(first_month <= last_month)
        .withColumn("month_no", explode(open_months))
        .join(cutoffs_by_month, "month_no")
        .filter("(clearing_date < cutoff) IS NOT TRUE")
        .select(
            "month_start",
            "line_id",
            "customer_id",
            "cutoff",
            expr("datediff(cutoff, due_date) AS days_overdue"),
            ageing_bucket("cutoff").alias("bucket"),
            "amount",
            expr(f"if({is_collected}, amount, 0) AS collected"),
        )
    )


def assign_portfolio_segments(
    portfolio: DataFrame, commercial: DataFrame, credit: DataFrame
) -> DataFrame:
    """Filter to debt that was in scope on its cut-off and add its segment as of that date."""
    segments = combined_history(
        commercial,
        ["in_scope", "channel", "status", "region_key"],
        credit,
        ["analyst_key"],
    )
    in_scope = (
        segments.filter("in_scope").drop("in_scope").fillna({"analyst_key": NO_ANALYST})
    )
    return join_version_as_of(portfolio, in_scope, "cutoff", "inner")


def with_analyst(df: DataFrame, analysts: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` from the analyst dimension."""
    return skew_join(
        df, analysts.select("analyst_key", *columns), ["analyst_key"], "left"
    )


def aggregate_portfolio_totals(portfolio: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate row count, amount and collections by month, bucket and ``group_cols``."""
    return portfolio.groupBy("month_start", "cutoff", "bucket", *group_cols).agg(
        expr("count(*) AS row_count"),
        total("amount").alias("amount"),
        total("collected").alias("collected"),
    )


def recovery_rates(history: DataFrame, analysts: DataFrame, rules: Rules) -> DataFrame:
    """Compute the share of open debt collected within the month, per bucket and handling type.

    Groups with too little history fall back to the overall rate of their bucket.
    """
    buckets = lit([bucket.bucket for bucket in BUCKETS])
    all_groups = analysts.select("handling", explode(buckets).alias("bucket"))
    group_totals = (
        history.select("bucket", "handling", "row_count", "amount", "collected")
        .unionByName(all_groups, allowMissingColumns=True)
        .groupBy("bucket", "handling")
        .agg(
            expr("coalesce(sum(row_count), 0) AS history_rows"),
            expr("sum(amount) AS amount"),
            expr("sum(collected) AS collected"),
        )
    )
    bucket_window = "OVER (PARTITION BY bucket)"
    is_reliable = col("history_rows") >= rules.min_rate_rows
    bucket_rate = safe_divide(
        f"sum(collected) {bucket_window}", f"sum(amount) {bucket_window}"
    )
    return (
        group_totals.select(
            "bucket",
            "handling",
            "history_rows",
            when(is_reliable, safe_divide("collected", "amount"))
            .otherwise(bucket_rate)
            .alias("rate"),
            when(is_reliable, "SEGMENTO").otherwise("BUCKET").alias("rate_origin"),
            expr(f"sum(history_rows) {bucket_window} AS bucket_rows"),
        )
        .filter("bucket_rows > 0")
        .drop("bucket_rows")
    )


def apply_rates(totals: DataFrame, rates: DataFrame, *join_keys: str) -> DataFrame:
    """Add the rate and ``expected`` collections. Totals with no match in ``rates`` are dropped."""
    return totals.join(rates, list(join_keys)).selectExpr(
        "*", "double(amount) * rate AS expected"
    )


def aggregate_monthly_cash(cutoffs: DataFrame, daily_cash: DataFrame) -> DataFrame:
    """Aggregate ``t2`` and total ``cash`` per month. Each is null if it covers no receipts."""
    return (
        cutoffs.join(
            daily_cash.select(truncate_to_month("doc_date"), "*"), "month_start", "left"
        )
        .groupBy("month_start", "cutoff")
        .agg(
            expr("sum(cash) FILTER (WHERE doc_date < cutoff)")
            .cast(TOTAL_TYPE)
            .alias("t2"),
            F.sum("cash").cast(TOTAL_TYPE).alias("cash"),
        )
    )


def with_in_month_factor(
    monthly_cash: DataFrame, expected: DataFrame, training: MonthRange
) -> DataFrame:
    """Add ``t1`` and ``k``, the residual cash per unit of ``t1`` over the training months."""
    t1 = expected.groupBy("month_start").agg(expr("sum(expected) AS t1"))
    return (
        monthly_cash.join(t1, "month_start", "left")
        .withColumn("training_t1", when(training.covers(), col("t1")))
        .withColumn(
            "k",
            safe_divide(
                "sum(cash - t2 - training_t1) OVER ()", "sum(training_t1) OVER ()"
            ),
        )
        .drop("training_t1")
    )


def with_budget(terms: DataFrame) -> DataFrame:
    """Add ``t3`` and ``budget``, derived from ``t1``, ``t2`` and ``k``."""
    return terms.selectExpr("*", "k * t1 AS t3", "t1 + t2 + t3 AS budget")


def _with_daily_cash(days: DataFrame, daily_cash: DataFrame) -> DataFrame:
    cash = daily_cash.selectExpr("doc_date AS cal_date", "cash")
    return days.join(cash, "cal_date", "left").withColumn(
        "cash", expr("coalesce(cash, 0)")
    )


def daily_cash_profile(budget_days: DataFrame, daily_cash: DataFrame) -> DataFrame:
    """Compute each slot's mean share of monthly business-day cash, skipping months with none."""
    return (
        _with_daily_cash(budget_days.filter("is_business_day"), daily_cash)
        .withColumn(
            "share", safe_divide("cash", "sum(cash) OVER (PARTITION BY month_start)")
        )
        .groupBy("slot")
        .agg(expr("count(share) AS days_used"), expr("avg(share) AS weight"))
    )


def summarize_budget_terms(
    monthly_terms: DataFrame, segments: DataFrame, month: date
) -> DataFrame:
    """Return a single-row summary of the budget for ``month``."""
    summary = segments.groupBy("month_start").agg(
        expr("sum(expected) FILTER (WHERE is_collectable) AS collectable_t1"),
        expr("count(*) AS segments"),
        expr("count_if(rate_origin = 'BUCKET') AS fallback_segments"),
    )
    terms = monthly_terms.filter(col("month_start") == month).withColumn(
        "t2", expr("coalesce(t2, 0)")
    )
    return (
        with_budget(terms.select("month_start", "cutoff", "t1", "t2", "k"))
        .join(summary, "month_start", "left")
        .fillna({"segments": 0, "fallback_segments": 0})
    )


def daily_budget(
    budget_days: DataFrame, terms: DataFrame, profile: DataFrame, daily_cash: DataFrame
) -> DataFrame:
    """Allocate a budget to days: actual cash before the cut-off, then t1 and t3 by weight."""
    days = (
        _with_daily_cash(budget_days, daily_cash)
        .join(terms.selectExpr("month_start", "t1 + t3 AS to_collect"), "month_start")
        .join(profile.select("slot", "weight"), "slot", "left")
    )
    remaining_weight = (
        "sum(if(cal_date >= cutoff, weight, NULL)) OVER (PARTITION BY month_start)"
    )
    amount = f"""CASE
        WHEN cal_date < cutoff THEN double(cash)
        WHEN is_business_day THEN try_divide(to_collect * weight, {remaining_weight})
        ELSE 0D
    END"""
    return days.selectExpr(
        "month_start",
        "cal_date",
        "cutoff",
        "is_business_day",
        "slot",
        "if(cal_date < cutoff, 'OBSERVADO', 'PRONOSTICO') AS origin",
        f"{amount} AS amount",
    )


def compare_budget_to_actual_daily(
    budget: DataFrame, daily_cash: DataFrame
) -> DataFrame:
    """Return each day's budget and actual cash, with month-to-date totals and attainment."""
    mtd_window = "OVER (PARTITION BY month_start ORDER BY cal_date)"
    has_budget = expr("abs(budget_to_date) >= 0.005")
    return (
        _with_daily_cash(budget, daily_cash)
        .selectExpr(
            "cal_date",
            "origin",
            "amount AS budget",
            "cash AS actual",
            f"sum(coalesce(amount, 0)) {mtd_window} AS budget_to_date",
            f"CAST(sum(cash) {mtd_window} AS {TOTAL_TYPE}) AS actual_to_date",
        )
        .withColumn(
            "attainment",
            when(has_budget, safe_divide("actual_to_date", "budget_to_date")),
        )
    )


def compare_budget_to_actual_by_analyst(segments: DataFrame) -> DataFrame:
    """Compare expected and actual collections by the analyst assigned as of the cut-off."""
    return (
        segments.groupBy("analyst_key", "bucket", "is_collectable")
        .agg(
            total("amount").alias("portfolio"),
            expr("sum(expected) AS expected"),
            total("collected").alias("collected"),
        )
        .withColumn("attainment", safe_divide("collected", "expected"))
    )


def build_budget_review(
    issued: DataFrame,
    restated: DataFrame,
    daily: DataFrame,
    daily_cash: DataFrame,
    as_of: date,
) -> DataFrame:
    """Add the restated budget, and budget and cash through ``as_of``, to the ``issued`` terms.

    The error is relative to the budget as issued, and is null until the month is over.
    """

    def aggregate_month_to_date(
        df: DataFrame, date_col: str, agg_expr: Column
    ) -> DataFrame:
        month = trunc(date_col, "month").alias("month_start")
        return df.filter(col(date_col) <= as_of).groupBy(month).agg(agg_expr)

    metric_dfs = (
        restated.selectExpr("month_start", "budget AS restated_budget"),
        aggregate_month_to_date(
            daily, "cal_date", expr("sum(amount) AS budget_to_date")
        ),
        aggregate_month_to_date(daily_cash, "doc_date", total("cash").alias("actual")),
    )
    for metric_df in metric_dfs:
        issued = issued.join(metric_df, "month_start", "left")
    error = when(
        last_day("month_start") <= as_of, 100 * safe_divide("actual - budget", "budget")
    )
    return issued.fillna({"actual": 0}).withColumn("error_pct", error)
