"""Out-of-sample backtesting of the budget model."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from duebook.functions.dates import MonthRange
from duebook.functions.money import safe_divide
from duebook.operators.forecast import apply_rates, with_budget, with_in_month_factor


def _with_error_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("error_pct", safe_divide("cash - budget", "budget") * 100)


def run_backtest(
    totals: DataFrame, cash: DataFrame, training: MonthRange, test: MonthRange
) -> DataFrame:
    """Fit per-bucket rates and the factor ``k`` on the training months, then budget each test month."""
    rates = (
        totals.filter(training.covers())
        .groupBy("bucket")
        .agg(safe_divide("sum(collected)", "sum(amount)").alias("rate"))
    )
    budget_terms = with_in_month_factor(
        cash, apply_rates(totals, rates, "bucket"), training
    )
    return _with_error_pct(with_budget(budget_terms.filter(test.covers()))).selectExpr(
        "month_start", "t1", "t2", "t3", "budget", "cash AS actual", "error_pct"
    )


def run_baseline_backtest(
    totals: DataFrame, cash: DataFrame, test: MonthRange
) -> DataFrame:
    """Backtest the naive baseline, which assumes everything due by month end is collected."""
    due_totals = (
        totals.filter("bucket != 'A2'")
        .groupBy("month_start")
        .agg(expr("sum(amount) AS budget"))
    )
    return _with_error_pct(
        cash.filter(test.covers()).join(due_totals, "month_start", "left")
    )


def scores(backtests: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the mean absolute percentage error and bias of each named backtest."""
    error_dfs = [
        df.select(lit(name).alias("model_name"), "error_pct")
        for name, df in backtests.items()
    ]
    return (
        reduce(DataFrame.unionByName, error_dfs)
        .groupBy("model_name")
        .agg(
            expr("count(error_pct) AS months_scored"),
            expr("avg(abs(error_pct)) AS mean_abs_error_pct"),
            expr("avg(error_pct) AS bias_pct"),
        )
    )
