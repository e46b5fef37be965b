"""Collections budget queries for the last closed month: calibration, issuance, backtest, tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.dates import MonthRange
from duebook.jobs.warehouse import refresh_warehouse, build_model_from_store
from duebook.operators import forecast
from duebook.operators.likelihood import fit_likelihood_model
from duebook.plans import budget as plans
from duebook.queries.defaults import (
    ISSUE_DAYS,
    Source,
    backtest_months,
    last_closed_month,
    resolve_model,
    scratch_store,
)
from duebook.sources.scratch import materialize


def _build_budget_plan(spark: SparkSession, source: Source) -> plans.Budget:
    model = resolve_model(spark, source)
    return plans.Budget(model, last_closed_month(model))


def _build_backtest_plan(spark: SparkSession, source: Source) -> plans.Backtest:
    model = resolve_model(spark, source)
    return plans.Backtest(model, *backtest_months(model))


def budget_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return each date with its month's cut-off and, for business days, its slot in the month."""
    return resolve_model(spark, source).budget_calendar


def portfolio_at_cutoffs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the aged open invoices at each past cut-off, with the amount collected that month."""
    model = resolve_model(spark, source)
    training_months, test_months = backtest_months(model)
    months = MonthRange(training_months.first, test_months.last)
    cutoffs = forecast.get_month_cutoffs(model.budget_calendar, months)
    portfolio = plans.portfolio_at_cutoffs(model, cutoffs, months)
    return forecast.with_analyst(
        portfolio, model.analyst_dimension, "handling"
    ).selectExpr("* EXCEPT (amount, collected)", "amount", "collected")


def recovery_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of open debt collected in a month, by ageing bucket and handling type."""
    return _build_budget_plan(spark, source).recovery_rates


def in_month_factor(spark: SparkSession, source: Source) -> DataFrame:
    """Return the calibration months' budget terms and the in-month billing factor k."""
    return _build_budget_plan(spark, source).in_month_factor


def daily_cash_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of monthly cash across business-day slots."""
    return _build_budget_plan(spark, source).daily_cash_profile


def segment_budget(spark: SparkSession, source: Source) -> DataFrame:
    """Return the month's expected collections and recovery rate for each portfolio segment."""
    return _build_budget_plan(spark, source).segment_budget


def budget_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Split the month's budget into portfolio recovery, cash already received and in-month billing."""
    return _build_budget_plan(spark, source).terms


def budget_vs_actual_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Compare actual cash with the budget, daily and month to date."""
    budget = _build_budget_plan(spark, source)
    return forecast.compare_budget_to_actual_daily(
        budget.daily_budget, budget.daily_cash
    )


def budget_vs_actual_by_analyst(spark: SparkSession, source: Source) -> DataFrame:
    """Compare expected and actual portfolio collections by analyst and ageing bucket."""
    return forecast.compare_budget_to_actual_by_analyst(
        _build_budget_plan(spark, source).segments
    )


def budget_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Return the model's budget and error for each out-of-sample month."""
    return _build_backtest_plan(spark, source).months


def backtest_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return error and bias for the model, a shorter training window and the manual baseline."""
    return _build_backtest_plan(spark, source).scores


def collection_likelihood_model(spark: SparkSession, source: Source) -> DataFrame:
    """Score each test month's open invoices with the probability of collection in that month."""
    model = resolve_model(spark, source)
    training_months, test_months = backtest_months(model)
    portfolio = materialize(
        portfolio_at_cutoffs(spark, model).drop(*forecast.SEGMENT_KEY), "portfolio"
    )
    likelihood_model = fit_likelihood_model(portfolio.filter(training_months.covers()))
    return likelihood_model.score(portfolio.filter(test_months.covers())).selectExpr(
        "month_start",
        "line_id",
        "bucket",
        "amount",
        "collected > 0 AS was_collected",
        "likelihood",
    )
