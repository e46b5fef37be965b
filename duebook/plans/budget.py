"""Plans for the monthly collections budget and the budget model backtest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from duebook.functions.dates import MonthRange, first_of_month, month_index_from_date
from duebook.operators import backtest, breakdown, forecast
from duebook.operators.versions import validity_periods, join_version_as_of
from duebook.plans.base import Plan, shared, view
from duebook.plans.model import Receivables


def portfolio_at_cutoffs(
    model: Receivables, cutoffs: DataFrame, months: MonthRange
) -> DataFrame:
    """Return the in-scope invoices open at each cut-off, with their segment as of that date."""
    invoices, commercial_history, credit_history = model.gather(
        "paid_invoices", "commercial_history", "credit_history"
    )
    aged_portfolio = forecast.build_aged_portfolio(invoices, cutoffs, months)
    return forecast.assign_portfolio_segments(
        aged_portfolio, commercial_history, credit_history
    )


class Budget(Plan):
    """Collections budget for ``month``, calibrated on the preceding months.

    ``cutoff`` overrides the calendar's cut-off date for the budget month only.
    """

    def __init__(self, model: Receivables, month: date, cutoff: date | None = None):
        super().__init__(model.spark)
        self.model = model
        self.month = first_of_month(month)
        self.cutoff = cutoff
        calibration_start = first_of_month(month, -model.rules.calibration_months)
        self.calibration = MonthRange(calibration_start, first_of_month(month, -1))
        self._months = MonthRange(calibration_start, self.month)
        self._is_budget_month = col("month_start") == self.month

    @view
    def days(self) -> DataFrame:
        """Return the budget calendar for the calibration months and the budget month."""
        calendar_days = self.model.budget_calendar.filter(self._months.covers())
        if self.cutoff is None:
            return calendar_days
        cutoff = when(self._is_budget_month, self.cutoff).otherwise(col("cutoff"))
        return calendar_days.withColumn("cutoff", cutoff)

    @view
    def cutoffs(self) -> DataFrame:
        return forecast.get_month_cutoffs(self.days, self._months)

    @shared
    def daily_cash(self) -> DataFrame:
        collections = breakdown.aggregate_daily_collections(
            *self.model.gather("payments", "commercial_history")
        )
        return collections.select("doc_date", "cash")

    @shared
    def totals(self) -> DataFrame:
        """Aggregate the portfolio by month, bucket and segment, the grain the model needs."""
        portfolio = portfolio_at_cutoffs(self.model, self.cutoffs, self._months)
        totals = forecast.aggregate_portfolio_totals(portfolio, *forecast.SEGMENT_KEY)
        analysts = self.model.analyst_dimension
        return forecast.with_analyst(totals, analysts, "handling", "is_collectable")

    @view
    def recovery_rates(self) -> DataFrame:
        calibration_totals = self.totals.filter(self.calibration.covers())
        return forecast.recovery_rates(
            calibration_totals, self.model.analyst_dimension, self.model.rules
        )

    @view
    def expected(self) -> DataFrame:
        return forecast.apply_rates(
            self.totals, self.recovery_rates, "bucket", "handling"
        )

    @view
    def segments(self) -> DataFrame:
        return self.expected.filter(self._is_budget_month)

    @view
    def segment_budget(self) -> DataFrame:
        return self.segments.selectExpr(
            "month_start",
            "cutoff",
            "bucket",
            *forecast.SEGMENT_KEY,
            "amount AS portfolio",
            "rate",
            "rate_origin",
            "expected",
        )

    @view
    def monthly_terms(self) -> DataFrame:
        """Compute t1, t2, cash and k for the calibration months and the budget month."""
        expected, daily_cash = self.gather("expected", "daily_cash")
        monthly_cash = forecast.aggregate_monthly_cash(self.cutoffs, daily_cash)
        return forecast.with_in_month_factor(monthly_cash, expected, self.calibration)

    @view
    def in_month_factor(self) -> DataFrame:
        calibration_terms = self.monthly_terms.filter(self.calibration.covers())
        return calibration_terms.select("month_start", "t1", "t2", "cash", "k")

    @view
    def daily_cash_profile(self) -> DataFrame:
        calendar_days, daily_cash = self.gather("days", "daily_cash")
        return forecast.daily_cash_profile(
            calendar_days.filter(self.calibration.covers()), daily_cash
        )

    @shared
    def terms(self) -> DataFrame:
        return forecast.summarize_budget_terms(
            self.monthly_terms, self.segments, self.month
        )

    @view
    def daily_budget(self) -> DataFrame:
        terms, profile = self.gather("terms", "daily_cash_profile")
        budget_days = self.days.filter(self._is_budget_month)
        return forecast.daily_budget(budget_days, terms, profile, self.daily_cash)


class Backtest(Plan):
    """Fit the budget model on the ``training`` months and evaluate it on the later ``test`` months.

    Includes every customer in the in-scope channels, regardless of status, and all cash.
    """

    def __init__(self, model: Receivables, training: MonthRange, test: MonthRange):
        super().__init__(model.spark)
        self.model = model
        self.training = training
        self.test = test
        self._months = MonthRange(training.first, test.last)

    @view
    def cutoffs(self) -> DataFrame:
        return forecast.get_month_cutoffs(self.model.budget_calendar, self._months)

    @shared
    def totals(self) -> DataFrame:
        invoices, commercial_history = self.model.gather(
            "paid_invoices", "commercial_history"
        )
        in_scope_versions = commercial_history.filter(
            col("channel").isin(*self.model.rules.scope_channels)
        )
        aged_portfolio = forecast.build_aged_portfolio(
            invoices, self.cutoffs, self._months
        )
        return forecast.aggregate_portfolio_totals(
            join_version_as_of(
                aged_portfolio,
                validity_periods(in_scope_versions),
                "cutoff",
                "left_semi",
            )
        )

    @shared
    def cash(self) -> DataFrame:
        daily_cash = self.model.payments.groupBy("doc_date").agg(
            expr("sum(amount) AS cash")
        )
        return forecast.aggregate_monthly_cash(self.cutoffs, daily_cash)

    @view
    def months(self) -> DataFrame:
        """Return the terms, budget, actual cash and error for each test month."""
        return backtest.run_backtest(
            *self.gather("totals", "cash"), self.training, self.test
        )

    @view
    def scores(self) -> DataFrame:
        """Score the model against a fit on the last 12 training months and the manual baseline."""
        totals, cash = self.gather("totals", "cash")
        first_month, last_month = self.training
        last_12_months = MonthRange(
            max(first_month, first_of_month(last_month, -11)), last_month
        )
        results = {"MANUAL": backtest.run_baseline_backtest(totals, cash, self.test)}
        for period in (self.training, last_12_months):
            num_months = (
                month_index_from_date(period.last)
                - month_index_from_date(period.first)
                + 1
            )
            results[f"TRAIN_{num_months}"] = backtest.run_backtest(
                totals, cash, period, self.test
            )
        return backtest.scores(results)
