"""Source resolution and default reporting periods for the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.dates import MonthRange, first_of_month
from duebook.jobs.log import JobRun
from duebook.jobs.warehouse import load_table
from duebook.plans.model import Receivables
from duebook.sources.extracts import Extracts
from duebook.sources.scratch import scratch_path
from duebook.sources.store import Table, TableStore

# A directory of extracts, or a model with its own as-of date, rules and stored tables.
Source = str | Receivables

# The as-of date for directory sources, and the previous run date that window refreshes start from.
TODAY = date(2026, 9, 4)
PREVIOUS_RUN = date(2026, 8, 6)
# Issue dates of the last three monthly budgets.
ISSUE_DAYS = (date(2026, 7, 6), PREVIOUS_RUN, TODAY)


def resolve_model(spark: SparkSession, source: Source) -> Receivables:
    """Return the model for a source. A directory is read in full, regardless of extract dates."""
    if isinstance(source, Receivables):
        return source
    return Receivables(Extracts(spark, str(source)), TODAY, read_through=date.max)


def last_closed_month(model: Receivables) -> date:
    return first_of_month(model.as_of, -1)


def backtest_months(model: Receivables) -> tuple[MonthRange, MonthRange]:
    """Return the training range (two calendar years) and test range (next year's closed months)."""
    last_month = last_closed_month(model)
    year_start = last_month.replace(month=1)
    return MonthRange(
        first_of_month(year_start, -24), first_of_month(year_start, -1)
    ), MonthRange(year_start, last_month)


def history_years(model: Receivables) -> range:
    return range(model.rules.history_start.year, model.as_of.year + 1)


def scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty temporary store that lasts until the Spark application ends."""
    return TableStore(spark, scratch_path(spark, "store"))


def read_or_load_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Return the model's stored table if available; otherwise load it into a scratch store."""
    model = resolve_model(spark, source)
    if table.name in model.stored:
        return model.stored[table.name]
    return load_table(
        JobRun(scratch_store(spark), "refresh_table"), model.over(model.clean), table
    )
