"""Open receivables portfolio and ageing queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.ledger import IS_INVOICE
from duebook.jobs import tables
from duebook.operators import portfolio
from duebook.operators.cleaning import parse_items
from duebook.operators.customers import ever_in_scope
from duebook.operators.reporting import open_credit_lines
from duebook.queries.defaults import Source, read_or_load_table, resolve_model


def balance_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return the aged balance per customer and extract date."""
    return read_or_load_table(spark, source, tables.BALANCE_SNAPSHOT)


def open_portfolio(spark: SparkSession, source: Source) -> DataFrame:
    """Return current open items of in-scope customers, with ageing and account owners."""
    model = resolve_model(spark, source)
    dimensions = model.gather("customers", "commercial_history", "credit_history")
    return portfolio.open_portfolio(
        model.clean.latest_open_items, *dimensions, model.as_of
    )


def portfolio_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the change in total balance and ageing between consecutive snapshots."""
    return portfolio.portfolio_trend(resolve_model(spark, source).aged_balances)


def ageing_roll_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Break down balance movement by ageing band: unchanged, rolled forward, closed or new."""
    model = resolve_model(spark, source)
    return portfolio.roll_rates(
        parse_items(model.extracts.read("open_items"), model.rules)
    )


def credit_utilisation(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer credit limit utilisation per analyst and snapshot date."""
    model = resolve_model(spark, source)
    return portfolio.credit_utilisation(model.balance_snapshot, model.credit_history)


def amount_owed(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's current outstanding balance by age, net of open credits."""
    model = resolve_model(spark, source)
    lines = model.clean.latest_open_items
    commercial = model.commercial_history
    invoices = ever_in_scope(lines.filter(IS_INVOICE), commercial)
    return portfolio.amount_owed(
        invoices, open_credit_lines(lines, commercial), model.as_of
    )
