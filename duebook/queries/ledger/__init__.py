"""Queries for the clean ledger: customer lines, payment headers and bank lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.ledger import CLEARING_COLUMNS, with_line_id
from duebook.queries.defaults import Source, resolve_model


def clean_open_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the open lines of each extract, with typed columns and due dates."""
    return resolve_model(spark, source).clean.open_items


def clean_cleared_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per line that was ever cleared, with its latest clearing details."""
    return with_line_id(resolve_model(spark, source).clean.cleared_items())


def clean_doc_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Return one header per payment document, with its latest reversal reference."""
    return (
        resolve_model(spark, source)
        .clean.doc_headers()
        .drop("first_extract", "last_extract")
    )


def clean_bank_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated cash account lines, treating reopened lines as open."""
    return (
        resolve_model(spark, source)
        .clean.bank_lines()
        .drop("first_extract", "last_extract")
    )


def current_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current open and cleared customer lines, treating reset clearings as open."""
    detail_columns = (
        "doc_type",
        "posting_key",
        "side",
        "amount",
        "doc_date",
        "posting_date",
        "due_date",
        "line_text",
        "ref_doc",
        "ref_year",
        "dunning_level",
        *CLEARING_COLUMNS,
    )
    lines = (
        resolve_model(spark, source)
        .ledger("customer_id", *detail_columns)
        .filter("is_current")
    )
    key_columns = ("company", "fiscal_year", "doc_id", "line_no")
    return with_line_id(
        lines.select(*key_columns, "customer_id", "is_cleared", *detail_columns)
    )
