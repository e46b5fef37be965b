"""Streaming queries that replay the archived extracts and return the final sink table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duebook.operators.ledger import CLEARING_COLUMNS
from duebook.plans.model import Receivables
from duebook.queries.defaults import Source, resolve_model, scratch_store
from duebook.sources.extracts import Extracts
from duebook.sources.scratch import scratch_path
from duebook.sources.store import Table
from duebook.streaming import tables
from duebook.streaming.inbox import replay


def _replay_and_read(
    model: Receivables,
    source_name: str,
    start_stream: Callable[..., StreamingQuery],
    sink: Table,
) -> DataFrame:
    spark = model.spark
    inbox = Extracts(spark, scratch_path(spark, "inbox"))
    store = scratch_store(spark)
    replay(
        model.extracts,
        inbox,
        source_name,
        partial(start_stream, inbox, store, model.rules),
    )
    return store.read(sink)


def stream_cleared_items_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleared lines with their latest clearing, upserted per micro-batch."""
    insert_only_columns = ("customer_id", "doc_type", "doc_date", "due_date")
    columns = (*insert_only_columns, *CLEARING_COLUMNS, "line_text", "amount")
    start_stream = partial(tables.stream_cleared_items, columns=columns)
    lines = _replay_and_read(
        resolve_model(spark, source),
        "cleared_items",
        start_stream,
        tables.LIVE_CLEARED_ITEMS,
    )
    return lines.select("line_id", *columns, "first_extract", "last_extract")


def stream_credit_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the version history of each customer's credit terms, updated per micro-batch."""
    model = resolve_model(spark, source)
    return _replay_and_read(
        model, "credit_control", tables.stream_credit_versions, tables.CREDIT_VERSIONS
    )


def stream_bank_daily_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return running inflows and outflows per cash account and day, deduplicating resent lines."""
    model = resolve_model(spark, source)
    return _replay_and_read(
        model, "bank_lines", tables.stream_bank_totals, tables.BANK_DAILY_TOTALS
    )
