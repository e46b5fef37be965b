"""Streaming queries for cleared items, credit versions and daily bank totals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from duebook.functions.ledger import BANK_LINE_KEY, LINE_KEY
from duebook.functions.money import total
from duebook.jobs.clean import merge_cleared_items
from duebook.jobs.tables import CLEARING_YEAR
from duebook.operators import cleaning
from duebook.operators.customers import CREDIT_TERM_COLUMNS
from duebook.operators.merging import upsert_members
from duebook.operators.versions import extend_versions
from duebook.plans.clean import prune_columns
from duebook.rules import Rules
from duebook.sources.extracts import Extracts
from duebook.sources.scope import is_cash_account
from duebook.sources.scratch import materialize
from duebook.sources.store import StagedWrite, Table, TableStore
from duebook.streaming.inbox import read_stream, write_stream

LIVE_CLEARED_ITEMS = Table("live_cleared_items", LINE_KEY, CLEARING_YEAR)
CREDIT_VERSIONS = Table("credit_versions", ("customer_id", "version_no"))
BANK_DAILY_TOTALS = Table("bank_daily_totals", ("account", "posting_date"))


def stream_cleared_items(
    inbox: Extracts,
    store: TableStore,
    rules: Rules,
    every: str | None = None,
    columns: Sequence[str] = (),
) -> StreamingQuery:
    """Upsert cleared items by line key, keeping ``columns`` (all columns by default).

    Stored rows track their first and last extract, so the merge is idempotent and
    order-independent.
    """
    items_df = cleaning.parse_items(read_stream(inbox, "cleared_items"), rules)
    items_df = prune_columns(items_df, [*LINE_KEY, "extract_date"], columns)
    stage_batch = partial(merge_cleared_items, store, LIVE_CLEARED_ITEMS)
    return write_stream(items_df, store, LIVE_CLEARED_ITEMS, stage_batch, every)


def stream_credit_versions(
    inbox: Extracts, store: TableStore, rules: Rules, every: str | None = None
) -> StreamingQuery:
    """Track the history of each customer's credit terms. Extracts must arrive in date order."""
    credit_df = cleaning.parse_credit(read_stream(inbox, "credit_control"), rules)
    snapshots_df = credit_df.selectExpr(
        "customer_id", "extract_date AS valid_from", *CREDIT_TERM_COLUMNS
    )

    def stage_batch(batch_df: DataFrame) -> StagedWrite:
        existing_df = store.read_if_exists(CREDIT_VERSIONS)
        return store.draft(
            CREDIT_VERSIONS,
            extend_versions(existing_df, batch_df.distinct(), CREDIT_TERM_COLUMNS),
        )

    return write_stream(snapshots_df, store, CREDIT_VERSIONS, stage_batch, every)


def bank_daily_totals(raw_df: DataFrame, rules: Rules) -> DataFrame:
    """Sum inflows and outflows per cash account and day, deduplicating resent bank lines."""
    return (
        cleaning.parse_bank_lines(raw_df.filter(is_cash_account(rules)), rules)
        .filter("posting_date IS NOT NULL")
        .select(*BANK_LINE_KEY, "posting_date", "side", "amount")
        .dropDuplicates()
        .groupBy(*BANK_DAILY_TOTALS.key)
        .agg(
            expr("count(*) AS movements"),
            total("if(side = 'S', amount, 0)").alias("money_in"),
            total("if(side = 'S', 0, amount)").alias("money_out"),
        )
    )


def stream_bank_totals(
    inbox: Extracts, store: TableStore, rules: Rules, every: str | None = None
) -> StreamingQuery:
    """Maintain ``bank_daily_totals`` incrementally, deduplicating with Spark's state store.

    Each micro-batch holds the updated totals of the days it changed, so the upsert is idempotent.
    """

    def stage_batch(batch_df: DataFrame) -> StagedWrite:
        updates_df = materialize(batch_df, "changed_totals")
        existing_df = store.read_if_exists(BANK_DAILY_TOTALS)
        merged_df = upsert_members(existing_df, updates_df, BANK_DAILY_TOTALS.key)
        return store.draft(BANK_DAILY_TOTALS, merged_df)

    totals_df = bank_daily_totals(read_stream(inbox, "bank_lines"), rules)
    return write_stream(totals_df, store, BANK_DAILY_TOTALS, stage_batch, every)
