"""Cleaned history of ledger lines, headers and bank lines, and the current view of the ledger.

The merges operate on whichever columns they receive, so callers should select what they need first.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from duebook.functions.ledger import BANK_LINE_KEY, DOCUMENT_KEY, LINE_ID, LINE_KEY
from duebook.operators.cleaning import (
    ITEM_COLUMNS,
    is_configured_tenant,
    get_item_source_columns,
    parse_bank_lines,
    filter_valid_rows,
)
from duebook.operators.key_sets import HashBloomFilter
from duebook.operators.merging import to_history_rows, merge_history
from duebook.rules import Rules
from duebook.sources.scope import is_cash_line

CLEARING_COLUMNS = ("clearing_date", "clearing_doc", "clearing_year")

# Columns that later extracts can update. All others keep their first-seen value.
ITEM_UPDATE_COLUMNS = (
    *CLEARING_COLUMNS,
    "posting_key",
    "line_text",
    "ref_doc",
    "ref_year",
    "ref_line",
    "amount",
    "doc_amount",
    "terms",
    "dunning_level",
    "last_dunned",
)
HEADER_UPDATE_COLUMNS = (
    "reversal_doc",
    "reversal_year",
    "reversal_reason",
    "reversal_indicator",
    "header_text",
)
_OPEN_BANK_UPDATE_COLUMNS = ("assignment", "reference", "line_text", "last_extract")
_CLEARED_BANK_UPDATE_COLUMNS = (
    *CLEARING_COLUMNS,
    "assignment",
    "line_text",
    "reset_flag",
    "last_extract",
)

# Bank line states, highest precedence first: open on an account whose lines get cleared, open on
# an account whose lines are never cleared, and cleared.
IS_OPEN_ITEM = "(NOT is_cleared AND open_item_flag <=> 'X')"
BANK_PRECEDENCE = (
    f"CASE WHEN {IS_OPEN_ITEM} THEN 1 WHEN NOT is_cleared THEN 2 ELSE 3 END"
)


def with_line_id(lines: DataFrame) -> DataFrame:
    """Prepend ``line_id``, the single-column key of a ledger line."""
    return lines.selectExpr(f"{LINE_ID} AS line_id", "*")


def build_cleared_item_history(
    raw: DataFrame, rules: Rules, columns: Sequence[str] = ()
) -> DataFrame:
    """Return one typed row, with its key and ``columns``, per line cleared in any extract.

    Rows are merged before parsing, so each line is parsed once, and only if it is used downstream.
    Only the key is parsed first, so a later join on it can reuse the partitioning and sort order.
    """
    return _build_item_history(raw, rules, columns, may_repeat=True)


def split_item_history(
    raw: DataFrame,
    rules: Rules,
    columns: Sequence[str],
    watched_keys: DataFrame | None = None,
) -> list[DataFrame]:
    """Return ``build_cleared_item_history`` in two parts, of which only the first is shuffled.

    Lines extracted only once need no merge. Duplicate keys are found by counting key hashes. They
    form the first part, along with the lines in ``watched_keys`` and a few false positives. A hash
    collision is harmless, as it only sends a line through the merge.
    """
    digest = expr(f"xxhash64({', '.join(ITEM_COLUMNS[name] for name in LINE_KEY)})")
    digests = raw.select(digest.alias("digest"))
    if watched_keys is not None:
        digests = digests.union(watched_keys.select(xxhash64(*LINE_KEY)))
    duplicate_digests = (
        digests.groupBy("digest").count().filter("count > 1").select("digest")
    )
    rows_to_merge, unique_rows = HashBloomFilter(duplicate_digests).split(
        raw.filter(is_configured_tenant(rules)), digest
    )
    return [
        _build_item_history(rows_to_merge, rules, columns, may_repeat=True),
        _build_item_history(unique_rows, rules, columns, may_repeat=False),
    ]


def _build_item_history(
    raw: DataFrame, rules: Rules, columns: Sequence[str], may_repeat: bool
) -> DataFrame:
    output_cols = list(
        dict.fromkeys([*LINE_KEY, *columns]) if columns else ITEM_COLUMNS
    )
    parse_exprs = {name: f"{ITEM_COLUMNS[name]} AS {name}" for name in output_cols}
    key_exprs = [parse_exprs.pop(name) for name in LINE_KEY]
    history = to_history_rows(
        filter_valid_rows(raw, rules).selectExpr(
            *key_exprs, *get_item_source_columns(parse_exprs), "extract_date"
        )
    )
    if may_repeat:
        history = merge_history(
            history, LINE_KEY, get_item_source_columns(ITEM_UPDATE_COLUMNS)
        )
    return history.selectExpr(
        *(parse_exprs.get(name, name) for name in output_cols),
        "first_extract",
        "last_extract",
    )


def build_header_history(headers: DataFrame) -> DataFrame:
    """Return one row per payment document, with its latest known reversal link."""
    return merge_history(to_history_rows(headers), DOCUMENT_KEY, HEADER_UPDATE_COLUMNS)


def get_cash_line_snapshots(
    raw: DataFrame, latest_extract_date: date | Column, rules: Rules
) -> DataFrame:
    """Return parsed cash account rows in the history schema, excluding stale open items.

    Every extract lists all open items, so those from earlier extracts are superseded.
    """
    is_relevant = expr(f"NOT {IS_OPEN_ITEM}") | (
        col("extract_date") == latest_extract_date
    )
    return to_history_rows(
        parse_bank_lines(raw.filter(is_cash_line(rules)), rules).filter(is_relevant)
    )


def merge_bank_lines(
    snapshots: DataFrame, key: Sequence[str] = BANK_LINE_KEY
) -> DataFrame:
    """Return one row per bank line, merged from its highest-precedence snapshots.

    An open line therefore overrides the stale cleared copy left behind when a clearing is reset.
    """
    value_cols = [name for name in snapshots.columns if name not in key]
    update_cols = [
        name
        for name in value_cols
        if name in _OPEN_BANK_UPDATE_COLUMNS + _CLEARED_BANK_UPDATE_COLUMNS
    ]

    def first_by_precedence(columns: Sequence[str], tiebreaker: str) -> Column:
        return expr(
            f"min_by(struct({', '.join(columns)}), struct({BANK_PRECEDENCE}, {tiebreaker}))"
        )

    def merged_column_sql(name: str) -> str:
        if_cleared = "latest" if name in _CLEARED_BANK_UPDATE_COLUMNS else "earliest"
        if_open = "latest" if name in _OPEN_BANK_UPDATE_COLUMNS else "earliest"
        return (
            f"if(earliest.is_cleared, {if_cleared}.{name}, {if_open}.{name}) AS {name}"
        )

    return (
        snapshots.groupBy(*key)
        .agg(
            first_by_precedence(value_cols, "first_extract").alias("earliest"),
            first_by_precedence(update_cols, "-unix_date(last_extract)").alias(
                "latest"
            ),
        )
        .selectExpr(
            *(
                name if name in key else merged_column_sql(name)
                for name in snapshots.columns
            )
        )
    )


def combine_ledger(
    cleared: DataFrame,
    open_items: DataFrame,
    rules: Rules,
    overlap: DataFrame | None = None,
) -> DataFrame:
    """Union the cleared history with today's open lines, adding ``is_cleared`` and ``is_current``.

    The current rows form today's ledger, with one row per line. A cleared line is not current if it
    was reopened, meaning its clearing was reset, or if it predates the warehouse.
    ``overlap`` optionally supplies the precomputed keys that are both cleared and open.
    """
    keys = (open_items if overlap is None else overlap).select(*LINE_KEY)
    reopened = keys.distinct().selectExpr("*", "true AS is_reopened")
    is_current = (
        f"is_reopened IS NULL AND clearing_date >= DATE '{rules.history_start}'"
    )
    cleared_side = cleared.join(reopened, list(LINE_KEY), "left").selectExpr(
        *cleared.columns, "true AS is_cleared", f"({is_current}) IS TRUE AS is_current"
    )
    open_side = open_items.drop(*CLEARING_COLUMNS).selectExpr(
        "*", "false AS is_cleared", "true AS is_current"
    )
    return cleared_side.unionByName(open_side, allowMissingColumns=True)
