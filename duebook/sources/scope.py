"""Row filters for ERP loads. Predicates compare raw strings, so any source can evaluate them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from duebook.functions.dates import rolling_window_start
from duebook.functions.labels import like_any
from duebook.rules import Rules

# Open lines on accounts with open item management. They disappear once cleared, so every extract
# includes all of them.
IS_OPEN_BANK_ITEM = "(src = 'BSIS' AND xopvw = 'X' AND xopvw IS NOT NULL)"


def is_cash_account(rules: Rules) -> Column:
    """Return a predicate for raw bank lines on a gateway or bank account."""
    return like_any(
        "hkont", [f"{rules.gateway_account_prefix}%", f"{rules.bank_account_prefix}%"]
    )


def is_cash_line(rules: Rules) -> Column:
    """Return a predicate for cleared (BSAS) or open (BSIS) raw bank lines on a cash account."""
    return expr("src IN ('BSAS', 'BSIS')") & is_cash_account(rules)


def in_scope(table_name: str, rules: Rules) -> Column:
    """Return a table's scope filter, limiting headers to payments and bank lines to cash accounts."""
    if table_name == "doc_headers":
        return expr("blart = 'DZ'")
    return is_cash_line(rules) if table_name == "bank_lines" else lit(True)


def in_window(table_name: str, day: date) -> Column:
    """Return the rolling-window filter for rows that can still change as of ``day``.

    Tables without a window are always loaded in full.
    """
    window_start = f"'{rolling_window_start(day):%Y%m%d}'"
    cleared_filter = f"augdt >= {window_start}"
    posted_filter = f"budat >= {window_start}"
    bank_filter = (
        f"(src = 'BSAS' AND {cleared_filter}) OR (src = 'BSIS' AND {posted_filter})"
    )
    filters_by_table = {
        "cleared_items": cleared_filter,
        "doc_headers": posted_filter,
        "bank_lines": f"{bank_filter} OR {IS_OPEN_BANK_ITEM}",
    }
    return expr(filters_by_table.get(table_name, "true"))
