"""The clean layer, computed directly from the raw extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from duebook.functions.ledger import BANK_LINE_KEY, DOCUMENT_KEY, LINE_ID, LINE_KEY
from duebook.operators import cleaning, ledger
from duebook.operators.key_sets import KeySet, exceeds_broadcast_threshold
from duebook.operators.merging import deduplicate_per_extract
from duebook.plans.base import Plan, view
from duebook.rules import Rules
from duebook.sources.extracts import (
    Extracts,
    first_extract_date,
    latest_extract,
    latest_extract_date,
)


def prune_columns(
    df: DataFrame, required: Sequence[str], requested: Sequence[str]
) -> DataFrame:
    """Select the ``requested`` columns and those ``required`` to merge; all if none is requested."""
    return df.select(*dict.fromkeys([*required, *requested])) if requested else df


class CleanLayer(Plan):
    """Typed tables filtered to in-scope rows. Master data keeps one snapshot per extract.

    History tables are methods that take the non-key columns to select. A merge shuffles entire
    rows, so unused columns are pruned first.
    """

    is_stored = False
    # Keys of lines that are both cleared and open, set when precomputing them saves work.
    reopened_keys: DataFrame | None = None

    def __init__(self, extracts: Extracts, rules: Rules):
        super().__init__(extracts.spark)
        self.rules = rules
        self.extracts = extracts
        self.raw = extracts.read

    def after(self, day: date | None) -> CleanLayer:
        """Return a clean layer restricted to extracts dated after ``day``."""
        return CleanLayer(self.extracts.after(day), self.rules)

    def dates(self, source: str) -> list[date]:
        """Return the extract dates available in this layer for a source table."""
        return self.extracts.dates(source)

    def first_day(self, source: str) -> Column:
        return first_extract_date(self.raw(source))

    @view
    def customer_rows(self) -> DataFrame:
        return cleaning.parse_customers(self.raw("customer_master"), self.rules)

    @view
    def partner_rows(self) -> DataFrame:
        roles = self.raw("partner_roles")
        employees = self.raw("employees")
        return cleaning.parse_partner_roles(roles, employees, self.rules)

    @view
    def credit_rows(self) -> DataFrame:
        return cleaning.parse_credit(self.raw("credit_control"), self.rules)

    @view
    def customers(self) -> DataFrame:
        return deduplicate_per_extract(self.customer_rows, cleaning.CUSTOMER_KEY)

    @view
    def partner_roles(self) -> DataFrame:
        return deduplicate_per_extract(self.partner_rows, cleaning.PARTNER_ROLE_KEY)

    @view
    def credit(self) -> DataFrame:
        return deduplicate_per_extract(self.credit_rows, cleaning.CUSTOMER_KEY)

    @view
    def sales_areas(self) -> DataFrame:
        areas = self.raw("sales_areas")
        routes = self.raw("route_names")
        parsed_df = cleaning.parse_sales_areas(areas, routes, self.rules)
        return deduplicate_per_extract(parsed_df, cleaning.SALES_AREA_KEY)

    @view
    def company_data(self) -> DataFrame:
        parsed_df = cleaning.parse_company_data(self.raw("company_data"), self.rules)
        return deduplicate_per_extract(parsed_df, cleaning.COMPANY_DATA_KEY)

    @view
    def dunning(self) -> DataFrame:
        return cleaning.parse_dunning(self.raw("company_data"), self.rules).distinct()

    @view
    def employees(self) -> DataFrame:
        return cleaning.get_current_employees(self.raw("employees"), self.rules)

    @view
    def open_items(self) -> DataFrame:
        """Return the open lines, deduplicated within each extract."""
        lines = deduplicate_per_extract(
            cleaning.parse_items(self.raw("open_items"), self.rules), LINE_KEY
        )
        return lines.selectExpr(
            "extract_date", f"{LINE_ID} AS line_id", "* EXCEPT (extract_date)"
        )

    @view
    def latest_open_items(self) -> DataFrame:
        """Return the deduplicated open lines from the latest extract."""
        parsed_df = cleaning.parse_items(
            latest_extract(self.raw("open_items")), self.rules
        )
        return parsed_df.dropDuplicates(list(LINE_KEY))

    def cleared_items(self, *columns: str) -> DataFrame:
        return ledger.build_cleared_item_history(
            self.raw("cleared_items"), self.rules, columns
        )

    def cleared_parts(
        self, *columns: str, watched: DataFrame | None = None
    ) -> list[DataFrame]:
        """Return ``cleared_items`` as one or more DataFrames, for callers that read many columns.

        Any cleared lines matching ``watched`` are in the first DataFrame.
        """
        if self.is_stored or not exceeds_broadcast_threshold(
            raw_df := self.raw("cleared_items")
        ):
            return [self.cleared_items(*columns)]
        return ledger.split_item_history(raw_df, self.rules, columns, watched)

    def _header_rows(self, columns: Sequence[str]) -> DataFrame:
        headers = cleaning.parse_doc_headers(self.raw("doc_headers"), self.rules)
        return prune_columns(headers, [*DOCUMENT_KEY, "extract_date"], columns)

    def doc_headers(self, *columns: str) -> DataFrame:
        return ledger.build_header_history(self._header_rows(columns))

    def headers_ever(self, condition: str, *columns: str) -> DataFrame:
        """Return ``doc_headers``, possibly prefiltered by a highly selective ``condition``.

        Documents that do not match the condition in any extract may be omitted.
        """
        if self.is_stored or not exceeds_broadcast_threshold(
            headers := self._header_rows(columns)
        ):
            return self.doc_headers(*columns)
        return ledger.build_header_history(
            KeySet.of(headers.filter(condition).select("doc_id")).among(headers)
        )

    def bank_lines(self, *columns: str) -> DataFrame:
        latest_date = latest_extract_date(self.raw("bank_lines"))
        snapshots = ledger.get_cash_line_snapshots(
            self.raw("bank_lines"), latest_date, self.rules
        )
        required = [
            *BANK_LINE_KEY,
            "is_cleared",
            "open_item_flag",
            "first_extract",
            "last_extract",
        ]
        return ledger.merge_bank_lines(prune_columns(snapshots, required, columns))
