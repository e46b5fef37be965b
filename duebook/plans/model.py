"""The warehouse model: dimensions, facts and the two payment-to-invoice matching methods."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from duebook.functions.dates import add_months
from duebook.functions.ledger import (
    IS_COUNTER_PAYMENT,
    IS_INVOICE,
    IS_PAYMENT,
    LINE_KEY,
)
from duebook.operators import (
    allocation,
    bridge,
    calendars,
    customers,
    members,
    payments,
    portfolio,
    quality,
)
from duebook.operators.ledger import CLEARING_COLUMNS, combine_ledger, with_line_id
from duebook.operators.versions import attach_versions
from duebook.plans.base import Plan, shared, view
from duebook.plans.clean import CleanLayer
from duebook.rules import Rules
from duebook.sources.extracts import Extracts, filter_by_extract_date
from duebook.sources.scratch import materialize_compressed

# Non-key ledger columns used by the matching rules.
MATCHING_COLUMNS = (
    "customer_id",
    "doc_type",
    "posting_key",
    "side",
    "amount",
    "doc_date",
    "posting_date",
    "due_date",
    "line_text",
    *CLEARING_COLUMNS,
)

# Maps a stored table to the intermediate table it can replace, because it has all of its columns.
_TABLE_SUBSTITUTES = {
    "customer_dimension": "customers",
    "payments_fact": "payments",
    "invoices_fact": "invoices",
}


def _materialize_lines(lines: DataFrame, label: str) -> DataFrame:
    """Materialize lines without ``line_id``, the largest column, then rederive it from the key."""
    return with_line_id(materialize_compressed(lines.drop("line_id"), label))


class Receivables(Plan):
    """The receivables warehouse as of a given date.

    Every table is derived from the extracts unless it was registered with ``use_stored``. The
    model reads extracts up to ``as_of``, or up to ``read_through`` if provided.
    """

    def __init__(
        self,
        extracts: Extracts,
        as_of: date,
        rules: Rules | None = None,
        read_through: date | None = None,
    ):
        super().__init__(extracts.spark)
        self.extracts = extracts.through(read_through or as_of)
        self.as_of = as_of
        self.rules = rules or Rules()
        self.clean = CleanLayer(self.extracts, self.rules)
        self.stored: dict[str, DataFrame] = {}
        self._later: dict[date | None, Receivables] = {}
        # Months with an issued budget. Only set when the model is loaded from a store.
        self.budget_months: list[date] | None = None

    def over(self, clean: CleanLayer) -> Receivables:
        """Return a model with the same date and rules that derives every table from ``clean``."""
        model = Receivables(clean.extracts, self.as_of, self.rules, date.max)
        model.clean = clean
        return model

    def after(self, day: date | None) -> Receivables:
        """Return a model restricted to extracts dated after ``day``, cached per date."""
        return self._later.setdefault(day, self.over(self.clean.after(day)))

    def use_stored(self, name: str, df: DataFrame) -> None:
        """Register ``df`` as the table ``name``. Tables that are already built are unaffected."""
        self.stored[name] = df
        setattr(self, name, df)
        if name in _TABLE_SUBSTITUTES:
            setattr(self, _TABLE_SUBSTITUTES[name], df)

    # Dimensions

    @view
    def calendar_dimension(self) -> DataFrame:
        end_date = add_months(self.as_of, 12)
        return calendars.calendar(
            self.extracts.holidays(), self.rules.history_start, end_date
        )

    @view
    def budget_calendar(self) -> DataFrame:
        return calendars.budget_calendar(self.calendar_dimension, self.rules)

    @view
    def employee_dimension(self) -> DataFrame:
        return members.get_latest_employees(self.clean.employees)

    @view
    def customer_dimension(self) -> DataFrame:
        clean = self.clean
        return customers.classify_customers(
            clean.customer_rows, clean.credit_rows, self.rules
        )

    @shared
    def customers(self) -> DataFrame:
        """Select the customer dimension columns used in lookups from fact tables."""
        return self.customer_dimension.select(
            "customer_id", "customer_name", "tax_id", "customer_type", "report_type"
        )

    @view
    def customer_channel_status(self) -> DataFrame:
        clean = self.clean
        return customers.build_channel_status(
            clean.sales_areas, clean.partner_rows, clean.customer_rows, self.rules
        )

    @view
    def ambiguous_customers(self) -> DataFrame:
        latest_date = max(self.clean.dates("sales_areas"), default=self.as_of)
        return quality.ambiguous_customers(
            filter_by_extract_date(self.customer_channel_status, latest_date)
        )

    def _backdated_extract(
        self, source: str, stored_history: DataFrame | None
    ) -> Column:
        """Return the extract date to backdate: the earliest on an initial load, otherwise null."""
        return self.clean.first_day(source) if stored_history is None else lit(None)

    def extend_commercial_history(self, stored_history: DataFrame | None) -> DataFrame:
        """Extend the stored commercial history with versions from this model's extracts."""
        backdated_extract = self._backdated_extract("sales_areas", stored_history)
        return customers.commercial_history(
            stored_history, self.customer_channel_status, backdated_extract, self.rules
        )

    def extend_credit_history(self, stored_history: DataFrame | None) -> DataFrame:
        """Extend the stored credit history with versions from this model's extracts."""
        backdated_extract = self._backdated_extract("credit_control", stored_history)
        inputs = self.gather("credit_people", "commercial_history")
        return customers.credit_history(
            stored_history, self.clean.credit, *inputs, backdated_extract, self.rules
        )

    @shared
    def credit_people(self) -> DataFrame:
        return customers.get_primary_partners(
            self.clean.partner_rows, "analyst", "collector"
        )

    @shared
    def commercial_history(self) -> DataFrame:
        return self.extend_commercial_history(None)

    @shared
    def credit_history(self) -> DataFrame:
        return self.extend_credit_history(None)

    @shared
    def analyst_dimension(self) -> DataFrame:
        return members.build_analyst_dimension(self.credit_history, self.rules)

    @view
    def region_channel_members(self) -> DataFrame:
        return members.build_region_channel_dimension(
            self.commercial_history, self.rules
        )

    def with_versions(self, table_name: str, date_column: str) -> DataFrame:
        """Return the named fact table with the customer versions valid as of ``date_column``."""
        facts, commercial_history, credit_history = self.gather(
            table_name, "commercial_history", "credit_history"
        )
        if "commercial_version" in facts.columns:
            return facts
        return attach_versions(facts, commercial_history, credit_history, date_column)

    # Ledger

    def ledger(self, *columns: str, open_only: tuple[str, ...] = ()) -> DataFrame:
        """Combine open and cleared lines with ``combine_ledger``, selecting ``columns``.

        Columns in ``open_only`` are null on cleared lines.
        """
        open_items = self.clean.latest_open_items.select(
            *LINE_KEY, *columns, *open_only
        )
        parts = self.clean.cleared_parts(*columns, watched=open_items)
        cleared, *non_reopened_parts = (
            part.select(*LINE_KEY, *columns) for part in parts
        )
        lines = combine_ledger(
            cleared, open_items, self.rules, self.clean.reopened_keys
        )
        remaining_parts = (
            combine_ledger(part, open_items.limit(0), self.rules)
            for part in non_reopened_parts
        )
        return reduce(DataFrame.unionByName, remaining_parts, lines)

    def merged_once(self, lines: DataFrame, label: str) -> DataFrame:
        """Materialize ledger lines for reuse, unless they already come from stored tables."""
        return lines if self.clean.is_stored else materialize_compressed(lines, label)

    @view
    def aged_balances(self) -> DataFrame:
        return portfolio.aged_balances(self.clean.open_items)

    @view
    def balance_snapshot(self) -> DataFrame:
        return self.with_versions("aged_balances", "snapshot_date")

    # Payment application

    @view
    def matching_lines(self) -> DataFrame:
        """Return the ledger's payment and invoice lines, including non-current ones."""
        lines = self.ledger(*MATCHING_COLUMNS, open_only=("ref_doc", "ref_year"))
        payment_text = expr(f"CASE WHEN {IS_PAYMENT} THEN line_text END")
        lines = lines.filter(f"{IS_PAYMENT} OR {IS_COUNTER_PAYMENT} OR {IS_INVOICE}")
        return self.merged_once(
            lines.withColumn("line_text", payment_text), "matching_lines"
        )

    @shared
    def cash_accounts(self) -> DataFrame:
        return payments.cash_accounts(self.clean.bank_lines("doc_type"))

    @shared
    def reversed_documents(self) -> DataFrame:
        reversal_columns = ("reversal_indicator", "reversal_doc", "reversal_year")
        return payments.reversed_documents(
            self.clean.headers_ever(payments.IS_REVERSED, *reversal_columns)
        )

    @view
    def payment_lines(self) -> DataFrame:
        """Return a narrower ``matching_lines`` for callers that only need payments."""
        lines = self.ledger(*(name for name in MATCHING_COLUMNS if name != "due_date"))
        return self.merged_once(lines.filter(IS_PAYMENT), "payment_lines")

    def _screened(self, table_name: str) -> DataFrame:
        inputs = self.gather(
            table_name, "cash_accounts", "commercial_history", "customers"
        )
        return payments.screen_payments(*inputs, self.rules)

    @view
    def payment_candidates(self) -> DataFrame:
        candidates = self._screened("payment_lines").filter("rejection IS NULL")
        return with_line_id(candidates.select(*payments.PAYMENT_COLUMNS))

    @view
    def screened_payments(self) -> DataFrame:
        return self._screened("matching_lines")

    @view
    def netted_payments(self) -> DataFrame:
        screened, reversals = self.gather("screened_payments", "reversed_documents")
        lines = payments.select_netting_lines(screened, reversals)
        return with_line_id(
            payments.net_reversals(materialize_compressed(lines, "candidates"))
        )

    @view
    def scoped_invoices(self) -> DataFrame:
        lines, commercial_history = self.gather("matching_lines", "commercial_history")
        return with_line_id(
            payments.invoices(lines.filter("is_current"), commercial_history)
        )

    @view
    def payments(self) -> DataFrame:
        """Return the payments fact table without customer version columns."""
        return self.netted_payments

    @view
    def invoices(self) -> DataFrame:
        """Return the invoices fact table without customer version columns.

        Lines derived from extracts were already materialized after the merge, so they are not
        materialized again.
        """
        lines = self.scoped_invoices
        return _materialize_lines(lines, "invoices") if self.clean.is_stored else lines

    def _line_fact(self, table_name: str) -> DataFrame:
        """Attach customer versions, deriving ``line_id`` after the join to avoid shuffling it."""
        return with_line_id(
            self.with_versions(table_name, "posting_date").drop("line_id")
        )

    @view
    def payments_fact(self) -> DataFrame:
        return self._line_fact("netted_payments")

    @view
    def invoices_fact(self) -> DataFrame:
        return self._line_fact("scoped_invoices")

    @shared
    def invoice_targets(self) -> DataFrame:
        return bridge.invoice_targets(self.invoices)

    @shared
    def onward_steps(self) -> DataFrame:
        return bridge.onward_steps(self.matching_lines)

    def derive_routes(self) -> DataFrame:
        return bridge.routes(
            *self.gather("payments", "invoice_targets", "onward_steps")
        )

    @shared
    def payment_routes(self) -> DataFrame:
        return self.derive_routes()

    @view
    def payment_bridge(self) -> DataFrame:
        return bridge.payment_bridge(
            *self.gather("payments", "payment_routes", "invoices")
        )

    @view
    def paid_invoices(self) -> DataFrame:
        """Return all invoices with their paid date, days to pay, cohort and slice."""
        return bridge.with_paid_dates(*self.gather("invoices", "payment_routes"))

    @view
    def invoice_paid_dates(self) -> DataFrame:
        return self.with_versions("paid_invoices", "posting_date").select(
            "line_id",
            "customer_id",
            "is_cleared",
            "doc_date",
            "due_date",
            "clearing_date",
            "amount",
            "commercial_version",
            "credit_version",
            "paid_date",
            "days_to_pay",
            "cohort",
            "slice_no",
        )

    @view
    def outcomes(self) -> DataFrame:
        """Return all payments, each labelled as applied or with the reason it is unapplied."""
        if "unapplied_payments" in self.stored:
            return bridge.with_stored_outcomes(self.payments, self.unapplied_payments)
        inputs = self.gather(
            "payments",
            "payment_routes",
            "invoice_targets",
            "onward_steps",
            "reversed_documents",
        )
        return bridge.with_outcomes(*inputs)

    @view
    def unapplied_payments(self) -> DataFrame:
        return bridge.unapplied_payments(self.outcomes)

    # Prorated reconciliation

    @view
    def cleared_lines(self) -> DataFrame:
        """Return the cleared line history for all document types."""
        parts = self.clean.cleared_parts(*allocation.PAYMENT_INPUT_COLUMNS, "due_date")
        lines = reduce(DataFrame.unionByName, parts)
        return self.merged_once(
            lines.drop("first_extract", "last_extract"), "cleared_lines"
        )

    @view
    def settled_payments(self) -> DataFrame:
        return allocation.settled_payments(self.cleared_lines, self.rules)

    @view
    def settled_invoices(self) -> DataFrame:
        return allocation.settled_invoices(self.cleared_lines, self.rules)

    @shared
    def settled_groups(self) -> DataFrame:
        inputs = self.gather(
            "settled_payments", "settled_invoices", "cleared_lines", "customers"
        )
        return allocation.settled_groups(*inputs, self.rules)

    @shared
    def payments_to_allocate(self) -> DataFrame:
        inputs = self.gather(
            "settled_payments", "settled_groups", "customers", "commercial_history"
        )
        return allocation.payments_to_allocate(*inputs)

    @view
    def payment_allocation(self) -> DataFrame:
        return allocation.allocate_payments(
            self.payments_to_allocate, self.settled_invoices, self.customers
        )

    @view
    def allocation_by_cohort(self) -> DataFrame:
        deposits = self.payments_to_allocate
        return allocation.allocate_by_cohort(
            deposits, self.settled_invoices, self.customers
        )
