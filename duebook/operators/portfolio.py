"""Accounts receivable balances and ageing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from duebook.functions.labels import NO_ANALYST, band
from duebook.functions.ledger import DEBT_AMOUNT, LINE_ID, LINE_KEY
from duebook.functions.money import TOTAL_TYPE, safe_divide, total
from duebook.operators.skew import skew_join
from duebook.operators.versions import join_recorded_version, valid_on

# Filter for each balance column, by days overdue. The first 16 days are a grace period.
_BALANCE_CONDITIONS = {
    "balance": None,
    "not_due": "days_overdue IS NULL",
    "grace": "days_overdue <= 16",
    "overdue": "days_overdue >= 17",
    "overdue_17_31": "days_overdue BETWEEN 17 AND 31",
    "overdue_32_180": "days_overdue BETWEEN 32 AND 180",
    "overdue_181_plus": "days_overdue >= 181",
}
_BAND_LIMITS = {
    "NO_VENCIDO": 0,
    "GRACIA_1_16": 16,
    "VENCIDO_17_31": 31,
    "VENCIDO_32_180": 180,
}

_OWED_AGEING_CONDITIONS = {
    "not_due": "coalesce(days, 0) <= 0",
    "overdue_1_30": "days BETWEEN 1 AND 30",
    "overdue_31_90": "days BETWEEN 31 AND 90",
    "overdue_91_plus": "days >= 91",
}


def _age_open_items(open_items: DataFrame, as_of_sql: str) -> DataFrame:
    """Drop general-ledger adjustments and add signed debt and days overdue as of ``as_of_sql``."""
    return open_items.filter("doc_type != 'SA'").selectExpr(
        "*",
        f"{DEBT_AMOUNT} AS signed_amount",
        f"CASE WHEN due_date < {as_of_sql} THEN datediff({as_of_sql}, due_date) END AS days_overdue",
    )


def _ageing_band() -> Column:
    return band("coalesce(days_overdue, 0)", _BAND_LIMITS, "VENCIDO_181_MAS").alias(
        "band"
    )


def aged_balances(open_items: DataFrame) -> DataFrame:
    """Aggregate open balances per customer and extract date, split by ageing band."""
    balance_aggs = [
        total("signed_amount", condition, "DECIMAL(18, 2)").alias(name)
        for name, condition in _BALANCE_CONDITIONS.items()
    ]
    return (
        _age_open_items(open_items, "extract_date")
        .groupBy(expr("extract_date AS snapshot_date"), "customer_id")
        .agg(
            *balance_aggs,
            expr("count(*) AS line_count"),
            expr("max(days_overdue) AS worst_days"),
            expr("count(dunning_level) AS dunned_lines"),
            expr("max(dunning_level) AS top_dunning_level"),
        )
    )


def open_portfolio(
    open_items: DataFrame,
    customers: DataFrame,
    commercial: DataFrame,
    credit: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return aged open lines of identified, in-scope customers, with their assigned staff."""
    as_of_sql = f"DATE '{as_of}'"
    commercial_columns = ("channel", "status", "route_name", "salesperson_name")
    credit_columns = ("analyst_name", "collector_name", "credit_limit")
    in_scope = commercial.filter(f"in_scope AND {valid_on(as_of_sql)}")
    credit_terms = credit.filter(valid_on(as_of_sql)).select(
        "customer_id", *credit_columns
    )
    accounts = (
        customers.filter("customer_type != 'SIN_RFC'")
        .select("customer_id", "customer_name", "customer_type")
        .join(in_scope.select("customer_id", *commercial_columns), "customer_id")
        .join(credit_terms, "customer_id", "left")
    )
    return skew_join(
        _age_open_items(open_items, as_of_sql), accounts, ["customer_id"]
    ).select(
        expr(f"{LINE_ID} AS line_id"),
        "customer_id",
        "customer_name",
        "customer_type",
        *commercial_columns,
        *credit_columns,
        "doc_type",
        "doc_date",
        "due_date",
        "dunning_level",
        "signed_amount",
        "days_overdue",
        _ageing_band(),
    )


def portfolio_trend(balances: DataFrame) -> DataFrame:
    """Return portfolio totals per snapshot date, with the change since the previous snapshot."""
    daily_totals = balances.groupBy("snapshot_date").agg(
        expr("count(*) AS customers"),
        *(total(name).alias(name) for name in _BALANCE_CONDITIONS),
    )
    balance_change = expr("balance - lag(balance) OVER (ORDER BY snapshot_date)").cast(
        TOTAL_TYPE
    )
    return daily_totals.withColumns(
        {
            "overdue_share": safe_divide("overdue", "balance"),
            "balance_change": balance_change,
        }
    )


def roll_rates(open_items: DataFrame) -> DataFrame:
    """Aggregate line counts and amounts by ageing band transition between consecutive extracts.

    A line's band is ABSENT on dates when it is not open. ``roll_rate`` is the transition's share
    of the total amount in its starting band. Exact duplicates of a line are counted once.
    """
    lines = _age_open_items(open_items, "extract_date").select("*", _ageing_band())
    over_clause = "OVER (ORDER BY extract_date)"
    # Each extract date ends one interval and starts the next, giving two rows per extract.
    intervals = (
        lines.select("extract_date")
        .distinct()
        .selectExpr(
            "*",
            *(
                f"{func}(extract_date) {over_clause} AS {func}"
                for func in ("lag", "lead")
            ),
        )
        .selectExpr("extract_date", "stack(2, lag, extract_date, extract_date, lead)")
        .toDF("extract_date", "from_date", "to_date")
        .dropna()
    )

    def value_at(date_column: str, value_column: str) -> str:
        return f"max({value_column}) FILTER (WHERE extract_date = {date_column})"

    from_band_total = "sum(amount_before) OVER (PARTITION BY from_date, from_band)"
    return (
        lines.join(broadcast(intervals), "extract_date")
        .groupBy(*LINE_KEY, "from_date", "to_date")
        .agg(
            expr(f"coalesce({value_at('from_date', 'band')}, 'ABSENT') AS from_band"),
            expr(f"coalesce({value_at('to_date', 'band')}, 'ABSENT') AS to_band"),
            expr(f"{value_at('from_date', 'signed_amount')} AS before"),
            expr(f"{value_at('to_date', 'signed_amount')} AS after"),
        )
        .groupBy("from_date", "to_date", "from_band", "to_band")
        .agg(
            expr("count(*) AS line_count"),
            *(total(name).alias(f"amount_{name}") for name in ("before", "after")),
        )
        .withColumn("roll_rate", safe_divide("amount_before", from_band_total))
    )


def credit_utilisation(balances: DataFrame, credit: DataFrame) -> DataFrame:
    """Compute utilisation per snapshot date and analyst as a ratio of sums, not a mean of ratios."""
    return (
        join_recorded_version(
            balances, credit, "credit_version", "credit_limit", "analyst_key"
        )
        .groupBy(
            "snapshot_date",
            expr(f"coalesce(analyst_key, '{NO_ANALYST}') AS analyst_key"),
        )
        .agg(
            expr("count(*) AS customers"),
            total("balance").alias("balance"),
            total("credit_limit").alias("credit_limit"),
            safe_divide("sum(balance)", "sum(credit_limit)").alias("utilisation"),
            expr("count_if(balance > coalesce(credit_limit, 0)) AS over_limit"),
        )
    )


def amount_owed(
    open_invoices: DataFrame, open_credits: DataFrame, as_of: date
) -> DataFrame:
    """Sum each customer's open invoices by age, and net off open deposits, notes and adjustments."""
    invoice_amounts = open_invoices.selectExpr(
        "customer_id", "amount AS debt", f"datediff(DATE '{as_of}', due_date) AS days"
    )
    credit_amounts = open_credits.selectExpr("customer_id", "amount AS credit")
    return (
        invoice_amounts.unionByName(credit_amounts, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            expr("count(debt) AS open_invoices"),
            *(
                total("debt", condition).alias(name)
                for name, condition in _OWED_AGEING_CONDITIONS.items()
            ),
            total("credit").alias("open_credits"),
            total("coalesce(debt, credit)").alias("net_owed"),
        )
    )
