"""SCD Type 2 dimensions: versioning from dated snapshots, and point-in-time joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duebook.operators.skew import skew_join

_PERIOD_COLUMNS = ("customer_id", "valid_from", "valid_to")


def extend_versions(
    existing: DataFrame | None,
    snapshots: DataFrame,
    tracked_columns: Sequence[str],
    key: str = "customer_id",
) -> DataFrame:
    """Add a version for each snapshot that changes ``tracked_columns``, closing the previous one.

    ``snapshots`` has one row per ``key`` and ``valid_from``, and may span many days. Its other
    columns are copied into each new version. ``valid_to`` is inclusive and null on the current
    version; a key missing from later snapshots stays current. Snapshots older than the current
    version are ignored, so reloads are idempotent. Each key's window partition holds at most one
    row per day.
    """
    attributes = [name for name in snapshots.columns if name not in (key, "valid_from")]
    timeline = snapshots.selectExpr("*", "int(NULL) AS version_no")
    if existing is not None:
        timeline = (
            timeline.unionByName(existing.filter("is_current").select(timeline.columns))
            .selectExpr(
                "*",
                f"max_by(valid_from, version_no) OVER (PARTITION BY {key}) AS current_from",
            )
            .filter("current_from IS NULL OR valid_from >= current_from")
        )
    over_clause = (
        f"OVER (PARTITION BY {key} ORDER BY valid_from, version_no NULLS LAST)"
    )
    tracked_struct = f"struct({', '.join(tracked_columns)})"
    version_offset = f"coalesce(first(version_no) {over_clause} - 1, 0)"
    versions = (
        timeline.selectExpr(
            "*",
            f"lag({tracked_struct}) {over_clause} <=> {tracked_struct} AS is_unchanged",
        )
        .filter("NOT is_unchanged")
        .selectExpr(
            key,
            f"{version_offset} + row_number() {over_clause} AS version_no",
            "valid_from",
            f"date_sub(lead(valid_from) {over_clause}, 1) AS valid_to",
            f"lead(valid_from) {over_clause} IS NULL AS is_current",
            *attributes,
        )
    )
    return (
        versions
        if existing is None
        else existing.filter("NOT is_current").unionByName(versions)
    )


def combined_history(
    commercial: DataFrame,
    commercial_columns: Sequence[str],
    credit: DataFrame,
    credit_columns: Sequence[str],
) -> DataFrame:
    """Merge both histories into one timeline per customer, so facts need only a single join.

    Columns are given as SQL expressions and are null before their history's first version.
    """

    def select_changes(
        history: DataFrame, columns: Sequence[str], struct_name: str
    ) -> DataFrame:
        struct_sql = f"struct({', '.join(columns)}) AS {struct_name}"
        return history.selectExpr("customer_id", "valid_from", "version_no", struct_sql)

    over_clause = "OVER (PARTITION BY customer_id ORDER BY valid_from, version_no)"
    return (
        select_changes(commercial, commercial_columns, "commercial")
        .unionByName(
            select_changes(credit, credit_columns, "credit"), allowMissingColumns=True
        )
        .selectExpr(
            "customer_id",
            "valid_from",
            f"date_sub(lead(valid_from) {over_clause}, 1) AS valid_to",
            f"last(commercial) IGNORE NULLS {over_clause} AS commercial",
            f"last(credit) IGNORE NULLS {over_clause} AS credit",
        )
        .filter("valid_to IS NULL OR valid_to >= valid_from")
        .select(*_PERIOD_COLUMNS, "commercial.*", "credit.*")
    )


def validity_periods(history: DataFrame, *columns: str) -> DataFrame:
    """Select each version's customer ID, validity period and the given ``columns``."""
    return history.select(*_PERIOD_COLUMNS, *columns)


def valid_on(date_sql: str) -> str:
    return f"{date_sql} >= valid_from AND (valid_to IS NULL OR {date_sql} <= valid_to)"


def join_version_as_of(
    facts: DataFrame, history: DataFrame, date_sql: str, how: str = "left"
) -> DataFrame:
    """Join each fact to the customer version valid on ``date_sql``, a SQL expression."""
    joined = skew_join(facts, history, ["customer_id"], how, valid_on(date_sql))
    return joined.drop("valid_from", "valid_to")


def filter_in_scope_on(
    facts: DataFrame, commercial: DataFrame, date_sql: str
) -> DataFrame:
    """Keep the facts whose customer is in scope on ``date_sql``."""
    return join_version_as_of(
        facts, validity_periods(commercial.filter("in_scope")), date_sql, "left_semi"
    )


def attach_versions(
    facts: DataFrame, commercial: DataFrame, credit: DataFrame, date_sql: str
) -> DataFrame:
    """Add the customer's commercial and credit version numbers valid on ``date_sql``."""
    version_numbers = combined_history(
        commercial,
        ["version_no AS commercial_version"],
        credit,
        ["version_no AS credit_version"],
    )
    return join_version_as_of(facts, version_numbers, date_sql)


def join_recorded_version(
    facts: DataFrame, history: DataFrame, version_column: str, *columns: str
) -> DataFrame:
    """Add ``columns`` from the customer version referenced by each fact's ``version_column``."""
    versions = history.selectExpr(
        "customer_id", f"version_no AS {version_column}", *columns
    )
    return skew_join(facts, versions, ["customer_id", version_column], "left")
