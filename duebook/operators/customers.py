"""Build the customer dimensions: customer type, assigned partners and commercial status."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, struct, when

from duebook.functions.labels import (
    NO_ANALYST,
    NO_REGION,
    first_matching_label,
    like_any,
)
from duebook.operators.cleaning import SALES_AREA_KEY
from duebook.operators.key_sets import KeySet
from duebook.operators.merging import get_first_per_key, get_latest_per_key
from duebook.operators.skew import skew_join
from duebook.operators.versions import (
    extend_versions,
    validity_periods,
    join_version_as_of,
)
from duebook.rules import Rules

# Partner role codes of the employees assigned to a sales area.
ROLE_CODES = {"salesperson": "VE", "analyst": "E1", "manager": "GR", "collector": "CC"}

# Status order for choosing a customer's primary sales area, highest priority first.
STATUS_PRIORITY = ("ACTIVO", "LEGAL", "REVISAR", "INACTIVO", "FUERA_DE_ALCANCE")

# A change in any of these columns creates a new SCD Type 2 version.
COMMERCIAL_TRACKED_COLUMNS = (
    "region",
    "route",
    "route_name",
    "terms",
    "salesperson_id",
    "salesperson_name",
    "manager_id",
    "manager_name",
    "status",
)
CREDIT_TERM_COLUMNS = (
    "credit_limit",
    "credit_block",
    "risk_class",
    "credit_label",
    "credit_group",
)
CREDIT_TRACKED_COLUMNS = (
    *CREDIT_TERM_COLUMNS,
    "analyst_id",
    "analyst_name",
    "collector_id",
    "collector_name",
)

# Customer types that remit third-party funds, so their timing does not reflect payment behaviour.
INTERMEDIARY_TYPES = ("MARKETPLACE", "TRANSITORIA")

_SALES_AREA_SNAPSHOT_KEY = [*SALES_AREA_KEY, "extract_date"]
_CUSTOMER_SNAPSHOT_KEY = ["customer_id", "extract_date"]


def classify_customers(
    customers: DataFrame, credit: DataFrame, rules: Rules
) -> DataFrame:
    """Return the latest record for each customer, with its customer type and report category."""
    subsidiaries = (
        credit.filter(col("credit_label") == rules.subsidiary_label)
        .selectExpr(*_CUSTOMER_SNAPSHOT_KEY, "true AS is_subsidiary")
        .distinct()
    )
    customer_type = first_matching_label(
        {
            "TRANSITORIA": like_any("customer_name", rules.gateway_name_like),
            "MARKETPLACE": like_any("customer_name", rules.marketplace_name_like),
            "FILIAL": col("is_subsidiary"),
            "SIN_RFC": col("tax_id").isNull(),
            "GENERICO": col("tax_id").isin(*rules.generic_tax_ids),
        },
        otherwise="PADRE",
    )
    report_type_sql = """CASE customer_type
        WHEN 'TRANSITORIA' THEN 'Transitoria'
        WHEN 'MARKETPLACE' THEN 'Marketplace'
        WHEN 'GENERICO' THEN 'Contado'
        ELSE 'Mayoreo'
    END"""
    id_columns = ("customer_id", "customer_name", "tax_id")
    detail_columns = ("country", "city", "street", "created", "is_blocked")
    return (
        get_latest_per_key(
            customers.select("extract_date", *id_columns, *detail_columns),
            ["customer_id"],
        )
        .join(subsidiaries, _CUSTOMER_SNAPSHOT_KEY, "left")
        .withColumn("customer_type", customer_type)
        .selectExpr(
            *id_columns,
            "customer_type",
            f"{report_type_sql} AS report_type",
            *detail_columns,
            "extract_date AS last_seen",
        )
    )


def with_customer(facts: DataFrame, customers: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` from the customer dimension. They are null for unmatched customers."""
    return skew_join(
        facts, customers.selectExpr("customer_id", *columns), ["customer_id"], "left"
    )


def exclude_customer_types(
    facts: DataFrame, customers: DataFrame, types: Collection[str]
) -> DataFrame:
    """Filter out facts for customers of the given types. Unmatched customers are kept."""
    excluded = customers.filter(col("customer_type").isin(*types)).select("customer_id")
    return skew_join(facts, excluded, ["customer_id"], "left_anti")


def with_scope_flag(facts: DataFrame, commercial: DataFrame) -> DataFrame:
    """Add ``ever_in_scope``: whether the customer is, or at any time was, in scope."""
    return KeySet(commercial.filter("in_scope").select("customer_id")).mark(
        facts, "ever_in_scope"
    )


def ever_in_scope(facts: DataFrame, commercial: DataFrame) -> DataFrame:
    """Keep the facts of customers that are, or at any time were, in scope."""
    return (
        with_scope_flag(facts, commercial).filter("ever_in_scope").drop("ever_in_scope")
    )


def get_primary_partners(partner_roles: DataFrame, *roles: str) -> DataFrame:
    """Return the ID and name of each role's lowest-counter partner, per extract and sales area."""
    agg_exprs = [
        expr(
            f"min_by(struct(partner_id AS {role}_id, partner_name AS {role}_name), "
            f"CASE WHEN role_code = '{ROLE_CODES[role]}' THEN counter END) AS {role}"
        )
        for role in roles
    ]
    return (
        partner_roles.filter(
            col("role_code").isin([ROLE_CODES[role] for role in roles])
        )
        .groupBy(*_SALES_AREA_SNAPSHOT_KEY)
        .agg(*agg_exprs)
        .select(*_SALES_AREA_SNAPSHOT_KEY, *(f"{role}.*" for role in roles))
    )


def _commercial_status(rules: Rules) -> Column:
    is_wholesale = col("channel").isin(*rules.wholesale_channels)
    is_internal = like_any("customer_id", rules.out_of_scope_customer_like)
    is_in_legal_collection = (
        col("route_name").isin(*rules.legal_routes)
        | (col("region") == rules.legal_region)
        | col("salesperson_name").isin(*rules.legal_desks)
        | col("analyst_name").isin(*rules.legal_desks)
    )
    has_inactive_route = like_any("route_name", rules.inactive_route_like)
    has_inactive_salesperson = like_any(
        "salesperson_name", rules.inactive_salesperson_like
    )
    has_own_tax_id = col("tax_id").isNotNull() & ~col("tax_id").isin(
        *rules.generic_tax_ids
    )
    can_order = expr("order_block IS NULL AND salesperson_id IS NOT NULL")
    return first_matching_label(
        {
            "FUERA_DE_ALCANCE": ~is_wholesale | is_internal,
            "LEGAL": is_in_legal_collection,
            "INACTIVO": has_inactive_route | has_inactive_salesperson,
            "ACTIVO": has_own_tax_id & can_order,
        },
        otherwise="REVISAR",
    )


def build_channel_status(
    sales_areas: DataFrame, partner_roles: DataFrame, customers: DataFrame, rules: Rules
) -> DataFrame:
    """Enrich each sales area snapshot with its primary partners, tax ID and commercial status."""
    partners = get_primary_partners(partner_roles, "salesperson", "analyst", "manager")
    tax_ids = customers.select(*_CUSTOMER_SNAPSHOT_KEY, "tax_id").distinct()
    # Aggregation leaves both sides co-partitioned and sorted, so the merge join needs no shuffle.
    return (
        sales_areas.drop("shipping_code")
        .join(partners.hint("merge"), _SALES_AREA_SNAPSHOT_KEY, "left")
        .join(tax_ids, _CUSTOMER_SNAPSHOT_KEY, "left")
        .selectExpr("extract_date", "* EXCEPT (extract_date)")
        .withColumn("status", _commercial_status(rules))
    )


def _valid_from(first_extract_date: date | Column, rules: Rules) -> Column:
    """Return ``valid_from``, backdated for the first extract so older facts match a version."""
    extract_date = col("extract_date")
    start = when(
        extract_date == first_extract_date, rules.first_versions_start
    ).otherwise(extract_date)
    return start.alias("valid_from")


def commercial_history(
    existing: DataFrame | None,
    status: DataFrame,
    first_extract_date: date | Column,
    rules: Rules,
) -> DataFrame:
    """Build the SCD Type 2 history of commercial attributes from each primary sales area.

    Channel and division are copied into each new version, but changes to them never create one.
    """
    priority = array_position(lit(list(STATUS_PRIORITY)), col("status"))
    attribute_columns = ("channel", "division", *COMMERCIAL_TRACKED_COLUMNS)
    primary_areas = get_first_per_key(
        status.select(*_CUSTOMER_SNAPSHOT_KEY, *attribute_columns),
        _CUSTOMER_SNAPSHOT_KEY,
        struct(priority, "channel", "division"),
    )
    in_scope = col("channel").isin(*rules.scope_channels) & expr(
        "status != 'FUERA_DE_ALCANCE'"
    )
    snapshots = primary_areas.select(
        "customer_id",
        _valid_from(first_extract_date, rules),
        *attribute_columns,
        in_scope.alias("in_scope"),
        expr(f"coalesce(upper(region), '{NO_REGION}') AS region_key"),
    )
    return extend_versions(existing, snapshots, COMMERCIAL_TRACKED_COLUMNS)


def credit_history(
    existing: DataFrame | None,
    credit: DataFrame,
    partners: DataFrame,
    commercial: DataFrame,
    first_extract_date: date | Column,
    rules: Rules,
) -> DataFrame:
    """Build the SCD Type 2 history of each customer's credit terms, analyst and collector.

    ``partners`` is the output of ``get_primary_partners`` for those two roles. It is joined on the
    sales area of the customer's commercial version as of the extract date.
    """
    snapshots = (
        join_version_as_of(
            credit, validity_periods(commercial, "channel", "division"), "extract_date"
        )
        .join(partners, _SALES_AREA_SNAPSHOT_KEY, "left")
        .select(
            "customer_id",
            _valid_from(first_extract_date, rules),
            *CREDIT_TRACKED_COLUMNS,
            expr(f"coalesce(upper(analyst_name), '{NO_ANALYST}') AS analyst_key"),
        )
    )
    return extend_versions(existing, snapshots, CREDIT_TRACKED_COLUMNS)
