"""Small dimension tables: employees, analysts, regions and channels, and ageing buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from duebook.functions.ageing import BUCKETS
from duebook.functions.labels import (
    NO_ANALYST,
    NO_CHANNEL,
    NO_REGION,
    first_matching_label,
    like_any,
)
from duebook.operators.merging import get_latest_per_key
from duebook.rules import Rules
from duebook.sources.scratch import literal_rows


def get_latest_employees(employees: DataFrame) -> DataFrame:
    """Return every employee who ever had a current record, with their latest name."""
    return get_latest_per_key(employees, ["employee_id"]).selectExpr(
        "employee_id", "employee_name", "extract_date AS last_seen"
    )


def build_analyst_dimension(credit_history: DataFrame, rules: Rules) -> DataFrame:
    """Build the dimension of analysts and work pools in the credit history, with handling types.

    The handling type is inferred from the name, so every member starts as not reviewed.
    """
    unassigned = literal_rows(
        credit_history.sparkSession,
        [(NO_ANALYST, None)],
        "analyst_key STRING, analyst_id STRING",
    )
    handling = first_matching_label(
        {
            "SIN_ASIGNAR": like_any(
                "analyst_key", (NO_ANALYST, *rules.vacant_analyst_like)
            ),
            "EXTRAJUDICIAL": like_any("analyst_key", rules.agency_analyst_like),
            "JURIDICO": like_any("analyst_key", rules.legal_analyst_like),
            "INACTIVO": like_any("analyst_key", rules.inactive_analyst_like),
        },
        otherwise="GESTIONABLE",
    )
    is_pool = like_any("analyst_key", rules.pool_analyst_like)
    return (
        credit_history.select("analyst_key", "analyst_id")
        .unionByName(unassigned)
        .groupBy("analyst_key")
        .agg(expr("max(analyst_id) AS analyst_id"))
        .withColumn("handling", handling)
        .withColumns(
            {
                "is_collectable": expr("handling IN ('JURIDICO', 'GESTIONABLE')"),
                "is_person": expr("handling = 'GESTIONABLE'") & ~is_pool,
                "is_reviewed": lit(False),
            }
        )
    )


def build_region_channel_dimension(commercial: DataFrame, rules: Rules) -> DataFrame:
    """Build the dimension of all regions and channels, plus unknown members and the legal region.

    A member's name defaults to its key until it is edited manually.
    """
    default_members = literal_rows(
        commercial.sparkSession,
        [
            ("CHANNEL", NO_CHANNEL),
            ("REGION", NO_REGION),
            ("REGION", rules.legal_region),
        ],
        "dimension_name STRING, member_key STRING",
    )
    source_members = commercial.selectExpr(
        "stack(2, 'CHANNEL', channel, 'REGION', region_key) AS (dimension_name, member_key)"
    )
    key = col("member_key")
    is_region = expr("dimension_name = 'REGION'")
    is_legal = is_region & (key == rules.legal_region)
    return (
        source_members.unionByName(default_members)
        .distinct()
        .withColumns(
            {
                "member_name": when(is_legal, rules.legal_region_name).otherwise(key),
                "in_scope": when(~is_region, key.isin(*rules.scope_channels)),
                "is_commercial": when(is_region, ~is_legal),
            }
        )
    )


def ageing_buckets(spark: SparkSession) -> DataFrame:
    """Return the static ageing bucket dimension, with the sort order used in reports."""
    return literal_rows(
        spark,
        [(*bucket, position) for position, bucket in enumerate(BUCKETS, start=1)],
        "bucket STRING, bucket_name STRING, bucket_group STRING, last_day INT, "
        "is_recoverable BOOLEAN, sort_order INT",
    )
