"""Queries that run a load job against an empty store and audit the tables it writes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import rolling_window_start
from duebook.functions.money import total
from duebook.functions.parsing import extract_year
from duebook.jobs import tables, warehouse
from duebook.jobs.checks import audit_changes, audit_tables
from duebook.jobs.log import JobRun
from duebook.operators.quality import union_with_label
from duebook.plans.clean import CleanLayer
from duebook.plans.model import Receivables
from duebook.queries.defaults import (
    PREVIOUS_RUN,
    Source,
    history_years,
    resolve_model,
    scratch_store,
)
from duebook.session import run_concurrently
from duebook.sources.store import Table


def _middle_year(years: range) -> range:
    return years[len(years) // 2 :][:1]


def warehouse_daily_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Run the complete daily refresh and audit its 15 dimension, fact and monitoring tables."""
    model = resolve_model(spark, source)
    store = scratch_store(spark)
    warehouse.refresh_model(model.over(CleanLayer(model.extracts, model.rules)), store)
    return audit_tables(store, warehouse.AUDITED_TABLES)
