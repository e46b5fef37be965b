"""Queries for the reporting star schema."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from duebook.jobs.star import (
    audit_periods,
    publish_star,
    read_published_relations,
    audit_star,
)
from duebook.jobs.warehouse import refresh_warehouse, build_model_from_store
from duebook.operators import calendars
from duebook.operators.quality import union_with_label
from duebook.queries.defaults import (
    PREVIOUS_RUN,
    Source,
    last_closed_month,
    resolve_model,
    scratch_store,
)


def report_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return the calendar with week starts, month offsets from today, and budget months.

    Budget months are those issued in the model's store, or the last closed month if it has no store.
    """
    model = resolve_model(spark, source)
    budget_months = (
        [last_closed_month(model)]
        if model.budget_months is None
        else model.budget_months
    )
    return calendars.report_calendar(
        model.calendar_dimension, budget_months, model.as_of
    )


def report_star_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the previous run's star schema, refresh for yesterday and today, and audit each run."""
    model = resolve_model(spark, source)
    store = scratch_store(spark)
    extracts, rules = model.extracts, model.rules
    refresh_warehouse(extracts, store, PREVIOUS_RUN, rules)
    relations_by_run = {
        PREVIOUS_RUN: publish_star(
            build_model_from_store(extracts, store, PREVIOUS_RUN, rules), store
        )
    }
    for run_date in (model.as_of - timedelta(1), model.as_of):
        refresh_warehouse(extracts, store, run_date, rules)
        relations_by_run[run_date] = read_published_relations(store)
    return union_with_label(
        "run_date",
        {day: audit_periods(relations) for day, relations in relations_by_run.items()},
    )
