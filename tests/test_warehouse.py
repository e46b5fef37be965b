"""Warehouse lifecycle tests: initial load, failed run, restart, budget and star schema."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from duebook import TableStore
from duebook.cli import main
from duebook.jobs import tables, warehouse
from duebook.jobs.log import read_load_log
from duebook.queries.dimensions import analyst_dimension
from duebook.queries.reporting import report_calendar
from duebook.queries.statements import has_statement, statement
from duebook.sources.store import Table
from tests.support import rows_of

EARLIER = date(2026, 8, 6)
TODAY = date(2026, 9, 4)
JULY, AUGUST = date(2026, 7, 1), date(2026, 8, 1)

# Insert-only dimensions retain rows from earlier loads, so they may differ from an initial load.
COMPARED_TABLES = [
    table
    for table in warehouse.WAREHOUSE_TABLES
    if has_statement(table.name) and table != tables.ANALYST_DIMENSION
]


class RouteFailingStore(TableStore):
    def commit(self, *drafts):
        if drafts[0].name == tables.PAYMENT_ROUTES.name:
            raise OSError("cluster lost")
        super().commit(*drafts)


@pytest.fixture(scope="module")
def store(odd_extracts, new_store, rules):
    store = new_store()
    warehouse.refresh_warehouse(odd_extracts, store, EARLIER, rules)
    reviewed_df = store.read(tables.ANALYST_DIMENSION).withColumn(
        "is_reviewed", lit(True)
    )
    store.commit(
        store.draft(
            tables.ANALYST_DIMENSION, reviewed_df.filter("handling = 'SIN_ASIGNAR'")
        )
    )

    failing_store = RouteFailingStore(store.spark, store.root.path)
    with pytest.raises(OSError, match="cluster lost"):
        warehouse.refresh_warehouse(odd_extracts, failing_store, TODAY, rules)
    warehouse.refresh_warehouse(odd_extracts, store, TODAY, rules)
    return store


@pytest.fixture(scope="module")
def model(odd_extracts, store, rules):
    return warehouse.build_model_from_store(odd_extracts, store, TODAY, rules)


@pytest.fixture(scope="module")
def command(odd_dir, store):
    common_args = [
        "--extracts",
        odd_dir,
        "--store",
        store.root.path,
        "--run-date",
        str(TODAY),
    ]
    return lambda subcommand, *options: main([subcommand, *common_args, *options])


@pytest.fixture(scope="module")
def august_budget(command, store):
    command("issue-budget", "--month", "2026-08")
    return store.read(tables.DAILY_BUDGET, [str(AUGUST)])


def test_load_log_records_failure_and_steps_skipped_on_restart(store):
    log_df = read_load_log(store).filter("job = 'refresh_warehouse'")
    log_rows = log_df.orderBy("ended").collect()

    def get_statuses(step_name):
        return [row.status for row in log_rows if step_name in row.step.split(", ")]

    assert get_statuses("payment_routes") == ["OK", "FAILED", "OK"]
    assert get_statuses("credit_history") == ["OK", "OK", "SKIPPED"]
    assert get_statuses("check cash is conserved") == ["OK", "OK"]


def test_refresh_rejects_earlier_run_date(odd_extracts, store, rules):
    with pytest.raises(ValueError, match="already loaded"):
        warehouse.refresh_warehouse(odd_extracts, store, EARLIER, rules)


def test_refresh_inserts_new_analysts_and_preserves_edits(spark, model):
    analysts_df = analyst_dimension(spark, model)
    edited_and_reviewed = set(
        rows_of(analysts_df, "handling = 'SIN_ASIGNAR'", "is_reviewed")
    )
    assert edited_and_reviewed == {(True, True), (False, False)}


def test_rerun_does_not_rewrite_tables(store, command):
    stored_tables = [Table(name) for name in store.names()]
    folders_before = list(map(store.folders, stored_tables))
    command("refresh")
    assert list(map(store.folders, stored_tables)) == folders_before


def test_calendar_flags_only_months_with_issued_budgets(
    spark, odd_extracts, store, new_store, rules, august_budget
):
    def get_budgeted_months(table_store):
        model = warehouse.build_model_from_store(
            odd_extracts, table_store, TODAY, rules
        )
        return set(
            rows_of(report_calendar(spark, model).filter("has_budget"), "month_start")
        )

    assert (get_budgeted_months(new_store()), get_budgeted_months(store)) == (
        set(),
        {(AUGUST,)},
    )
