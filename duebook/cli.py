"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs import (
    budget,
    clean,
    facts,
    landing,
    layers,
    members,
    raw,
    star,
    warehouse,
)
from duebook.jobs.checks import audit_tables
from duebook.jobs.log import read_load_log
from duebook.jobs.lookup import DIRECTIONS, look_up_links
from duebook.jobs.quarantine import gated, quarantine_report, quarantine_worklist
from duebook.jobs.recovery import recover_layers
from duebook.jobs.years import year_range
from duebook.plans.model import Receivables
from duebook.queries.catalog import all_queries
from duebook.rules import Rules
from duebook.session import build_session
from duebook.sources.database import ErpDatabase
from duebook.sources.extracts import Extracts
from duebook.sources.schemas import SOURCE_TABLES
from duebook.sources.store import Table, TableStore
from duebook.streaming import tables as streams

_STREAMS = {
    "cleared-items": streams.stream_cleared_items,
    "credit-versions": streams.stream_credit_versions,
    "bank-totals": streams.stream_bank_totals,
}
_WAREHOUSE_TABLES = {table.name: table for table in warehouse.WAREHOUSE_TABLES}
_MEMBER_TABLES = {table.name: table for table in members.MEMBER_TABLES}

_MAX_DISPLAY_ROWS = 100


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


_OPTIONS = {
    "--extracts": {"required": True, "help": "the landing area"},
    "--store": {"required": True, "help": "the root folder of the stored tables"},
    "--run-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the day to load for",
    },
    "--first-year": {"required": True, "type": int},
    "--last-year": {"type": int, "help": "default: the year of the run date"},
    "--start": {
        "type": date.fromisoformat,
        "help": "default: the first of the previous month",
    },
    "--only": {"choices": list(_WAREHOUSE_TABLES), "help": "load just this table"},
    "--month": {"required": True, "type": _parse_month, "help": "as YYYY-MM"},
    "--cutoff": {"type": date.fromisoformat, "help": "default: the calendar's cut-off"},
    "--force": {"action": "store_true", "help": "reissue a month with another cut-off"},
    "--database": {"help": "the catalog database that gets a view of each relation"},
    "--connection": {
        "required": True,
        "type": Path,
        "help": "JSON file with the JDBC settings",
    },
    "--whole": {
        "action": "store_true",
        "help": "take all history, not only the rolling window",
    },
    "--files": {
        "required": True,
        "help": "holds one extract_date=YYYY-MM-DD folder per extract",
    },
    "--table": {"required": True, "choices": list(SOURCE_TABLES)},
    "--delimiter": {"default": ","},
    "--sources": {
        "required": True,
        "type": Path,
        "help": "JSON file: the path of each ERP table",
    },
    "--layer": {
        "choices": ["raw", "clean", "warehouse"],
        "help": "load just this layer",
    },
    "--full-extract": {
        "type": date.fromisoformat,
        "help": "default: the first extract",
    },
    "--every": {"help": 'keep running at an interval like "10 minutes"'},
    "--edits": {
        "required": True,
        "help": "JSON lines, each a member's key and its new values",
    },
    "--mirror-only": {
        "action": "store_true",
        "help": "leave later layers to the next run-layers",
    },
    "direction": {"choices": DIRECTIONS, "type": str.upper},
    "line_ids": {"nargs": "+", "help": "each as company|year|document|line"},
    "dimension": {"choices": list(_MEMBER_TABLES)},
    "stream": {"choices": list(_STREAMS)},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "%(choices)s",
    },
    "statement": {"help": "Spark SQL over the stored tables"},
}
_LOAD_OPTIONS = ("--extracts", "--store", "--run-date")
_YEAR_RANGE_OPTIONS = (*_LOAD_OPTIONS, "--first-year", "--last-year")


class _CommandContext:
    """The parsed arguments of a CLI invocation and the objects built from them."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.args = args
        self.rules = (
            Rules.from_json(args.rules.read_text("utf-8")) if args.rules else Rules()
        )

    @cached_property
    def extracts(self) -> Extracts:
        return Extracts(self.spark, self.args.extracts)

    @cached_property
    def store(self) -> TableStore:
        return TableStore(self.spark, self.args.store)

    @property
    def years(self) -> range:
        return year_range(
            self.args.first_year, self.args.last_year or self.args.run_date.year
        )

    @property
    def daily(self) -> tuple[Extracts, TableStore, date, Rules]:
        return self.extracts, self.store, self.args.run_date, self.rules

    def model(self, tables_to_rebuild: Sequence[Table] = ()) -> Receivables:
        return warehouse.build_model_from_store(*self.daily, tables_to_rebuild)


_CommandHandler = Callable[[_CommandContext], DataFrame | None]
_COMMANDS: dict[str, tuple[_CommandHandler, Sequence[str]]] = {}


def _register_command(
    name: str, *options: str
) -> Callable[[_CommandHandler], _CommandHandler]:
    def register(handler: _CommandHandler) -> _CommandHandler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _sort_by_all_columns(df: DataFrame) -> DataFrame:
    return df.orderBy(df.columns)


@_register_command("extract", *_LOAD_OPTIONS, "--connection", "--whole")
def _extract(call: _CommandContext) -> None:
    """Extract the run date's data from the ERP database into the landing area."""
    database = ErpDatabase(**json.loads(call.args.connection.read_text("utf-8")))
    landing.extract_database(database, *call.daily, whole=call.args.whole)


@_register_command(
    "ingest", "--extracts", "--store", "--files", "--table", "--delimiter"
)
def _ingest(call: _CommandContext) -> None:
    """Ingest one table's extracts from delimited text files."""
    args = call.args
    landing.ingest_files(
        args.files, args.table, call.extracts, call.store, args.delimiter
    )


@_register_command("land", *_LOAD_OPTIONS, "--sources")
def _ingest_parquet(call: _CommandContext) -> None:
    """Ingest the run date's extract from Parquet copies of the thirteen ERP tables."""
    paths = json.loads(call.args.sources.read_text("utf-8"))
    landing.land_source_tables(paths, call.extracts, call.store, call.args.run_date)


@_register_command("seed-holidays", *_YEAR_RANGE_OPTIONS)
def _seed_holidays(call: _CommandContext) -> None:
    """Add any missing standard holidays to the holiday table."""
    landing.seed_holidays(call.extracts, call.store, call.years)


@_register_command("quarantine", *_LOAD_OPTIONS)
def _quarantine(call: _CommandContext) -> DataFrame:
    """Validate pending extracts without loading them, and list the quarantined keys."""
    gated(call.extracts.through(call.args.run_date), call.store).judge()
    return _sort_by_all_columns(quarantine_report(call.store))


@_register_command("quarantine-worklist", *_LOAD_OPTIONS)
def _quarantine_worklist(call: _CommandContext) -> DataFrame:
    """List every key ever quarantined and whether a later extract resolved it."""
    return _sort_by_all_columns(
        quarantine_worklist(call.extracts, call.store, call.args.run_date)
    )


@_register_command("load-raw", *_LOAD_OPTIONS)
def _load_raw(call: _CommandContext) -> DataFrame:
    """Update the raw layer."""
    return _sort_by_all_columns(raw.load_raw(*call.daily))


@_register_command("load-clean", *_LOAD_OPTIONS)
def _load_clean(call: _CommandContext) -> DataFrame:
    """Update the twelve clean tables."""
    clean.load_clean(*call.daily)
    return audit_tables(call.store, clean.CLEAN_TABLES)


@_register_command("refresh", *_LOAD_OPTIONS, "--only")
def _refresh(call: _CommandContext) -> DataFrame:
    """Refresh the dimension, fact, bridge and monitor tables."""
    if call.args.only:
        table = _WAREHOUSE_TABLES[call.args.only]
        warehouse.refresh_table(*call.daily, table)
        return audit_tables(call.store, [table])
    warehouse.refresh_warehouse(*call.daily)
    return audit_tables(call.store, warehouse.WAREHOUSE_TABLES)


@_register_command("run-layers", *_LOAD_OPTIONS, "--layer")
def _run_layers(call: _CommandContext) -> None:
    """Load the raw, clean and warehouse layers in order, each from the previous one."""
    loaders = {
        None: layers.run_layers,
        "raw": raw.load_raw,
        "clean": lambda _, *rest: layers.load_clean_layer(*rest),
        "warehouse": layers.load_warehouse_layer,
    }
    loaders[call.args.layer](*call.daily)


@_register_command("refresh-window", *_LOAD_OPTIONS, "--start")
def _refresh_rolling_window(call: _CommandContext) -> None:
    """Refresh only open and recently cleared payments and invoices, and update their links."""
    facts.refresh_payment_model(*call.daily, call.args.start)


@_register_command("backfill-raw", *_YEAR_RANGE_OPTIONS)
def _backfill_raw(call: _CommandContext) -> DataFrame:
    """Backfill the years missing from the raw layer."""
    return _sort_by_all_columns(
        raw.backfill_raw(call.extracts, call.store, call.years, call.rules)
    )


@_register_command("reload-open-bank", *_YEAR_RANGE_OPTIONS, "--full-extract")
def _reload_open_bank(call: _CommandContext) -> None:
    """Reload the raw layer's open bank lines from a full extract."""
    extract_date = call.args.full_extract
    raw.reload_open_bank_lines(
        call.extracts, call.store, call.years, call.rules, extract_date
    )


@_register_command("recover", *_YEAR_RANGE_OPTIONS, "--mirror-only")
def _recover(call: _CommandContext) -> DataFrame:
    """Repair all three layers from the run date's full extract and report the changes."""
    recover = raw.recover_history if call.args.mirror_only else recover_layers
    return recover(
        call.extracts, call.store, call.args.run_date, call.years, call.rules
    )


@_register_command("backfill-clean", *_YEAR_RANGE_OPTIONS)
def _backfill_clean(call: _CommandContext) -> DataFrame:
    """Rewrite the clean layer's history for the given years."""
    clean.backfill_clean(call.extracts, call.store, call.years, call.rules)
    return _sort_by_all_columns(clean.history_totals(call.store, call.years))


@_register_command("backfill-settled", *_YEAR_RANGE_OPTIONS)
def _backfill_settled(call: _CommandContext) -> DataFrame:
    """Rewrite settled payments and settled invoices for the given years."""
    facts.backfill_settled_facts(
        call.model(warehouse.FACT_TABLES), call.store, call.years
    )
    return _sort_by_all_columns(facts.settled_totals(call.store, call.years))


@_register_command("backfill-payments", *_YEAR_RANGE_OPTIONS)
def _backfill_payments(call: _CommandContext) -> DataFrame:
    """Rewrite the payment application model for the given years."""
    model = call.model(warehouse.FACT_TABLES)
    return _sort_by_all_columns(
        facts.backfill_payment_model(model, call.store, call.years)
    )


@_register_command("edit", "dimension", "--store", "--edits")
def _edit_members(call: _CommandContext) -> None:
    """Edit dimension members: reclassify analysts, or set region and channel names."""
    edits = call.spark.read.json(call.args.edits, mode="FAILFAST")
    members.edit_members(call.store, _MEMBER_TABLES[call.args.dimension], edits)


@_register_command("issue-budget", *_LOAD_OPTIONS, "--month", "--cutoff", "--force")
def _issue_budget(call: _CommandContext) -> DataFrame:
    """Issue and freeze one month's collections budget."""
    args = call.args
    issued = budget.issue_budget(
        call.model(), call.store, args.month, args.cutoff, args.force
    )
    return issued.daily.orderBy("cal_date")


@_register_command("review-budgets", *_LOAD_OPTIONS)
def _review_budgets(call: _CommandContext) -> DataFrame:
    """Compare each issued budget with a retrospective recalculation and actual collections."""
    return budget.review_budgets(call.model(), call.store).orderBy("month_start")


@_register_command("lookup", "direction", "line_ids", "--store")
def _lookup(call: _CommandContext) -> DataFrame:
    """Look up the invoices linked to given payments, or the payments linked to given invoices."""
    return _sort_by_all_columns(
        look_up_links(call.store, call.args.direction, call.args.line_ids)
    )


@_register_command("publish", *_LOAD_OPTIONS, "--database")
def _publish(call: _CommandContext) -> DataFrame:
    """Publish the reporting star schema. Subsequent loads keep it up to date."""
    return star.audit_star(
        star.publish_star(call.model(), call.store, call.args.database)
    )


@_register_command("stream", "stream", "--extracts", "--store", "--every")
def _stream(call: _CommandContext) -> None:
    """Run a streaming query that updates a table as extracts arrive."""
    start_stream = _STREAMS[call.args.stream]
    start_stream(
        call.extracts, call.store, call.rules, call.args.every
    ).awaitTermination()


@_register_command("query", "query", *_LOAD_OPTIONS)
def _run_named_query(call: _CommandContext) -> DataFrame:
    """Run a predefined query, using stored tables where available."""
    return all_queries()[call.args.query](call.spark, call.model())


@_register_command("sql", "statement", "--store")
def _run_sql(call: _CommandContext) -> DataFrame:
    """Query stored tables by name. Filter on the slice column to prune monthly partitions."""
    for name in call.store.names():
        table = Table(name)
        is_partitioned = call.store.folders(table).keys() - {"none"}
        read = call.store.read_with_slice if is_partitioned else call.store.read
        read(table).createOrReplaceTempView(name)
    return call.spark.sql(call.args.statement)


@_register_command("log", "--store")
def _show_load_log(call: _CommandContext) -> DataFrame:
    """Show the load log, latest step first."""
    return read_load_log(call.store).orderBy("ended", ascending=False)


@_register_command("unused", "--store")
def _list_unused_folders(call: _CommandContext) -> None:
    """List folders no longer referenced by any table. Run only when no load is in progress."""
    for name in call.store.names():
        for folder in call.store.unused_folders(Table(name)):
            print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="duebook", description="A receivables warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        command.add_argument(
            "--rules", type=Path, help="JSON file that overrides business rules"
        )
        command.add_argument(
            "--output", help="write the result here as Parquet, not to the screen"
        )
        command.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    result = args.run(_CommandContext(build_session(), args))
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
