"""Assembling the DuckDB statements that restate the queries.

A ``.sql`` file is one SELECT over the extract tables and over the other files that it lists in
``-- uses: a, b`` lines. ``previous_a`` stands for ``a`` over the extracts of the previous run.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files

from duebook.queries.defaults import PREVIOUS_RUN
from duebook.sources.schemas import SOURCE_TABLES

_USES_DIRECTIVE = "-- uses:"
_PREVIOUS_PREFIX = "previous_"


@cache
def _read_sql_files() -> dict[str, str]:
    folders = [entry for entry in files(__package__).iterdir() if entry.is_dir()]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }


def _steps(name: str) -> dict[str, str]:
    """The SQL of ``name`` and of everything that it builds on, inputs first."""
    if name.startswith(_PREVIOUS_PREFIX):
        extracts = {
            table: f"SELECT * FROM {table} WHERE extract_date <= DATE '{PREVIOUS_RUN}'"
            for table in SOURCE_TABLES
        }
        return {
            name: _build_cte_query(
                extracts | _steps(name.removeprefix(_PREVIOUS_PREFIX))
            )
        }
    steps: dict[str, str] = {}
    for line in _read_sql_files()[name].splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for used in line.removeprefix(_USES_DIRECTIVE).split(","):
                steps |= _steps(used.strip())
    return steps | {name: _read_sql_files()[name]}


def _build_cte_query(steps: dict[str, str]) -> str:
    definitions = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in steps.items())
    return f"WITH {definitions}\nSELECT * FROM {list(steps)[-1]}"


def has_statement(name: str) -> bool:
    return name in _read_sql_files()


def statement(name: str) -> str:
    """A self-contained statement for the query ``name``, over views of the extract tables."""
    return _build_cte_query(_steps(name))
