"""Change data feed: the rows added to and removed from a stored table since an earlier version.

Each change row has an ``is_new`` flag: true for an insert and false for a delete. An update to any
column produces one of each. The store retains replaced folders, so the feed only has to diff the
rewritten partitions, regardless of which job rewrote them. Each layer uses the feed to load
incrementally from its upstream layer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, when

from duebook.operators.key_sets import KeySet, sparse_difference
from duebook.sources.metrics import observe_metrics
from duebook.sources.scratch import materialize
from duebook.sources.store import StagedWrite, Table, TableStore


class MaterializedSubset(NamedTuple):
    """Materialized ``rows`` and the partitions (``slices``) they belong to.

    ``former_slices`` contains the partitions of the rows not flagged ``is_new``.
    """

    rows: DataFrame
    slices: frozenset[str]
    former_slices: frozenset[str]

    @classmethod
    def of(cls, df: DataFrame, table: Table) -> MaterializedSubset:
        partition_col = table.slice_column()
        is_old = "NOT is_new" if "is_new" in df.columns else "true"
        previous_partitions = collect_set(when(expr(is_old), partition_col))
        observed_df, observation = observe_metrics(
            df, slices=collect_set(partition_col), former=previous_partitions
        )
        return cls(
            materialize(observed_df, table.name),
            *map(frozenset, observation.get.values()),
        )

    def keys(self, *columns: str) -> KeySet:
        return KeySet(self.rows.selectExpr(*columns))


def read_changes_since(
    store: TableStore,
    version: int,
    tables: Sequence[Table],
    columns: Sequence[str] = ("*",),
    where: str = "true",
) -> DataFrame:
    """Return changes to ``columns`` in rows matching ``where``, tagged with ``table_name``."""

    def read_old_and_new(table: Table) -> list[DataFrame]:
        table_name_expr = f"'{table.name}' AS table_name"
        snapshots = store.rewritten_since(table, version)
        return [
            df.filter(where).selectExpr(*columns, table_name_expr) for df in snapshots
        ]

    old_dfs, new_dfs = zip(*map(read_old_and_new, tables), strict=True)
    return sparse_difference(
        reduce(DataFrame.union, old_dfs), reduce(DataFrame.union, new_dfs)
    )


class ChangeFeed:
    """A per-run cache of ``read_changes_since`` results, shared by loads with the same inputs."""

    def __init__(self, store: TableStore):
        self.store = store
        self._known: dict[tuple, MaterializedSubset] = {}
        self._locks: dict[tuple, Lock] = defaultdict(Lock)

    def since(
        self,
        version: int,
        tables: tuple[Table, ...],
        columns: tuple[str, ...] = ("*",),
        where: str = "true",
    ) -> MaterializedSubset:
        """Return the changes since ``version``, using the first table's partitioning."""
        store = self.store
        changed_parts = (
            store.parts(table, version).keys() ^ store.parts(table) for table in tables
        )
        cache_key = (tables, frozenset().union(*changed_parts), columns, where)
        with self._locks[cache_key]:
            if cache_key not in self._known:
                changes = read_changes_since(store, version, tables, columns, where)
                self._known[cache_key] = MaterializedSubset.of(
                    changes.drop("table_name"), tables[0]
                )
            return self._known[cache_key]

    def record(
        self, table: Table, staged_write: StagedWrite, changes: MaterializedSubset
    ) -> None:
        """Cache the changes made by a staged write to avoid recomputing them."""
        changed_parts = frozenset(self.store.parts(table).keys() ^ staged_write.parts)
        self._known[(table,), changed_parts, ("*",), "true"] = changes


def outcomes(
    changes: DataFrame, key: Sequence[str], amount_col: str | None = None
) -> DataFrame:
    """Classify each changed key as RECOVERED, CORRECTED or REMOVED, with before/after amounts."""
    outcome = """CASE
        WHEN bool_and(is_new) THEN 'RECOVERED' WHEN bool_or(is_new) THEN 'CORRECTED' ELSE 'REMOVED'
    END"""
    filters = (
        {"before": "NOT is_new", "after": "is_new"}
        if amount_col in changes.columns
        else {}
    )
    return changes.groupBy(*key).agg(
        expr(f"{outcome} AS outcome"),
        *(
            expr(
                f"max({amount_col}) FILTER (WHERE {filters[suffix]}) AS amount_{suffix}"
            )
            for suffix in filters
        ),
    )
