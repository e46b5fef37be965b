"""Delete, insert and upsert operations on stored tables.

Each operation reads only the partitions that may contain its keys and rewrites only those that
lose rows. When rows are selected by key, retained rows are copied to new files without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set

from duebook.functions.literals import isin_sql
from duebook.jobs.changes import MaterializedSubset
from duebook.jobs.locator import find_candidate_partitions
from duebook.operators.gate import assert_key_not_null
from duebook.operators.key_sets import KeySet
from duebook.operators.merging import difference, without
from duebook.sources.files import input_bytes
from duebook.sources.metrics import compute_metrics
from duebook.sources.scratch import materialize
from duebook.sources.store import StagedWrite, Table, TableStore

_MAX_FOLDERS = 8


def get_partitions_for_rows(table: Table, *dfs: DataFrame) -> set[str]:
    """Return the partitions of ``table`` that the rows in ``dfs`` belong to."""
    partitions_df = reduce(
        DataFrame.union, [df.select(table.slice_column()) for df in dfs]
    )
    return set(compute_metrics(partitions_df, slices=collect_set("slice"))["slices"])


def apply_changes(
    store: TableStore,
    table: Table,
    changes: MaterializedSubset,
    loaded_through: date | None = None,
) -> StagedWrite:
    """Delete the old rows in ``changes`` and insert the rows flagged ``is_new``.

    A partition with only inserts gets a new folder appended, unless it already has
    ``_MAX_FOLDERS`` folders, in which case it is compacted.
    """
    if not changes.slices:
        return store.draft_unchanged(table, loaded_through)
    fragmented_partitions = {
        name
        for name, folders in store.folders(table).items()
        if len(folders) >= _MAX_FOLDERS
    }
    partitions_to_rewrite = changes.former_slices | (
        changes.slices & fragmented_partitions
    )
    deleted_keys = KeySet(changes.rows.filter("NOT is_new").selectExpr(*table.key))
    retained_df = deleted_keys.without(store.read(table, partitions_to_rewrite))
    inserts_df = changes.rows.filter("is_new")
    return store.draft(
        table,
        inserts_df.drop("is_new"),
        partitions_to_rewrite,
        loaded_through,
        in_place=retained_df,
    )


def sync_table(
    store: TableStore,
    table: Table,
    source_df: DataFrame,
    keys: KeySet | None = None,
    loaded_through: date | None = None,
    within: Collection[str] | None = None,
) -> StagedWrite:
    """Sync the stored rows that match ``keys`` (all rows by default) with ``source_df``.

    If ``within`` is given, only those partitions are read. Stored and source rows are diffed
    first, so only partitions with changes are rewritten.
    """
    if not store.exists(table):
        return store.draft(table, source_df, loaded_through=loaded_through)
    source_df = table.conform(source_df)
    stored_df = store.read(table, within)
    if keys is not None:
        changes = MaterializedSubset.of(
            difference(keys.among(stored_df), source_df), table
        )
        return apply_changes(store, table, changes, loaded_through)
    source_df = materialize(source_df, f"fresh_{table.name}")
    if not (
        changed_partitions := get_partitions_for_rows(
            table, difference(stored_df, source_df)
        )
    ):
        return store.draft_unchanged(table, loaded_through)
    replacement_df = source_df.filter(table.slice_column().isin(*changed_partitions))
    return store.draft(table, replacement_df, changed_partitions, loaded_through)


def delete_and_insert(
    store: TableStore,
    table: Table,
    inserts_df: DataFrame,
    keys: KeySet,
    delete_condition: Column,
    min_partition: str = "",
) -> StagedWrite:
    """Delete stored rows that match ``keys`` or ``delete_condition``, then insert ``inserts_df``.

    ``delete_condition`` must not match rows in partitions that sort before ``min_partition``.
    """
    if not store.exists(table):
        return store.draft(table, inserts_df)
    candidates_df = store.read(
        table, find_candidate_partitions(store, table, keys.keys)
    )
    key_only_matches_df = keys.among(without(candidates_df, where=delete_condition))
    recent_df = store.read_with_slice(table).filter(col("slice") >= min_partition)
    affected_partitions = get_partitions_for_rows(
        table, recent_df.filter(delete_condition), key_only_matches_df
    )
    retained_df = keys.without(
        without(store.read(table, affected_partitions), where=delete_condition)
    )
    return store.draft(table, inserts_df, affected_partitions, in_place=retained_df)


def merge_into_empty(
    store: TableStore,
    table: Table,
    incoming_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    loaded_through: date | None = None,
) -> StagedWrite:
    """Like ``merge_into``, but treat the table as empty. Rows are shuffled once, into buckets."""
    if not input_bytes(incoming_df):
        # The size of a streaming micro-batch is unknown until it is materialized.
        incoming_df = materialize(incoming_df, f"incoming_{table.name}")
    num_buckets = store.buckets_for(table, incoming_df)
    merged_df = merge_fn(incoming_df.repartition(num_buckets, *table.key))
    validated_df = assert_key_not_null(merged_df, table.name, table.key)
    return store.draft(
        table, None, None, loaded_through, in_place=validated_df, buckets=num_buckets
    )


def merge_into(
    store: TableStore,
    table: Table,
    incoming_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    expiry_condition: Column | None = None,
    loaded_through: date | None = None,
) -> StagedWrite:
    """Upsert by the table's key; ``merge_fn`` reduces stored and incoming rows to one per key.

    The table is bucketed by its key. Incoming rows are shuffled into the buckets, and each task
    merges one bucket without shuffling the stored rows. Stored rows that match
    ``expiry_condition`` are deleted first. A null in an incoming key fails the load.
    """
    if not store.folders(table):
        return merge_into_empty(store, table, incoming_df, merge_fn, loaded_through)
    key_cols = list(table.key)
    deduplicated_df = assert_key_not_null(merge_fn(incoming_df), table.name, table.key)
    incoming_df = materialize(
        deduplicated_df.select(incoming_df.columns), f"incoming_{table.name}"
    )
    num_buckets = store.buckets_for(table, incoming_df)
    keys_df = incoming_df.select(key_cols)
    expiry_partitions = (
        set()
        if expiry_condition is None
        else get_partitions_for_rows(table, store.read(table).filter(expiry_condition))
    )
    candidate_partitions = (
        find_candidate_partitions(store, table, keys_df) | expiry_partitions
    )
    with store.read_bucketed(table, candidate_partitions, num_buckets) as stored_df:
        affected_partitions = (
            get_partitions_for_rows(
                table, stored_df.join(keys_df, key_cols, "left_semi")
            )
            | expiry_partitions
        )
        retained_df = without(
            stored_df.filter(isin_sql("slice", affected_partitions)),
            where=expiry_condition,
        )
        # This union order lets Spark detect co-partitioned inputs, except with a single bucket.
        combined_df = incoming_df.repartition(num_buckets, *key_cols).union(
            retained_df.select(incoming_df.columns)
        )
        merged_df = merge_fn(
            combined_df.coalesce(1) if num_buckets == 1 else combined_df
        )
        return store.draft(
            table,
            None,
            affected_partitions,
            loaded_through,
            in_place=merged_df,
            buckets=num_buckets,
        )
