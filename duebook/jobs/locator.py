"""A bitmap index for finding the monthly partitions that contain given keys, without a table scan.

A day's changes affect a few historical months, which cannot be derived from the keys. The partition
index (the *locator*) is a small stored table that provides this mapping. Documents and customers
have serial numbers, so it stores a bitmap of the numbers present for each part of a partition and
each range of ten thousand numbers (the ``run`` column). Bitmaps are sparse maps of their non-zero
64-bit words.

The index is only a read optimization: parts written after its last update are always read, so
results are correct even when it is stale.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from duebook.functions.ledger import IS_TRANSFER, IS_PAYMENT
from duebook.functions.literals import isin_sql
from duebook.jobs import tables
from duebook.jobs.log import JobRun
from duebook.operators.bridge import PAYMENT_SOURCE_EXPRS, INVOICE_TARGET_EXPRS
from duebook.operators.key_sets import KeySet
from duebook.sources.metrics import compute_metrics
from duebook.sources.store import Lineage, Table, TableStore

PARTITION_INDEX = Table(
    "month_locator",
    slice_by="table_name",
    columns="table_name STRING, search STRING, part STRING, run BIGINT, words MAP<INT, BIGINT>",
)

_KEY_RANGE_DIGITS = 4
_BITMAP_BITS = 2**15


@dataclass(frozen=True)
class IndexSpec:
    """Definition of an index over the rows of a table that match ``where``.

    ``key`` lists the indexed columns, the first of which is a serial number. ``derived`` holds the
    SQL expressions for any key columns that are not stored.
    """

    table: Table
    key: tuple[str, ...]
    where: str = "true"
    derived: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.table.name} by {', '.join(self.key)}"

    def keyed(self, df: DataFrame) -> DataFrame:
        return df.filter(self.where).selectExpr("*", *self.derived)

    def position(self) -> str:
        """Return a SQL struct of the index name, key range hash and bit offset for a row's key.

        Non-numeric keys are supported by hashing their suffix.
        """
        serial_column, *other_columns = self.key
        suffix_expr = f"right({serial_column}, {_KEY_RANGE_DIGITS})"
        prefix_expr = (
            f"left({serial_column}, length({serial_column}) - {_KEY_RANGE_DIGITS})"
        )
        range_expr = (
            f"xxhash64('{self.name}', {', '.join([prefix_expr, *other_columns])})"
        )
        bit_expr = f"bigint(pmod(coalesce(try_cast({suffix_expr} AS INT), hash({suffix_expr})), {_BITMAP_BITS}))"
        return (
            f"struct('{self.name}' AS search, {range_expr} AS run, {bit_expr} AS bit)"
        )


_DOCUMENT_KEY = ("doc_id", "fiscal_year")
_SOURCE_KEY = ("source_doc", "source_year")
_TARGET_KEY = ("target_doc", "target_year", "target_is_cleared")
_ITEMS = tables.CLEAN_CLEARED_ITEMS
_PAYMENTS = tables.PAYMENTS_FACT

LINES_BY_DOCUMENT = IndexSpec(_ITEMS, _DOCUMENT_KEY)
LINES_BY_CUSTOMER = IndexSpec(_ITEMS, ("customer_id",))
PAYMENT_LINES_BY_DOC_ID = IndexSpec(_ITEMS, ("doc_id",), IS_PAYMENT)
PAYMENT_LINES_BY_CLEARING_DOC = IndexSpec(_ITEMS, ("clearing_doc",), IS_PAYMENT)
TRANSFERS_BY_CLEARING_GROUP = IndexSpec(
    _ITEMS, ("clearing_doc", "clearing_year"), IS_TRANSFER
)
BANK_LINES_BY_DOCUMENT = (
    IndexSpec(tables.CLEAN_CLEARED_BANK_LINES, _DOCUMENT_KEY),
    IndexSpec(tables.CLEAN_OPEN_BANK_LINES, _DOCUMENT_KEY),
)
PAYMENTS_BY_DOCUMENT = IndexSpec(_PAYMENTS, _DOCUMENT_KEY)
PAYMENTS_BY_CLEARING_DOC = IndexSpec(_PAYMENTS, ("clearing_doc",))
PAYMENTS_BY_SOURCE = IndexSpec(_PAYMENTS, _SOURCE_KEY, derived=PAYMENT_SOURCE_EXPRS)
INVOICES_BY_TARGET = IndexSpec(
    tables.INVOICES_FACT, _TARGET_KEY, derived=INVOICE_TARGET_EXPRS
)
INVOICES_BY_DOCUMENT = IndexSpec(tables.INVOICES_FACT, _DOCUMENT_KEY)
ROUTES_BY_SOURCE = IndexSpec(tables.PAYMENT_ROUTES, _SOURCE_KEY)
ROUTES_BY_TARGET = IndexSpec(tables.PAYMENT_ROUTES, _TARGET_KEY)

_INDEX_SPECS = (
    *(
        IndexSpec(Table(f"raw_{name}"), ("belnr", "gjahr"))
        for name in tables.HISTORY_SOURCES
    ),
    IndexSpec(tables.CLEAN_DOC_HEADERS, _DOCUMENT_KEY),
    *(
        LINES_BY_DOCUMENT,
        LINES_BY_CUSTOMER,
        PAYMENT_LINES_BY_DOC_ID,
        PAYMENT_LINES_BY_CLEARING_DOC,
    ),
    *(
        TRANSFERS_BY_CLEARING_GROUP,
        *BANK_LINES_BY_DOCUMENT,
        PAYMENTS_BY_DOCUMENT,
        PAYMENTS_BY_SOURCE,
    ),
    *(PAYMENTS_BY_CLEARING_DOC, INVOICES_BY_TARGET, INVOICES_BY_DOCUMENT),
    *(ROUTES_BY_SOURCE, ROUTES_BY_TARGET),
)
_INDEXED_TABLES = tuple(dict.fromkeys(spec.table for spec in _INDEX_SPECS))

# Changing the index specs or the index schema invalidates the stored index.
_INDEX_SPECS_DIGEST = sha256(
    repr(
        [(spec.position(), spec.where, spec.derived) for spec in _INDEX_SPECS]
    ).encode()
)
_INDEX_DEFINITION_HASH = sha256(
    _INDEX_SPECS_DIGEST.digest() + PARTITION_INDEX.columns.encode()
).hexdigest()[:16]


def _get_indexed_version(store: TableStore) -> int:
    lineage = store.origin(PARTITION_INDEX)
    return lineage.version if lineage and lineage.rules == _INDEX_DEFINITION_HASH else 0


def _get_parts_added_since(store: TableStore, table: Table, version: int) -> set[str]:
    return store.parts(table).keys() - store.parts(table, version)


def _build_index_rows(store: TableStore, table: Table, parts: set[str]) -> DataFrame:
    """Compute bit positions for the given parts of a table, in one scan for all of its indexes."""
    specs = [spec for spec in _INDEX_SPECS if spec.table == table]
    position_exprs = ", ".join(
        f"if({spec.where}, {spec.position()}, NULL)" for spec in specs
    )
    return (
        store.read_parts(table, parts)
        .selectExpr("*", *(column for spec in specs for column in spec.derived))
        .selectExpr("part", f"inline(array({position_exprs}))")
        .withColumn("table_name", lit(table.name))
        .filter("search IS NOT NULL")
    )


def _build_bitmaps(positions_df: DataFrame) -> DataFrame:
    """Build the bitmaps, first packing bits into integers so Spark can aggregate without a sort."""
    bitmap_key = ("run", "part", "search", "table_name")
    return (
        positions_df.groupBy(*bitmap_key, expr("int(bit div 64) AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .groupBy(*bitmap_key)
        .agg(expr("map_from_entries(collect_list(struct(word, bits))) AS words"))
    )


def update_locator(run: JobRun) -> None:
    """Index the parts written since the last update, and drop the entries for replaced parts."""
    store = run.store
    version = store.version(_INDEXED_TABLES)
    indexed_version = _get_indexed_version(store)
    changed_tables = [
        table
        for table in _INDEXED_TABLES
        if store.slices_changed_since(table, indexed_version)
    ]
    if not changed_tables:
        return
    with run.step(PARTITION_INDEX.name) as step:
        position_dfs = [
            _build_index_rows(
                store, table, _get_parts_added_since(store, table, indexed_version)
            )
            for table in changed_tables
        ]
        index_df = _build_bitmaps(reduce(DataFrame.unionByName, position_dfs))
        table_names = [table.name for table in changed_tables]
        if indexed_version:
            is_current = isin_sql(
                "part",
                [part for table in changed_tables for part in store.parts(table)],
            )
            index_df = index_df.unionByName(
                store.read(PARTITION_INDEX, table_names).filter(is_current)
            )
        staged_write = store.draft(
            PARTITION_INDEX, index_df, table_names if indexed_version else None
        )
        step.commit(staged_write.built_from(Lineage(version, _INDEX_DEFINITION_HASH)))


def _probe_index(store: TableStore, probes: Mapping[IndexSpec, DataFrame]) -> DataFrame:
    """Return the index rows whose bitmap matches at least one probe key."""
    probe_positions = [
        keys_df.selectExpr(f"inline(array({spec.position()}))")
        for spec, keys_df in probes.items()
    ]
    probe_positions = reduce(DataFrame.union, probe_positions).selectExpr(
        "run AS wanted_run", "int(bit) AS bit"
    )
    word_expr = "try_element_at(words, int(bit div 64))"
    is_hit = expr(f"run = wanted_run AND getbit({word_expr}, bit % 64) = 1")
    index_df = store.read(PARTITION_INDEX, {spec.table.name for spec in probes})
    bitmaps_df = index_df.filter(isin_sql("search", [spec.name for spec in probes]))
    return bitmaps_df.join(probe_positions, is_hit, "left_semi")


def _find_candidate_parts(
    store: TableStore, probes: Mapping[IndexSpec, DataFrame]
) -> dict[IndexSpec, set[str]]:
    """Return, for each index spec, the parts that may contain one of its probe keys."""
    indexed_version = _get_indexed_version(store)
    candidates = {
        spec: _get_parts_added_since(store, spec.table, indexed_version)
        for spec in probes
    }
    if specs_to_probe := [
        spec for spec in probes if store.parts(spec.table).keys() - candidates[spec]
    ]:
        hits_df = _probe_index(store, {spec: probes[spec] for spec in specs_to_probe})
        matches = compute_metrics(
            hits_df, places=expr("collect_set(struct(search, part))")
        )["places"]
        for spec in specs_to_probe:
            current_parts = store.parts(spec.table)
            candidates[spec] |= {
                part
                for name, part in matches
                if name == spec.name and part in current_parts
            }
    return candidates


def find(store: TableStore, *probes: tuple[IndexSpec, KeySet]) -> Sequence[DataFrame]:
    """Return the stored rows matching each probe's keys, reading only the candidate parts."""
    parts = _find_candidate_parts(
        store, {spec: key_set.keys for spec, key_set in probes}
    )

    def read_matching_rows(spec: IndexSpec, key_set: KeySet) -> DataFrame:
        df = store.read_parts(spec.table, parts[spec]).drop("part")
        return key_set.among(spec.keyed(df)).selectExpr(*df.columns)

    return [read_matching_rows(*probe) for probe in probes]


def find_partitions_for_keys(
    store: TableStore, spec: IndexSpec, keys_df: DataFrame
) -> set[str]:
    """Return the partitions that may contain one of the keys."""
    return set(
        map(
            store.parts(spec.table).get,
            _find_candidate_parts(store, {spec: keys_df})[spec],
        )
    )


def find_candidate_partitions(
    store: TableStore, table: Table, keys_df: DataFrame
) -> set[str]:
    """Call ``find_partitions_for_keys`` with the first usable index, or else return all partitions."""
    for spec in _INDEX_SPECS:
        is_usable = spec.where == "true" and set(spec.key) <= set(keys_df.columns)
        if spec.table.name == table.name and is_usable:
            return find_partitions_for_keys(store, spec, keys_df)
    return set(store.folders(table))


def read_matching_partitions(
    store: TableStore, table: Table, df: DataFrame
) -> DataFrame:
    """Read the table partitions that the rows of ``df`` map to, using dynamic partition pruning."""
    # Spark only prunes using a join side that has a filter. This side has at most one row per partition.
    partitions_df = df.select(table.slice_column()).filter("slice > ''").distinct()
    return (
        store.read_with_slice(table)
        .join(broadcast(partitions_df), "slice", "semi")
        .drop("slice")
    )
