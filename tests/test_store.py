from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error

from duebook import TableStore
from duebook.jobs.log import JobRun, read_load_log
from duebook.jobs.updates import delete_and_insert, sync_table
from duebook.operators.key_sets import KeySet
from duebook.sources.store import Lineage, Table
from tests.support import frame, physical_plan, rows_of
from tests.work import recorded

LINES_TABLE = Table("lines", ("id",), "year")
OTHER_TABLE = Table("other")
INITIAL_ROWS = [(1, 2024), (2, 2025), (3, 2026), (4, None)]


@pytest.fixture
def lines(spark):
    return lambda *rows: frame(spark, "id INT, year INT", *rows)


@pytest.fixture
def loaded(store, lines):
    store.commit(
        store.draft(LINES_TABLE, lines(*INITIAL_ROWS), loaded_through=date(2026, 9, 4))
    )
    return store


def test_reading_missing_table_raises(store):
    with pytest.raises(LookupError, match="lines"):
        store.read(LINES_TABLE)


@pytest.mark.parametrize("table", [LINES_TABLE, OTHER_TABLE])
def test_empty_table_preserves_schema(store, lines, table):
    store.commit(store.draft(table, lines()))
    assert store.read(table).dtypes == lines().dtypes
    assert store.read(table).isEmpty()


def test_commit_is_atomic_and_existing_readers_keep_their_snapshot(loaded, lines):
    snapshot_df = loaded.read(LINES_TABLE)
    drafts = [
        loaded.draft(table, lines((9, 2026))) for table in (LINES_TABLE, OTHER_TABLE)
    ]
    assert rows_of(loaded.read(LINES_TABLE)) == INITIAL_ROWS
    assert not loaded.exists(OTHER_TABLE)

    loaded.commit(*drafts)

    assert (
        rows_of(loaded.read(LINES_TABLE))
        == rows_of(loaded.read(OTHER_TABLE))
        == [(9, 2026)]
    )
    assert rows_of(snapshot_df) == INITIAL_ROWS


def test_reopened_store_reads_latest_commit(spark, loaded, lines):
    loaded.commit(loaded.draft(OTHER_TABLE, lines()))
    reopened_store = TableStore(spark, loaded.root.path)
    assert reopened_store.names() == ["lines", "other"]
    assert reopened_store.loaded_through(LINES_TABLE) == date(2026, 9, 4)


def test_commit_rejects_stale_draft_after_concurrent_write(spark, loaded, lines):
    stale_draft = loaded.draft(LINES_TABLE, lines((8, 2026)), ["2026"])
    concurrent_store = TableStore(spark, loaded.root.path)
    concurrent_store.commit(
        concurrent_store.draft(LINES_TABLE, lines((9, 2024)), ["2024"])
    )
    with pytest.raises(RuntimeError, match="changed"):
        loaded.commit(stale_draft)


def test_partition_overwrite_rejects_schema_mismatch(spark, loaded):
    with pytest.raises(ValueError, match="columns"):
        loaded.draft(LINES_TABLE, frame(spark, "id STRING, year INT"), ["2026"])


def test_declared_schema_enforces_column_order_and_types(store, lines):
    table = Table("declared", columns="year INT, id INT")
    assert store.read_or_empty(table).columns == ["year", "id"]
    assert rows_of(store.written(store.draft(table, lines((1, 2024))))) == [(2024, 1)]
    with pytest.raises(ValueError, match="bigint"):
        store.draft(table, lines().selectExpr("year", "bigint(id) AS id"))


def test_moved_row_is_not_duplicated_and_other_partitions_are_not_rewritten(
    loaded, lines
):
    paths_before = loaded.folders(LINES_TABLE)
    updates_df = lines((1, 2026))

    in_window = col("year") >= 2026
    loaded.commit(
        delete_and_insert(
            loaded, LINES_TABLE, updates_df, KeySet(updates_df.select("id")), in_window
        )
    )

    assert rows_of(loaded.read(LINES_TABLE)) == [(1, 2026), (2, 2025), (4, None)]
    paths_after = loaded.folders(LINES_TABLE)
    assert {
        name for name in paths_before if paths_before[name] == paths_after.get(name)
    } == {"2025", "none"}


def test_directory_is_unused_only_after_all_its_partitions_are_replaced(loaded, lines):
    [initial_path] = loaded.folders(LINES_TABLE)["2024"]
    loaded.commit(loaded.draft(LINES_TABLE, lines((1, 2024)), ["2024"]))
    assert loaded.unused_folders(LINES_TABLE) == []
    loaded.commit(loaded.draft(LINES_TABLE, lines((2, 2025)), ["2025", "2026", "none"]))
    assert loaded.unused_folders(LINES_TABLE) == [
        initial_path.removesuffix("/slice=2024")
    ]


def test_sync_rewrites_only_changed_partitions(loaded, lines):
    paths_before = loaded.folders(LINES_TABLE)
    updates_df = lines((1, 2024), (2, 2026))

    keys = KeySet(lines((1, 0), (2, 0), (4, 0)).select("id"))
    loaded.commit(sync_table(loaded, LINES_TABLE, updates_df, keys))
    version = loaded.version([LINES_TABLE])
    loaded.commit(sync_table(loaded, LINES_TABLE, loaded.read(LINES_TABLE)))

    assert rows_of(loaded.read(LINES_TABLE)) == [(1, 2024), (2, 2026), (3, 2026)]
    assert loaded.folders(LINES_TABLE)["2024"] == paths_before["2024"]
    assert loaded.version([LINES_TABLE]) == version
    assert list(map(rows_of, loaded.rewritten_since(LINES_TABLE, 1))) == [
        [(2, 2025), (4, None)],
        [(2, 2026)],
    ]


def test_directory_is_retained_until_downstream_tables_are_refreshed(loaded, lines):
    loaded.commit(
        loaded.draft(OTHER_TABLE, lines()).built_from(
            Lineage(loaded.version([LINES_TABLE]), "rules")
        )
    )
    loaded.commit(loaded.draft(LINES_TABLE, lines((9, 2026))))
    assert loaded.unused_folders(LINES_TABLE) == []
    latest_lineage = Lineage(loaded.version([LINES_TABLE]), "rules")
    loaded.commit(loaded.draft_unchanged(OTHER_TABLE).built_from(latest_lineage))
    assert len(loaded.unused_folders(LINES_TABLE)) == 1


def test_partition_pruning_applies_across_all_loads(loaded, lines):
    loaded.commit(loaded.draft(LINES_TABLE, lines((9, 2026)), ()))
    filtered_df = loaded.read_with_slice(Table(LINES_TABLE.name)).filter(
        "slice = '2026'"
    )
    assert rows_of(filtered_df) == [(3, 2026, "2026"), (9, 2026, "2026")]
    assert "PartitionFilters: [isnotnull(slice" in physical_plan(filtered_df)


def test_failed_step_is_logged_and_leaves_table_unchanged(loaded, lines):
    run = JobRun(loaded, "job")
    with run.step("sound") as step:
        step.commit(loaded.draft(OTHER_TABLE, lines((1, 1), (2, 2))))
    failing_df = lines((5, 2026)).withColumn(
        "id", raise_error("disk on fire").cast("int")
    )
    with pytest.raises(Exception, match="disk on fire"), run.step("broken") as step:
        step.commit(loaded.draft(LINES_TABLE, failing_df))

    assert rows_of(loaded.read(LINES_TABLE)) == INITIAL_ROWS
    columns = (
        "step",
        "status",
        "row_count",
        "message LIKE '%on fire%'",
        "started <= ended",
    )
    assert rows_of(read_load_log(loaded), *columns) == [
        ("broken", "FAILED", None, True, True),
        ("sound", "OK", 2, None, True),
    ]


def test_rows_are_counted_during_write_without_extra_job(spark, store, lines, tmp_path):
    df = lines(*INITIAL_ROWS)
    with recorded(spark, tmp_path) as metrics, JobRun(store, "job").step(
        "load"
    ) as step:
        step.commit(store.draft(OTHER_TABLE, df))
    assert (step.row_count, metrics.jobs) == (4, 1)
    assert [
        store.draft(LINES_TABLE, batch_df).row_count
        for batch_df in (df, df.filter("id > 9"))
    ] == [4, 0]
