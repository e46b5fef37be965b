"""Update cost must scale with the change: read few monthly partitions and shuffle no history."""

from functools import partial

import pytest
from pyspark.sql.functions import col, expr

from duebook import TableStore
from duebook.jobs import locator, tables
from duebook.jobs.log import JobRun
from duebook.jobs.updates import delete_and_insert, merge_into, sync_table
from duebook.operators.key_sets import BloomFilter, KeySet
from duebook.operators.merging import merge_history
from duebook.sources.buckets import bucket_count
from duebook.sources.scratch import materialize
from duebook.sources.store import Table
from tests.support import frame, physical_plan, rows_of
from tests.work import recorded, without_broadcasts

LINES_TABLE = Table("lines", ("id",), "month")
MONTHS, PER_MONTH = 10, 2000
merge = partial(merge_history, key=["id"], refreshed=["month"])


@pytest.fixture(scope="module")
def session(spark):
    return without_broadcasts(spark)


def lines(session, ids, month_expr=f"id div {PER_MONTH}", day=1):
    extract_exprs = (
        f"make_date(2026, 1, {day}) AS {prefix}_extract" for prefix in ("first", "last")
    )
    df = session.range(ids.start, ids.stop, ids.step)
    return df.selectExpr("id", f"int({month_expr}) AS month", *extract_exprs)


def count_rows_by_month(store):
    return dict(rows_of(store.read(LINES_TABLE).groupBy("month").count()))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(session):
    df = session.range(200_000).selectExpr(
        "id % 1000 AS low", "string(id div 1000) AS high"
    )
    filtered_df = df.filter(BloomFilter(df.filter("low < 100")).may_hold())
    [(true_positives, false_positives)] = rows_of(
        filtered_df, "count_if(low < 100)", "count_if(low >= 100)"
    )
    assert true_positives == 20_000 and false_positives < 180_000 / 100


@pytest.mark.parametrize("ids", [[], [1, 1, 3, None, 99]])
def test_key_set_filters_match_semi_and_anti_joins(session, ids):
    df = frame(session, "id INT", (1,), (1,), (2,), (3,), (None,))
    keys = KeySet.of(frame(session, "id INT", *((key,) for key in ids)))
    assert rows_of(keys.among(df)) == rows_of(df.join(keys.keys, "id", "semi"))
    assert rows_of(keys.without(df)) == rows_of(df.join(keys.keys, "id", "anti"))


def test_window_refresh_does_not_shuffle_history(session, tmp_path):
    store = TableStore(session, str(tmp_path / "store"))
    store.commit(store.draft(LINES_TABLE, lines(session, range(MONTHS * PER_MONTH))))
    recleared_df = lines(session, range(0, MONTHS * PER_MONTH, 100), MONTHS)
    keys = KeySet.of(recleared_df.select("id"))

    with recorded(session, tmp_path) as metrics:
        store.commit(
            delete_and_insert(
                store, LINES_TABLE, recleared_df, keys, col("month") >= MONTHS
            )
        )

    assert count_rows_by_month(store) == dict.fromkeys(
        range(MONTHS), PER_MONTH - 20
    ) | {MONTHS: 200}
    assert metrics.rows_shuffled < 10 * 200


@pytest.mark.parametrize("buckets", [1, 4])
def test_merge_does_not_shuffle_target_rows(session, tmp_path, buckets):
    store = TableStore(session, str(tmp_path / "it's a store"))
    store.commit(
        store.draft(
            LINES_TABLE, lines(session, range(MONTHS * PER_MONTH)), buckets=buckets
        )
    )
    paths_before = store.folders(LINES_TABLE)
    source_df = lines(session, range(4000, 24_000, 4000), MONTHS, day=2)

    with recorded(session, tmp_path) as metrics:
        store.commit(merge_into(store, LINES_TABLE, source_df, merge))

    target_scans = metrics.scans("default.duebook_")
    assert len(target_scans) >= 2 and not any(
        is_shuffled for _, is_shuffled in target_scans
    )
    assert buckets == 1 or all(scan["Bucketed"] == "true" for scan, _ in target_scans)
    assert metrics.rows_shuffled <= 3 * 5
    rewritten = {
        name
        for name, paths in store.folders(LINES_TABLE).items()
        if paths != paths_before.get(name)
    }
    assert rewritten == {"2", "4", "6", "8", "10"}
    new_partition_df = store.read(LINES_TABLE, ["10"])
    assert rows_of(new_partition_df, "id", "day(first_extract)")[-2:] == [
        (16_000, 1),
        (20_000, 2),
    ]
    assert sum(count_rows_by_month(store).values()) == MONTHS * PER_MONTH + 1


def test_growing_table_is_rebucketed_one_partition_at_a_time(session, tmp_path):
    assert [bucket_count(size, 10) for size in (0, 10, 11, 21, 10**15)] == [
        1,
        1,
        2,
        4,
        2**16,
    ]
    coarse_store, fine_store = (
        TableStore(session, str(tmp_path), size) for size in (2**30, 2**13)
    )
    coarse_store.commit(
        merge_into(
            coarse_store, LINES_TABLE, lines(session, range(3 * PER_MONTH)), merge
        )
    )

    for day, ids in enumerate((range(1), range(0, 2 * PER_MONTH, PER_MONTH)), 2):
        fine_store.commit(
            merge_into(fine_store, LINES_TABLE, lines(session, ids, day=day), merge)
        )

    assert [
        "-buckets1/" in path for [path] in fine_store.folders(LINES_TABLE).values()
    ].count(True) == 1
    assert count_rows_by_month(fine_store) == dict.fromkeys(range(3), PER_MONTH)


def test_append_only_partition_is_compacted_only_at_directory_limit(spark, store):
    for start in range(7):
        store.commit(
            store.draft(
                LINES_TABLE, lines(spark, range(start, start + 1)), replacing=()
            )
        )
    dir_counts = []
    for batch_df in (lines(spark, range(7, 8)), lines(spark, range(8, 9))):
        store.commit(
            sync_table(store, LINES_TABLE, batch_df, KeySet(batch_df.select("id")))
        )
        dir_counts.append(len(store.folders(LINES_TABLE)["0"]))
    assert (dir_counts, count_rows_by_month(store)) == ([8, 1], {0: 9})


def test_merge_rejects_null_keys(session, tmp_path):
    source_df = lines(session, range(3)).withColumn("id", expr("nullif(id, 1)"))
    with pytest.raises(Exception, match="lines got a row with a null key"):
        merge_into(TableStore(session, str(tmp_path)), LINES_TABLE, source_df, merge)


def test_locator_finds_partitions_for_keys_without_false_negatives(spark, store, rows):
    table = tables.CLEAN_CLEARED_ITEMS
    lookup = locator.LINES_BY_DOCUMENT

    def load_items(*items):
        items_df = rows("doc_id fiscal_year clearing_date", *items)
        full_schema_df = (
            store.read_or_empty(table)
            .limit(0)
            .unionByName(items_df, allowMissingColumns=True)
        )
        store.commit(
            store.draft(table, full_schema_df, [day[:7] for *_, day in items if day])
        )

    def find_partitions(*keys):
        return locator.find_partitions_for_keys(
            store, lookup, rows("doc_id fiscal_year", *keys)
        )

    load_items(
        ("9000000007", 2025, "2025-01-09"),
        ("9000000007", 2026, "2026-01-09"),
        ("9000000008", 2026, "2026-02-09"),
        ("9000019999", 2026, "2026-03-09"),
        ("é", 2026, None),
    )
    assert len(find_partitions(("9000000007", 2026))) == 5
    locator.update_locator(JobRun(store, "test"))
    assert find_partitions(
        ("9000000007", 2026), ("9000000009", 2026), (None, 2026)
    ) == {"2026-01"}
    assert find_partitions(("9000019999", 2026), ("é", 2026)) == {"2026-03", "none"}

    load_items(("9000000009", 2026, "2026-02-09"))
    assert find_partitions(("9000000007", 2025)) == {"2025-01", "2026-02"}
    locator.update_locator(JobRun(store, "test"))
    assert find_partitions(("9000000007", 2025), ("9000000008", 2026)) == {"2025-01"}
    assert find_partitions(("9000000009", 2026)) == {"2026-02"}


def test_default_bucket_size_splits_60_mb_table_into_multiple_buckets(spark, store):
    hashes_df = spark.range(480_000).selectExpr("id", "sha2(string(id), 512) AS text")
    assert store.buckets_for(LINES_TABLE, materialize(hashes_df, "noise")) >= 4


def test_merge_into_empty_table_costs_same_as_initial_load(session, tmp_path):
    new_store, empty_store = (
        TableStore(session, str(tmp_path / name)) for name in ("fresh", "empty")
    )
    empty_store.commit(
        merge_into(empty_store, LINES_TABLE, lines(session, range(0)), merge)
    )
    costs = []
    for store in (new_store, empty_store):
        with recorded(session, tmp_path) as metrics:
            store.commit(
                merge_into(
                    store, LINES_TABLE, lines(session, range(2 * PER_MONTH)), merge
                )
            )
        assert count_rows_by_month(store) == {0: PER_MONTH, 1: PER_MONTH}
        costs.append((metrics.rows_shuffled, metrics.jobs))
    assert costs[0] == costs[1]


def test_initial_load_shuffles_once_and_writes_one_file_per_bucket(session, tmp_path):
    store = TableStore(session, str(tmp_path / "store"), bucket_bytes=2**13)
    source_df = materialize(lines(session, range(2 * PER_MONTH)), "lines")
    num_buckets = store.buckets_for(LINES_TABLE, source_df)

    with recorded(session, tmp_path) as metrics:
        store.commit(merge_into(store, LINES_TABLE, source_df, merge))

    assert count_rows_by_month(store) == {0: PER_MONTH, 1: PER_MONTH}
    assert metrics.rows_shuffled == 2 * PER_MONTH
    assert (
        num_buckets > 1 and len(store.read(LINES_TABLE).inputFiles()) == 2 * num_buckets
    )


def test_initial_batch_without_input_files_is_bucketed_by_size(session, tmp_path):
    store = TableStore(session, str(tmp_path), bucket_bytes=2**13)
    store.commit(
        merge_into(store, LINES_TABLE, lines(session, range(2 * PER_MONTH)), merge)
    )
    assert not any(
        "-buckets1/" in path for [path] in store.folders(LINES_TABLE).values()
    )
    assert count_rows_by_month(store) == {0: PER_MONTH, 1: PER_MONTH}


def test_large_key_set_is_not_broadcast_despite_small_file_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    df = session.range(200_000).selectExpr("id % 500 AS low", "id div 500 AS high")
    keys = KeySet.of(df.filter("high > 0"))
    for result_df, expected_count in (
        (keys.among(df), 199_500),
        (keys.without(df), 500),
    ):
        assert "BroadcastHashJoin" not in physical_plan(result_df)
        assert result_df.count() == expected_count
    assert "BroadcastHashJoin" in physical_plan(
        KeySet.of(df.filter("high = 0")).among(df)
    )
