from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from duebook.operators import merging
from duebook.operators.quality import version_violations
from duebook.operators.versions import extend_versions, join_version_as_of
from tests.support import assert_same_rows, frame, rows_of

SNAPSHOT_SCHEMA = (
    "customer_id STRING, valid_from DATE, region STRING, terms STRING, channel STRING"
)
TRACKED_COLUMNS = ("region", "terms")


def test_merge_updates_only_refreshed_columns_and_overwrites_with_null(spark):
    df = frame(
        spark,
        "id INT, frozen STRING, refreshed STRING, extract_date DATE",
        (1, "new", None, "2026-08-06"),
        (1, None, "old", "2026-07-06"),
        (1, None, "old", "2026-07-06"),
    )
    merged_df = merging.merge_history(
        merging.to_history_rows(df), ["id"], ["refreshed"]
    )
    assert rows_of(merged_df) == [(1, None, None, date(2026, 7, 6), date(2026, 8, 6))]


def test_scd1_upsert_and_insert_only_loads(spark):
    stored_df = frame(spark, "id INT, name STRING", (1, "edited"), (2, "gone"))
    incoming_df = frame(spark, "id INT, name STRING", (1, None), (3, "new"))
    other_rows = [(2, "gone"), (3, "new")]
    assert rows_of(merging.upsert_members(stored_df, incoming_df, ["id"])) == [
        (1, None),
        *other_rows,
    ]
    assert rows_of(merging.insert_new_members(stored_df, incoming_df, ["id"])) == [
        (1, "edited"),
        *other_rows,
    ]


def test_delete_keeps_rows_where_condition_is_null(spark):
    stored_df = frame(
        spark, "id INT, year INT", (1, 2024), (2, None), (3, 2025), (4, 2025)
    )
    remaining_df = merging.without(
        stored_df, frame(spark, "id INT", (3,)), col("year") == 2024
    )
    assert rows_of(remaining_df, "id") == [(2,), (4,)]


def random_snapshots(seed):
    rng = Random(seed)
    values = ["a", "a", "a", "b", None]
    return [
        (str(customer_id), date(2026, 1, day), *rng.choices(values, k=3))
        for day in range(1, 13)
        for customer_id in range(15)
        if rng.random() < 0.7
    ]


def reference_versions(snapshots):
    history = {}
    for customer_id, day, *attributes in snapshots:
        versions = history.setdefault(customer_id, [])
        if versions and versions[-1][5:7] == attributes[:2]:
            continue
        if versions:
            versions[-1][3:5] = [day - timedelta(1), False]
        versions.append([customer_id, len(versions) + 1, day, None, True, *attributes])
    return [tuple(version) for versions in history.values() for version in versions]


@pytest.mark.parametrize(
    "loads", [[(1, 12)], [(1, 1), (2, 7), (8, 12)], [(1, 6), (1, 6), (3, 12)]]
)
def test_scd2_versions_are_independent_of_batching_and_replays(spark, loads):
    snapshots = random_snapshots(seed=1)
    history_df = None
    for first, last in loads:
        batch_df = frame(
            spark,
            SNAPSHOT_SCHEMA,
            *(row for row in snapshots if first <= row[1].day <= last)
        )
        history_df = extend_versions(history_df, batch_df, TRACKED_COLUMNS).checkpoint()
    assert_same_rows(rows_of(history_df), reference_versions(snapshots))


def test_as_of_join_matches_one_version_after_same_day_changes(spark):
    history_df = None
    for day, region in [
        ("2026-07-01", "north"),
        ("2026-07-10", "typo"),
        ("2026-07-10", "south"),
    ]:
        snapshot_df = frame(spark, SNAPSHOT_SCHEMA, ("1", day, region, None, None))
        history_df = extend_versions(
            history_df, snapshot_df, TRACKED_COLUMNS
        ).checkpoint()
    days = ["2026-06-30", "2026-07-09", "2026-07-10", None]
    facts_df = frame(
        spark, "customer_id STRING, day DATE", *(("1", day) for day in days)
    )

    actual = rows_of(
        join_version_as_of(facts_df, history_df, "day"), "day(day)", "region"
    )

    assert actual == [(None, None), (9, "north"), (10, "south"), (30, None)]
    assert rows_of(version_violations(history_df, "customer_id")) == [(1, 3, 0, 0)]
