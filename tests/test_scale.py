"""Tests for query plan properties that only matter at scale."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc, desc, expr, row_number, spark_partition_id

from duebook import Extracts, Receivables
from duebook.operators import breakdown, bridge
from duebook.operators.allocation import allocate_payments
from duebook.operators.skew import fan_out_join, row_number_within_groups, skew_join
from duebook.sources.scratch import iterate_until, materialize
from tests.support import assert_same_table, frame, physical_plan, rows_of

EMPTY_STEPS_SCHEMA = (
    "child_doc STRING, target_doc STRING, target_year INT, target_is_cleared BOOLEAN, "
    "link_rule STRING, feeders BIGINT"
)


@pytest.fixture(scope="module")
def tight(spark):
    """Return a session with 8 KB AQE size thresholds and no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    return session


@pytest.fixture(scope="module")
def lopsided(tight):
    return tight.range(20_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 = 0, id, 7) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_joining_an_aggregate(tight, lopsided, how):
    totals_df = tight.range(5000).groupBy(expr("id AS key")).count()
    joined_df = skew_join(lopsided, totals_df, ["key"], how)
    aggregated_df = joined_df.groupBy("key").sum()
    aggregated_df.collect()
    assert "skew=true" in physical_plan(aggregated_df)
    assert_same_table(joined_df, lopsided.join(totals_df, "key", how))


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_join(frame(spark, "key INT"), frame(spark, "key BIGINT"), ["key"])


def rows_per_partition(df):
    return [count for _, count in rows_of(df.groupBy(spark_partition_id()).count())]


def test_fan_out_join_distributes_hot_key_across_partitions(tight, lopsided):
    left_df = tight.range(9).selectExpr("id AS payment", "id % 3 + 6 AS key")
    joined_df = fan_out_join(left_df, lopsided, ["key"], cell_pairs=300)
    assert_same_table(joined_df, left_df.join(lopsided, "key"))
    assert (
        max(partition_sizes := rows_per_partition(joined_df)) < sum(partition_sizes) / 4
    )


def make_clearing_group(spark, num_lines):
    """Build the cleared lines of one clearing group, with both payment and invoice columns."""
    return spark.range(num_lines, numPartitions=1).selectExpr(
        *(f"string(id) AS {name}" for name in ("line_id", "payment_id", "doc_id")),
        *(f"'G' AS {name}" for name in ("customer_id", "clearing_doc", "resolved_doc")),
        *(f"2026 AS {name}_year" for name in ("fiscal", "clearing", "resolved")),
        *(
            f"DATE '2026-01-01' AS {name}_date"
            for name in ("doc", "clearing", "paid", "due")
        ),
        *("true AS is_cleared", "'11' AS posting_key", "string(NULL) AS reason"),
        *("1.00 AS amount", "1.00 AS resolved_total"),
    )


@pytest.mark.parametrize("sizes", [(500, 20_000), (5000, 1999), (20_000, 500)], ids=str)
@pytest.mark.parametrize("job", ["bridge", "allocation"])
def test_large_group_join_is_distributed_with_default_config(spark, job, sizes):
    payments, invoices = (
        materialize(make_clearing_group(spark, size), "group") for size in sizes
    )
    if job == "bridge":
        routes = bridge.routes(
            payments, bridge.invoice_targets(invoices), frame(spark, EMPTY_STEPS_SCHEMA)
        )
        pairs = bridge.payment_bridge(payments, materialize(routes, "routes"), invoices)
    else:
        customers = frame(spark, "customer_id STRING, customer_type STRING")
        pairs = allocate_payments(payments.drop("due_date"), invoices, customers)
    partition_sizes = rows_per_partition(pairs)
    assert sum(partition_sizes) == sizes[0] * sizes[1]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_row_number_within_groups_matches_window_function(lopsided):
    df = lopsided.selectExpr("id", "key = 7 AS is_hot", "id % 5 AS amount")
    order_by = [desc("amount"), asc("id")]
    expected = row_number().over(Window.partitionBy("is_hot").orderBy(*order_by))
    assert_same_table(
        row_number_within_groups(df, ["is_hot"], order_by, "n"),
        df.withColumn("n", expected),
    )


def test_paid_dates_for_large_group_avoid_many_to_many_join(spark):
    group_exprs = ("'G' AS clearing_doc", "2026 AS clearing_year", "true AS is_cleared")
    date_exprs = (
        "date_add(DATE '2026-01-01', int(id % 31)) AS doc_date",
        "doc_date AS due_date",
    )
    lines = spark.range(200_000).selectExpr(
        "string(id) AS doc_id",
        "2026 AS fiscal_year",
        "'11' AS posting_key",
        *group_exprs,
        *date_exprs,
    )
    lines = materialize(lines, "huge_group")
    routes = bridge.routes(
        lines, bridge.invoice_targets(lines), frame(spark, EMPTY_STEPS_SCHEMA)
    )
    assert rows_of(routes, "payment_count", "invoice_count") == [(200_000, 200_000)]
    paid_date_counts = (
        bridge.with_paid_dates(lines, routes).groupBy("paid_date").count()
    )
    assert rows_of(paid_date_counts) == [(date(2026, 1, 31), 200_000)]


@pytest.mark.parametrize("files", [1, 4])
def test_narrow_merge_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, odd_extracts, tmp_path, files
):
    run_date = date(2026, 8, 6)
    extracts = odd_extracts
    if files > 1:
        extracts = Extracts(spark, str(tmp_path))
        df = odd_extracts.read("cleared_items").repartition(files)
        df.write.parquet(extracts.path("cleared_items"))

    plan = physical_plan(Receivables(extracts, run_date).clean.cleared_items("amount"))

    read_columns = set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    )
    assert read_columns == {
        "belnr",
        "mandt",
        "bukrs",
        "kunnr",
        "gjahr",
        "buzei",
        "dmbtr",
        "extract_date",
    }
    assert "EqualTo(mandt,400)" in plan
    assert "LessThanOrEqual(extract_date,2026-08-06)" in plan
    assert plan.count("hashpartitioning") == 1
    assert plan.index("partial_min_by") < plan.index("hashpartitioning")


def test_top_n_limit_is_applied_before_shuffle(spark):
    invoices = spark.range(1000).selectExpr(
        "string(id) AS line_id",
        "string(id) AS customer_id",
        *(f"id % 4 AS {name}" for name in ("slice_no", "days_to_pay", "amount")),
        *(
            f"date_from_unix_date(id) AS {name}"
            for name in ("doc_date", "due_date", "paid_date")
        ),
    )
    customers = frame(spark, "customer_id STRING, customer_name STRING")
    assert "100, Partial" in physical_plan(
        breakdown.get_top_invoices_by_slice(invoices, customers)
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    [path] = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_iterate_until_retains_only_last_checkpoint(spark):
    def is_done(df):
        return df.first().id == 3

    result_df = iterate_until(
        spark.range(1), lambda df: df.selectExpr("id + 1 AS id"), is_done, "counter"
    )

    scratch_dir = Path(result_df.inputFiles()[0].removeprefix("file:")).parents[2]
    assert (
        rows_of(result_df) == [(3,)] and len(list(scratch_dir.glob("counter-*"))) == 1
    )
