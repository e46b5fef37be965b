"""Joins and rankings that stay parallel under heavy data skew.

One marketplace can account for a third of the ledger, and one clearing run can settle millions
of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from duebook.sources.scratch import materialize


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    residual: str | None = None,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys in ``left`` across tasks.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and no
    downstream operator relies on the join's partitioning. That rules out a join against an
    aggregate, or two joins on the same key. Adding the key's hash to the join condition forces
    dedicated shuffles. Spark still broadcasts a side that is small enough at runtime.

    ``residual`` is an additional SQL join predicate over columns from both sides.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[name] != right_types[name] for name in on):
        raise TypeError(
            f"the join keys {list(on)} must have the same types on both sides"
        )
    right_keys = {name: f"_right_{name}" for name in on}
    right = right.selectExpr(
        *(f"{name} AS {right_keys.get(name, name)}" for name in right_types)
    )
    # Hashes compress poorly, so compute them in the join condition to keep them out of the shuffle.
    hash_condition = (
        f"hash({', '.join(right_keys)}) = hash({', '.join(right_keys.values())})"
    )
    conditions = [
        hash_condition,
        *(f"{left_key} = {right_key}" for left_key, right_key in right_keys.items()),
    ]
    if residual:
        conditions.append(f"({residual})")
    joined = left.join(right, expr(" AND ".join(conditions)), how)
    return joined.drop(*right_keys.values())


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, on: Sequence[str], cell_pairs: int
) -> DataFrame:
    """Compute salt counts that split each key's output into near-square cells of ``cell_pairs``."""
    tagged_keys = left.selectExpr(*on, "true AS is_left").union(
        right.selectExpr(*on, "false")
    )
    return (
        tagged_keys.groupBy(*on)
        .agg(
            expr("greatest(count_if(is_left), 1D) AS lefts"),
            expr("greatest(count_if(NOT is_left), 1D) AS rights"),
        )
        .selectExpr(
            *on,
            f"ceil(lefts * rights / {cell_pairs}) AS cells",
            "least(ceil(sqrt(cells * lefts / rights)), cells) AS _left_lanes",
            "ceil(cells / _left_lanes) AS _right_lanes",
        )
        .filter("cells > 1")
        .drop("cells")
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], cell_pairs: int = 50_000
) -> DataFrame:
    """Run a salted inner join for keys whose output may be far larger than their input.

    Each key's output is split into a grid, which for most keys is a single cell. Each row is
    hashed to one salt value for its own side and replicated across all salt values of the other.
    AQE only considers input size and would coalesce the partitions or broadcast a side, so both
    the partition count and the join strategy are set explicitly.
    """
    salt_counts = materialize(
        _compute_salt_counts(left, right, on, cell_pairs), "grids"
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_key = [*on, "_left_lane", "_right_lane"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt_exprs = (
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce(_{side}_lanes, 1)) AS _{side}_lane",
            f"explode(sequence(0L, coalesce(_{other_side}_lanes, 1) - 1)) AS _{other_side}_lane",
        )
        salted = skew_join(df, salt_counts, on, "left").selectExpr(
            *df.columns, *salt_exprs
        )
        return salted.repartition(num_partitions, *salted_key)

    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left").hint("merge"), salted_key
    )
    return joined.drop("_left_lane", "_right_lane")


def row_number_within_groups(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[Column],
    output_column: str,
) -> DataFrame:
    """Compute ``row_number`` per group without sorting an entire group in one task.

    Rows are range-partitioned and numbered within each partition, then offset by the group's row
    count in earlier partitions. ``group_columns`` must not contain nulls, and ``order_by`` must
    not produce ties.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_columns, *order_by)
        .sortWithinPartitions(*group_columns, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        ),
        "ranged_rows",
    )
    cumulative_window = Window.partitionBy(*group_columns).orderBy("_range")
    offsets = (
        partitioned.groupBy(*group_columns, "_range")
        .agg(expr("count(*) AS size"), expr("min(_id) AS first_id"))
        .withColumn("reach", F.sum("size").over(cumulative_window))
        .selectExpr(*group_columns, "_range", "reach - size - first_id + 1 AS _shift")
    )
    return skew_join(partitioned, offsets, [*group_columns, "_range"]).selectExpr(
        *df.columns, f"_id + _shift AS {output_column}"
    )
