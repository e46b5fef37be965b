"""Check that full-history jobs minimize the number of shuffles and the width of shuffled rows."""

from datetime import date

import pytest
from pyspark.sql.functions import lit
from duebook.jobs import tables
from duebook.operators.ledger import (
    CLEARING_COLUMNS,
    build_cleared_item_history,
    combine_ledger,
)
from duebook.operators.skew import skew_join
from duebook.sources.schemas import SOURCE_TABLES
from duebook.sources.scratch import materialize
from duebook.sources.store import Table
from tests.support import rows_of
from tests.work import recorded, without_broadcasts

ROW_COUNT = 3000
DAY = date(2026, 7, 6)


@pytest.fixture(scope="module")
def session(spark):
    return without_broadcasts(spark)


def cleared_items(session, rules):
    """Build synthetic raw lines, cleared across three years and padded with hash text."""
    lines_df = session.range(ROW_COUNT, numPartitions=1).selectExpr(
        *(
            "string(id) AS belnr",
            "'2022' AS gjahr",
            "'001' AS buzei",
            "'0000000001' AS kunnr",
        ),
        *(
            f"'{rules.tenant}' AS mandt",
            "'1000' AS bukrs",
            "CAST(id AS DECIMAL(13, 2)) AS dmbtr",
        ),
        *("concat(2022 + id % 3, '0615') AS augdt", "sha2(string(id), 512) AS sgtxt"),
    )
    return lines_df.to(SOURCE_TABLES["cleared_items"].schema)


def test_reopened_lines_are_detected_without_reshuffling_history(
    session, rules, tmp_path
):
    extract_df = cleared_items(session, rules).withColumn("extract_date", lit(DAY))
    history_df = build_cleared_item_history(
        materialize(extract_df, "extract"), rules, CLEARING_COLUMNS
    )
    reopened_df = materialize(history_df.filter("doc_id IN ('1', '2')"), "reopened")

    with recorded(session, tmp_path) as metrics:
        actual = rows_of(
            combine_ledger(history_df, reopened_df, rules), "is_current", "doc_id"
        )

    assert len(actual) == ROW_COUNT + 2
    assert [doc_id for is_current, doc_id in actual if not is_current] == ["1", "2"]
    assert metrics.rows_shuffled == ROW_COUNT + 2


def test_skew_join_has_low_shuffle_overhead_per_row(session, tmp_path):
    df = session.range(100_000, numPartitions=1)
    keys_df = session.range(2)
    shuffle_bytes = []
    for joined_df in (
        df.join(keys_df, "id", "left_semi"),
        skew_join(df, keys_df, ["id"], "left_semi"),
    ):
        with recorded(session, tmp_path) as metrics:
            assert rows_of(joined_df) == [(0,), (1,)]
        shuffle_bytes.append(metrics.bytes_shuffled)
    assert shuffle_bytes[1] - shuffle_bytes[0] < 100_000 * 7.5
