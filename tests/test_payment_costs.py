"""Check that payment screening and netting avoid unnecessary shuffles. All data is synthetic."""

from datetime import date

import pytest

from duebook import Extracts, Receivables
from duebook.operators import payments
from duebook.sources.schemas import SOURCE_TABLES
from duebook.sources.scratch import materialize
from tests.support import frame, rows_of
from tests.work import recorded, without_broadcasts

ROW_COUNT = 4000
DAY = date(2026, 9, 4)


@pytest.fixture(scope="module")
def session(spark):
    return without_broadcasts(spark)


@pytest.fixture(scope="module")
def deposits(session):
    """One deposit per document, spread evenly across four customers in a single clearing group."""
    lines_df = session.range(ROW_COUNT, numPartitions=1).selectExpr(
        *(
            "'2000' AS company",
            "2026 AS fiscal_year",
            "string(id) AS doc_id",
            "1 AS line_no",
        ),
        *("string(id % 4) AS customer_id", "'DZ' AS doc_type", "'11' AS posting_key"),
        *(
            f"DATE '2026-06-15' AS {name}_date"
            for name in ("doc", "posting", "clearing")
        ),
        *("'g' AS clearing_doc", "2026 AS clearing_year", "string(NULL) AS line_text"),
        *("'H' AS side", "1.00 AS amount", "true AS is_cleared", "true AS is_current"),
    )
    return materialize(lines_df, "deposits")


def test_payments_are_not_shuffled_by_customer(session, deposits, rules, tmp_path):
    scope_rows = [("0", True), ("0", True), ("1", True), ("1", False), ("2", False)]
    type_rows = [("0", "PADRE"), ("1", "TRANSITORIA"), ("2", "TRANSITORIA")]
    accounts_df = frame(session, "doc_id STRING, fiscal_year INT, cash_account STRING")
    commercial_df = frame(session, "customer_id STRING, in_scope BOOLEAN", *scope_rows)
    customers_df = frame(
        session, "customer_id STRING, customer_type STRING", *type_rows
    )

    with recorded(session, tmp_path) as metrics:
        screened_df = payments.screen_payments(
            deposits, accounts_df, commercial_df, customers_df, rules
        )
        actual = rows_of(screened_df.groupBy("customer_id", "rejection").count())

    rejections = (None, "GATEWAY_SETTLEMENT", "OUT_OF_SCOPE", "OUT_OF_SCOPE")
    assert actual == [
        (str(i), rejection, ROW_COUNT // 4) for i, rejection in enumerate(rejections)
    ]
    assert metrics.rows_shuffled < 1.5 * ROW_COUNT


def test_netting_shuffles_only_reversed_documents(session, deposits, tmp_path):
    """Reversals 4 and 5 both reference document 0, but only 4 belongs to the same customer."""
    lines_df = deposits.selectExpr(
        *("* EXCEPT (amount)", "'bank' AS cash_account", "true AS is_candidate"),
        *(
            "doc_id IN ('4', '5') AS is_reversal",
            "if(is_reversal, -amount, amount) AS amount",
        ),
        *("if(is_reversal, '0', NULL) AS reversal_doc", "2026 AS reversal_year"),
    )

    with recorded(session, tmp_path) as metrics:
        actual = rows_of(payments.net_reversals(lines_df), "int(doc_id)")

    assert actual == [(doc_id,) for doc_id in range(ROW_COUNT) if doc_id != 5]
    assert metrics.rows_shuffled < ROW_COUNT / 4


def test_only_headers_ever_flagged_as_reversed_are_merged(session, rules, tmp_path):
    """Document 1 stays reversed. The later extract clears the reversal flag on 2 and sets it on 3."""
    extracts = Extracts(session, str(tmp_path / "extracts"))
    for day, start_id, reversed_ids in ((date(2026, 7, 6), 0, "1, 2"), (DAY, 2, "3")):
        headers_df = session.range(start_id, ROW_COUNT, numPartitions=1).selectExpr(
            *(
                "string(id) AS belnr",
                "'2026' AS gjahr",
                "'2000' AS bukrs",
                "'DZ' AS blart",
            ),
            *(
                f"'{rules.tenant}' AS mandt",
                f"if(id IN ({reversed_ids}), '1', ' ') AS xreversal",
            ),
        )
        extracts.land(
            "doc_headers", day, headers_df.to(SOURCE_TABLES["doc_headers"].schema)
        )

    with recorded(session, tmp_path) as metrics:
        actual = rows_of(Receivables(extracts, DAY).reversed_documents, "doc_id")

    assert actual == [("1",), ("3",)]
    assert metrics.rows_shuffled < ROW_COUNT / 4
