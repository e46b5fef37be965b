"""Check that operations on large tables minimize shuffles and sorts. All data is synthetic."""

from datetime import date

import pytest

from duebook import Extracts, Receivables, TableStore
from duebook.functions.dates import MonthRange
from duebook.jobs import locator, tables
from duebook.jobs.changes import read_changes_since
from duebook.jobs.checks import audit_changes
from duebook.jobs.log import JobRun
from duebook.operators import bridge, forecast, payments
from duebook.operators.ledger import with_line_id
from duebook.operators.skew import skew_join
from duebook.operators.versions import attach_versions
from duebook.sources.schemas import SOURCE_TABLES
from duebook.sources.scratch import materialize
from duebook.sources.store import Table
from tests.support import assert_same_table, frame, rows_of
from tests.work import recorded, without_broadcasts

ROW_COUNT = 4000
DAY = date(2026, 9, 4)


@pytest.fixture(scope="module")
def session(spark):
    return without_broadcasts(spark)


def nodes(plan):
    yield plan["nodeName"]
    for child in plan["children"]:
        yield from nodes(child)


def store_lines(store, table, ids):
    """Append one line per ID to the table. Even IDs are cleared in June and odd IDs in July."""
    lines_df = store.spark.range(ids.start, ids.stop, numPartitions=1).selectExpr(
        *(
            "string(9000000000 + id) AS doc_id",
            "2026 AS fiscal_year",
            "'2000' AS company",
        ),
        *("1 AS line_no", "make_date(2026, int(6 + id % 2), 1) AS clearing_date"),
    )
    combined_df = store.read_or_empty(table).unionByName(
        lines_df, allowMissingColumns=True
    )
    store.commit(store.draft(table, combined_df))
    return lines_df


def test_locator_is_built_without_sort_aggregate(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    lines_df = store_lines(store, tables.CLEAN_CLEARED_ITEMS, range(ROW_COUNT))

    with recorded(spark, tmp_path) as metrics:
        locator.update_locator(JobRun(store, "test"))

    assert not any("SortAggregate" in nodes(plan) for plan in metrics.plans)
    for offset, month in ((0, "2026-06"), (63, "2026-07"), (64, "2026-06")):
        keys_df = lines_df.filter(f"doc_id = '{9000000000 + offset}'")
        assert locator.find_partitions_for_keys(
            store, locator.LINES_BY_DOCUMENT, keys_df
        ) == {month}


@pytest.fixture(scope="module")
def rewritten(session, tmp_path_factory):
    """A wide table whose second version inserts row 1, deletes row 2 and swaps two values in row 3."""
    store = TableStore(session, str(tmp_path_factory.mktemp("rewritten")))
    table = Table("lines", ("id",))
    padding_expr = "sha2(string(id), 512)"
    ids_df = session.range(ROW_COUNT, numPartitions=1)
    before_df = ids_df.selectExpr(
        "id", f"{padding_expr} AS text", "string(NULL) AS note"
    )
    after_df = before_df.selectExpr(
        "id", "if(id = 3, note, text) text", "if(id = 3, text, note) note"
    )
    for df in (before_df.filter("id != 1"), after_df.filter("id != 2")):
        store.commit(store.draft(table, df))
    return store, table


def test_change_feed_shuffles_full_rows_only_when_changed(session, rewritten, tmp_path):
    store, table = rewritten
    with recorded(session, tmp_path) as metrics:
        actual = rows_of(read_changes_since(store, 1, [table]), "id", "is_new")

    assert actual == [(1, True), (2, False), (3, False), (3, True)]
    assert metrics.bytes_shuffled < 2 * ROW_COUNT * 32


def test_changes_are_counted_without_shuffling_unchanged_rows(
    session, rewritten, tmp_path
):
    with recorded(session, tmp_path) as metrics:
        assert rows_of(audit_changes(*rewritten, 1)) == [
            ("none", 1, 1, 1, ROW_COUNT - 1)
        ]

    assert metrics.bytes_shuffled < 2 * ROW_COUNT * 32


@pytest.fixture(scope="module")
def wide_extracts(session, rules, tmp_path_factory):
    """Payment lines padded with hash text. Line 1 is duplicated, 2 is corrected and 3 is reopened."""
    columns = (
        *(
            "string(id) AS belnr",
            "'2026' AS gjahr",
            "'001' AS buzei",
            "'0000000001' AS kunnr",
        ),
        *(
            f"'{rules.tenant}' AS mandt",
            "'2000' AS bukrs",
            "'DZ' AS blart",
            "'20260615' AS augdt",
        ),
    )

    def make_lines(ids_df, text_expr="sha2(string(id), 512)"):
        df = ids_df.selectExpr(*columns, f"{text_expr} AS sgtxt")
        return df.to(SOURCE_TABLES["cleared_items"].schema)

    extracts = Extracts(session, str(tmp_path_factory.mktemp("wide")))
    initial_ids_df = session.range(ROW_COUNT, numPartitions=1).union(
        session.range(1, 2)
    )
    extracts.land("cleared_items", date(2026, 7, 6), make_lines(initial_ids_df))
    extracts.land("cleared_items", DAY, make_lines(session.range(2, 3), "'corrected'"))
    reopened_df = make_lines(session.range(3, 4)).to(SOURCE_TABLES["open_items"].schema)
    extracts.land("open_items", DAY, reopened_df)
    return extracts


def test_lines_extracted_once_are_not_shuffled(session, wide_extracts, tmp_path):
    with recorded(session, tmp_path) as metrics:
        lines_df = Receivables(wide_extracts, DAY).matching_lines

    assert lines_df.count() == ROW_COUNT + 1
    assert rows_of(lines_df.filter("line_text = 'corrected'"), "doc_id") == [("2",)]
    assert rows_of(lines_df.filter("NOT is_current"), "doc_id", "is_cleared") == [
        ("3", True)
    ]
    assert metrics.bytes_shuffled < ROW_COUNT * 32


def test_split_ledger_matches_fully_merged_ledger(spark, session, odd_dir):
    split_model, full_model = (
        Receivables(Extracts(s, odd_dir), DAY) for s in (session, spark)
    )
    assert_same_table(split_model.matching_lines, full_model.matching_lines)


@pytest.fixture(scope="module")
def deposits(session):
    """One cleared deposit per document, each in its own clearing group."""
    lines_df = session.range(ROW_COUNT, numPartitions=1).selectExpr(
        *(
            "'2000' AS company",
            "2026 AS fiscal_year",
            "string(id) AS doc_id",
            "1 AS line_no",
        ),
        *(
            "'7' AS customer_id",
            "'DZ' AS doc_type",
            "'11' AS posting_key",
            "'H' AS side",
        ),
        *(
            f"DATE '2026-06-15' AS {name}_date"
            for name in ("doc", "posting", "due", "clearing")
        ),
        *(
            "concat('g', id) AS clearing_doc",
            "2026 AS clearing_year",
            "string(NULL) AS line_text",
        ),
        *("1.00 AS amount", "true AS is_cleared", "true AS is_current"),
    )
    return materialize(lines_df, "deposits")


def test_document_attributes_are_joined_in_one_shuffle(
    session, deposits, rules, tmp_path
):
    doc_schema = "doc_id STRING, fiscal_year INT"
    reversal_schema = "company STRING, reversal_indicator STRING, reversal_doc STRING, reversal_year INT"
    account_rows = [("1", 2026, "bank"), ("1", 2025, "old"), ("2", None, "undated")]
    reversal_rows = [
        ("3", 2026, "2000", "2", "1", 2026),
        ("4", 2026, "1000", "2", "1", 2026),
    ]
    accounts_df = frame(session, f"{doc_schema}, cash_account STRING", *account_rows)
    reversals_df = frame(session, f"{doc_schema}, {reversal_schema}", *reversal_rows)
    commercial_df = frame(session, "customer_id STRING, in_scope BOOLEAN", ("7", True))
    customers_df = frame(
        session, "customer_id STRING, customer_type STRING", ("7", "PADRE")
    )

    with recorded(session, tmp_path) as metrics:
        screened_df = payments.screen_payments(
            deposits, accounts_df, commercial_df, customers_df, rules
        )
        lines_df = materialize(
            payments.select_netting_lines(screened_df, reversals_df), "lines"
        )

    assert lines_df.count() == ROW_COUNT
    assert rows_of(
        lines_df.dropna(subset="cash_account"), "doc_id", "cash_account"
    ) == [("1", "bank")]
    assert rows_of(lines_df.filter("is_reversal"), "doc_id") == [("3",)]
    # Allow one shuffle each for the customers, the child document list and the documents.
    assert metrics.rows_shuffled < 3.5 * ROW_COUNT


def test_skew_join_shuffle_size_is_comparable_to_plain_join(session, tmp_path):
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
    assert shuffle_bytes[1] < 1.05 * shuffle_bytes[0]


def test_unapplied_reasons_are_computed_only_for_unmatched_payments(
    session, deposits, tmp_path
):
    target_schema = "target_doc STRING, target_year INT, target_is_cleared BOOLEAN"
    hop_schema = f"child_doc STRING, {target_schema}, link_rule STRING, feeders BIGINT"
    header_schema = (
        "doc_id STRING, fiscal_year INT, company STRING, reversal_indicator STRING"
    )
    outcomes_df = bridge.with_outcomes(
        deposits,
        bridge.with_source_key(deposits.filter("doc_id NOT IN ('1', '2', '3')")),
        frame(session, f"{target_schema}, invoice_count BIGINT", ("t", 2026, True, 1)),
        frame(session, hop_schema, ("g1", "t", 2026, True, "SEGUNDO_SALTO", 2)),
        frame(
            session, header_schema, ("2", 2026, "2000", "1"), ("4", 2026, "2000", "1")
        ),
    )

    with recorded(session, tmp_path) as metrics:
        actual = rows_of(
            outcomes_df.filter(f"outcome != '{bridge.APPLIED}'"), "doc_id", "outcome"
        )

    assert actual == [
        ("1", "CADENA_AMBIGUA"),
        ("2", "REVERSADO"),
        ("3", "SIN_APLICACION"),
    ]
    assert outcomes_df.count() == ROW_COUNT
    assert metrics.rows_shuffled < 3.5 * ROW_COUNT


def test_invoices_are_materialized_without_line_id(session, deposits, tmp_path):
    model = Receivables(Extracts(session, str(tmp_path)), DAY)
    model.use_stored("scoped_invoices", with_line_id(deposits))

    assert_same_table(model.invoices, with_line_id(deposits))
    assert "line_id" not in session.read.parquet(*model.invoices.inputFiles()).columns


def test_customer_version_join_does_not_shuffle_line_id(session, deposits, tmp_path):
    schema = "customer_id STRING, valid_from DATE, version_no INT"
    history_df = frame(session, schema, ("7", date(2026, 1, 1), 1))
    model = Receivables(Extracts(session, str(tmp_path)), DAY)
    shuffle_bytes = []
    model.use_stored("scoped_invoices", with_line_id(deposits))
    for name in ("commercial_history", "credit_history"):
        model.use_stored(name, history_df)

    for df in (
        model.invoices_fact,
        attach_versions(deposits, history_df, history_df, "posting_date"),
    ):
        with recorded(session, tmp_path) as metrics:
            assert len(rows_of(df)) == ROW_COUNT
        shuffle_bytes.append(metrics.bytes_shuffled)

    assert shuffle_bytes[0] == shuffle_bytes[1]


def test_proration_merges_only_lines_with_duplicate_keys(
    session, wide_extracts, tmp_path
):
    with recorded(session, tmp_path) as metrics:
        lines_df = Receivables(wide_extracts, DAY).cleared_lines

    assert lines_df.count() == ROW_COUNT
    assert rows_of(lines_df.filter("line_text = 'corrected'"), "doc_id") == [("2",)]
    assert metrics.bytes_shuffled < ROW_COUNT * 32


def test_highly_compressible_data_still_gets_task_sized_buckets(spark, store):
    keys_df = materialize(spark.range(2_000_000), "keys")
    assert store.buckets_for(Table("lines", ("id",)), keys_df) >= 4


def test_paid_date_join_skips_invoices_not_open_at_any_cutoff(
    session, deposits, tmp_path
):
    june = date(2026, 6, 1)
    doc_date_expr = "if(doc_id = '1', DATE '2026-05-20', doc_date) AS doc_date"
    invoices_df = with_line_id(
        deposits.selectExpr("* EXCEPT (doc_date)", doc_date_expr)
    )
    routes_df = bridge.with_target_key(
        deposits.filter("doc_id = '1'"), "doc_date AS last_payment_date"
    )
    cutoffs_df = frame(
        session, "month_start DATE, cutoff DATE", (june, date(2026, 6, 4))
    )
    paid_df = bridge.with_paid_dates(invoices_df, routes_df)

    with recorded(session, tmp_path) as metrics:
        portfolio_df = forecast.build_aged_portfolio(
            paid_df, cutoffs_df, MonthRange(june, june)
        )
        assert rows_of(portfolio_df, "line_id", "collected") == [("2000|2026|1|1", 1)]

    assert metrics.rows_shuffled < 10
