from datetime import date
from functools import partial

import pytest

from duebook import TableStore
from duebook.cli import main
from duebook.jobs import tables
from duebook.jobs.locator import update_locator
from duebook.jobs.log import JobRun
from duebook.jobs.lookup import look_up_links
from duebook.session import run_concurrently
from tests.support import rows_of
from tests.work import recorded

PAYMENT_COUNT = 12_000
DAY_SQL_TEMPLATE = "add_months(DATE '2024-01-15', int({} % 6))"


def line(kind, number):
    return f"2000|2024|{kind}{number:06d}|1"


def line_id_sql(kind, number):
    return f"format_string('2000|2024|{kind}%06d|1', {number})"


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Payment n pays invoices 7n and 7n + 1, modulo PAYMENT_COUNT. The last payment and last two invoices are unlinked."""
    store = TableStore(
        spark, str(tmp_path_factory.mktemp("lookup")), row_group_rows=200
    )

    def make_facts(kind, count):
        return spark.range(count).selectExpr(
            f"{line_id_sql(kind, 'id')} AS line_id",
            f"format_string('{kind}%06d', id) AS doc_id",
            "2024 AS fiscal_year",
            f"'{kind}' AS customer_id",
            f"id != {PAYMENT_COUNT} AS is_cleared",
            f"if(is_cleared, {DAY_SQL_TEMPLATE.format('id')}, NULL) AS clearing_date",
            f"{DAY_SQL_TEMPLATE.format('id')} AS doc_date",
            "CAST(id AS DECIMAL(15, 2)) AS amount",
        )

    table_dfs = {
        tables.PAYMENTS_FACT: make_facts("P", PAYMENT_COUNT + 1),
        tables.INVOICES_FACT: make_facts("F", PAYMENT_COUNT + 2),
        tables.UNAPPLIED_PAYMENTS: make_facts("P", PAYMENT_COUNT + 1)
        .filter("NOT is_cleared")
        .drop("doc_id", "fiscal_year")
        .selectExpr("*", "'PENDIENTE_DE_APLICAR' AS reason"),
        tables.PAYMENT_BRIDGE: spark.range(2 * PAYMENT_COUNT).selectExpr(
            f"{line_id_sql('P', 'id div 2')} AS payment_id",
            f"{line_id_sql('F', f'(id div 2 * 7 + id % 2) % {PAYMENT_COUNT}')} AS invoice_id",
            "if(id % 2 = 0, 'GRUPO', 'REFERENCIA') AS link_rule",
            f"{DAY_SQL_TEMPLATE.format('id div 2')} AS clearing_date",
        ),
    }

    def stage_table(table, df):
        combined_df = store.read_or_empty(table).unionByName(
            df, allowMissingColumns=True
        )
        return store.draft(table, combined_df)

    store.commit(
        *run_concurrently(
            spark, [partial(stage_table, *item) for item in table_dfs.items()]
        )
    )
    update_locator(JobRun(store, "test"))
    return store


def test_payment_lookup_returns_invoices_or_unapplied_reason(store):
    applied_id = line("P", 3)
    pending_id = line("P", PAYMENT_COUNT)
    assert rows_of(
        look_up_links(
            store, "PAYMENT", [applied_id, pending_id, "it's none", applied_id]
        )
    ) == [
        (
            "PAYMENT",
            applied_id,
            "P",
            3,
            "GRUPO",
            line("F", 21),
            "F",
            date(2024, 4, 15),
            21,
        ),
        (
            "PAYMENT",
            applied_id,
            "P",
            3,
            "REFERENCIA",
            line("F", 22),
            "F",
            date(2024, 5, 15),
            22,
        ),
        (
            "PAYMENT",
            pending_id,
            "P",
            PAYMENT_COUNT,
            "PENDIENTE_DE_APLICAR",
            None,
            None,
            None,
            None,
        ),
        ("PAYMENT", "it's none", None, None, "NOT_FOUND", None, None, None, None),
    ]


def test_invoice_lookup_returns_payments_or_status(store):
    request_ids = [
        line("F", 21),
        line("F", PAYMENT_COUNT),
        line("F", PAYMENT_COUNT + 1),
        line("P", 3),
    ]
    assert rows_of(
        look_up_links(store, "INVOICE", request_ids),
        "request_id",
        "outcome",
        "other_amount",
    ) == [
        (request_ids[0], "GRUPO", 3),
        (request_ids[0], "REFERENCIA", 6860),
        (request_ids[1], "OPEN", None),
        (request_ids[2], "CLEARED_UNLINKED", None),
        (request_ids[3], "NOT_FOUND", None),
    ]


@pytest.mark.parametrize(("direction", "kind"), [("PAYMENT", "P"), ("INVOICE", "F")])
def test_lookup_skips_most_row_groups(spark, store, tmp_path, direction, kind):
    with recorded(spark, tmp_path) as metrics:
        actual = look_up_links(store, direction, [line(kind, 5000)]).collect()
    assert [row.other_amount > 0 for row in actual] == [True, True]
    # The lookup scans one or two monthly partitions for the linked lines, plus a few row groups.
    assert metrics.rows_read < 2 * PAYMENT_COUNT / 6 + 8 * store.row_group_rows
    assert any(
        "dynamicpruning" in scan["PartitionFilters"]
        for scan, _ in metrics.scans("parquet")
    )


def test_lookup_handles_empty_ids_and_rejects_invalid_direction(store):
    assert look_up_links(store, "INVOICE", []).isEmpty()
    with pytest.raises(ValueError, match="direction"):
        look_up_links(store, "SIDEWAYS", ["x"])


def test_cli_lookup_prints_linked_invoice(store, capsys):
    main(["lookup", "payment", line("P", 0), "--store", store.root.path])
    assert line("F", 1) in capsys.readouterr().out
