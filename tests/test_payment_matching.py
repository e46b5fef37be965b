"""Example-based tests for payment-to-invoice linking and proration. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from duebook import Extracts, Receivables
from duebook.queries.quality import ledger_cash_waterfall
from tests.odd_extracts import DEPOSIT_TEXT, write_extracts
from tests.support import rows_of

TODAY = date(2026, 9, 4)
ROW_DEFAULTS = {"mandt": "400", "bukrs": "2000", "gjahr": "2026", "extract_date": TODAY}
SHOP = "0010000001"
OTHER_SHOP = "0010000002"
GATEWAY = "0010000003"
OUT_OF_SCOPE = "0090000001"


def line(doc_id, clearing_doc, number=1, amount="100", **columns):
    dates = {
        "bldat": "20260731",
        "budat": "20260731",
        "augdt": clearing_doc and "20260805",
    }
    base_fields = {
        "belnr": doc_id,
        "buzei": f"{number:03d}",
        "kunnr": SHOP,
        "dmbtr": Decimal(amount),
    }
    return (
        ROW_DEFAULTS
        | dates
        | base_fields
        | {"augbl": clearing_doc, "auggj": "2026"}
        | columns
    )


def deposit(doc_id, clearing_doc=None, **columns):
    defaults = {"blart": "DZ", "bschl": "11", "shkzg": "H", "sgtxt": DEPOSIT_TEXT}
    return line(doc_id, clearing_doc, **defaults | columns)


def passed_on(doc_id, clearing_doc=None, **columns):
    return deposit(doc_id, clearing_doc, bschl="15", **columns)


def invoice(doc_id, clearing_doc=None, **columns):
    return line(
        doc_id,
        clearing_doc,
        **{"blart": "F1", "shkzg": "S", "bldat": "20260601"} | columns,
    )


def header(doc_id, reversal_indicator, reversal_doc):
    reversal_fields = {
        "xreversal": reversal_indicator,
        "stblg": reversal_doc,
        "stjah": "2026",
    }
    return ROW_DEFAULTS | {"belnr": doc_id, "blart": "DZ"} | reversal_fields


# Document IDs are prefixed with the name of their test case to keep cases isolated.
CLEARED_ROWS = [
    *(deposit(f"batch-p{number}", "batch-g") for number in (1, 2)),
    *(invoice(f"batch-i{number}", "batch-g") for number in (1, 2, 3)),
    deposit("hop-p", "hop-child", amount="90"),
    *(
        passed_on("hop-child", "hop-g", number=number, sgtxt=None)
        for number in (1, 2, 3)
    ),
    invoice("hop-i1", "hop-g", amount="60"),
    invoice("hop-i2", "hop-g", amount="40"),
    *(deposit(f"mixed-p{number}", "mixed-child") for number in (1, 2)),
    passed_on("mixed-child", "mixed-g"),
    invoice("mixed-i", "mixed-g"),
    deposit("partial-p", "partial-child"),
    invoice("partial-cleared", "partial-g"),
    deposit("adjusted-p", "adjusted-child"),
    passed_on("adjusted-child", "adjusted-g"),
    deposit("reversed-p", "reversed-g"),
    deposit("reversed-r", "reversed-g", bschl="02", shkzg="S", sgtxt="Anulado"),
    deposit("bounced-p", "bounced-g", sgtxt="CHEQUE DEVUELTO"),
    deposit("bounced-r", "bounced-g", bschl="02", shkzg="S"),
    deposit("reset-p", "reset-g"),
    invoice("reset-i", "reset-g"),
    deposit("foreign-gateway", "foreign-g", kunnr=GATEWAY),
    deposit("foreign-scope", "foreign-g", kunnr=OUT_OF_SCOPE),
    deposit("foreign-account", "foreign-g"),
    deposit("timing-p", "timing-g"),
    invoice("timing-late", "timing-g", zfbdt="20260630"),
    invoice("timing-month", "timing-g", zfbdt="20260601", zbd1t=Decimal(30)),
    invoice("timing-early", "timing-g", zfbdt="20260801"),
    invoice("timing-new", "timing-g", zfbdt="20260801", bldat="20260702"),
    deposit("refund-p", "refund-g"),
    line("refund-out", "refund-g", blart="SA", sgtxt="REEMBOLSO", amount="99.01"),
    deposit("short-p", "short-g"),
    line("short-out", "short-g", blart="SA", sgtxt="REEMBOLSO", amount="99.00"),
    line("counter-p", "counter-g", blart="CP", shkzg="H", amount="7"),
    deposit("shared-p", "shared-g"),
    invoice("shared-i", "shared-g", kunnr=OTHER_SHOP),
]
OPEN = [
    *(
        passed_on("partial-child", number=number, rebzg=invoice_ref, rebzj="2026")
        for number, invoice_ref in enumerate(
            ["partial-i", "partial-i", "partial-cleared", "V"], start=1
        )
    ),
    invoice("partial-i"),
    invoice("V"),
    deposit("reset-p", "reset-g"),
    deposit("technical-p", bschl="08", shkzg="S"),
]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    names = {
        SHOP: "Casa Pex",
        OTHER_SHOP: "Casa Olt",
        GATEWAY: "ZUNIPAGO",
        OUT_OF_SCOPE: "Staff",
    }
    active_customers = [
        ROW_DEFAULTS | {"kunnr": number, "loevm": " ", "name1": name}
        for number, name in names.items()
    ]
    bank_fields = {"src": "BSIS", "hkont": "0000113090"}
    folder = write_extracts(
        tmp_path_factory.mktemp("cases"),
        cleared_items=CLEARED_ROWS,
        open_items=OPEN,
        doc_headers=[
            header("reversed-p", "1", "reversed-r"),
            header("reversed-r", "2", "reversed-p"),
            header("bounced-r", "2", "bounced-p"),
        ],
        bank_lines=[deposit("foreign-account", **bank_fields)],
        customer_master=[
            row | {"stcd1": f"TAX{row['kunnr']}"} for row in active_customers
        ],
        sales_areas=[
            row | {"vkorg": "2000", "vtweg": "10", "spart": "01"}
            for row in active_customers
        ],
    )
    return Receivables(Extracts(spark, folder), TODAY)


def doc(column):
    return f"split_part({column}, '|', 3)"


def make_case_filter(rows):
    return lambda case: [row for row in rows if row[0].startswith(f"{case}-")]


@pytest.fixture(scope="module")
def payments(model):
    return make_case_filter(rows_of(model.outcomes, "doc_id", "amount", "outcome"))


@pytest.fixture(scope="module")
def links(model):
    return make_case_filter(
        rows_of(model.payment_bridge, doc("payment_id"), doc("invoice_id"), "link_rule")
    )


@pytest.fixture(scope="module")
def shares(model):
    columns = (doc("payment_id"), f"coalesce(reason, {doc('invoice_id')})", "allocated")
    return make_case_filter(rows_of(model.payment_allocation, *columns))


def test_clearing_group_links_every_payment_to_every_invoice(links):
    expected = [
        (f"batch-p{p}", f"batch-i{i}", "GRUPO") for p in (1, 2) for i in (1, 2, 3)
    ]
    assert links("batch") == expected


def test_child_document_lines_in_same_clearing_group_count_as_one_hop(links):
    assert links("hop") == [
        ("hop-p", f"hop-i{number}", "SEGUNDO_SALTO") for number in (1, 2)
    ]


def test_child_document_with_multiple_payments_is_not_counted_or_linked(
    payments, links
):
    assert payments("mixed") == [
        (f"mixed-p{number}", 100, "CADENA_AMBIGUA") for number in (1, 2)
    ]
    assert links("mixed") == []


def test_partial_payment_links_once_and_only_to_open_invoice(links):
    assert links("partial") == [("partial-p", "partial-i", "REFERENCIA")]


def test_reversed_payment_nets_to_zero(payments):
    assert payments("reversed") == [
        ("reversed-p", 100, "REVERSADO"),
        ("reversed-r", -100, "REVERSADO"),
    ]


def test_reversal_of_excluded_line_is_not_subtracted(payments):
    assert payments("bounced") == []


def test_collections_omit_gateways_out_of_scope_customers_and_excluded_accounts(
    payments,
):
    assert payments("foreign") == []


@pytest.mark.parametrize(
    ("case", "amount", "reason"),
    [
        ("reset", 100, "PENDIENTE_DE_APLICAR"),
        ("technical", -100, "LINEA_TECNICA"),
        ("adjusted", 100, "LIQUIDA_NO_FACTURA"),
        ("refund", 100, "SIN_APLICACION"),
    ],
)
def test_unapplied_payment_reasons(payments, case, amount, reason):
    assert payments(case) == [(f"{case}-p", amount, reason)]


def test_days_to_pay_cohort_and_slice_derive_from_payment_date(model):
    get_invoices = make_case_filter(
        rows_of(model.paid_invoices, "doc_id", "days_to_pay", "cohort", "slice_no")
    )
    assert get_invoices("timing") == [
        ("timing-early", -1, "PAGO_ANTICIPADO", 3),
        ("timing-late", 31, "PAGO_A_VENCIMIENTO", 4),
        ("timing-month", 30, "PAGO_A_MES", 1),
        ("timing-new", -1, "PAGO_ANTICIPADO", 2),
    ]
    assert get_invoices("reset") == [("reset-i", None, None, None)]


def test_deposit_is_prorated_by_invoice_amount(shares):
    assert shares("hop") == [("hop-p", "hop-i1", 54), ("hop-p", "hop-i2", 36)]


def test_reconciliation_batch_is_not_prorated(shares):
    assert shares("batch") == [
        (f"batch-p{number}", "LOTE_CONCILIACION", 100) for number in (1, 2)
    ]


def test_refund_must_match_within_one_currency_unit(shares):
    assert shares("refund") == []
    assert shares("short") == [("short-p", "SIN_FACTURA_IDENTIFICADA", 100)]


def test_payments_are_not_prorated_across_legal_entities(shares, links):
    assert shares("shared") == []
    assert links("shared") == [("shared-p", "shared-i", "GRUPO")]


def test_every_payment_line_is_counted_or_excluded_by_one_rule(spark, model):
    assert rows_of(ledger_cash_waterfall(spark, model).drop("month_start")) == [
        ("CHILD_DOCUMENT", 6, 600, 0, 600),
        ("COUNTED", 15, 1290, 200, 1090),
        ("COUNTER_PAYMENT", 1, 7, 0, 7),
        ("EXCLUDED_ACCOUNT", 1, 100, 0, 100),
        ("GATEWAY_SETTLEMENT", 1, 100, 0, 100),
        ("OTHER_TEXT", 4, 400, 0, 400),
        ("OUT_OF_SCOPE", 1, 100, 0, 100),
        ("UNMATCHED_REVERSAL", 1, 0, 100, -100),
    ]
