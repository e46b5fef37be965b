"""Keys and Spark SQL expressions for ledger lines, using the clean layer's column names."""

# The most selective column comes first to minimize the cost of sorting by the key.
DOCUMENT_KEY = ("doc_id", "fiscal_year", "company")
LINE_KEY = (*DOCUMENT_KEY, "line_no")
BANK_LINE_KEY = (*LINE_KEY, "account")
CLEARING_GROUP_KEY = ("clearing_doc", "clearing_year")

LINE_ID = "concat_ws('|', company, fiscal_year, doc_id, line_no)"

# Standard ERP codes. Document types: DZ payment, CP counter payment, F* and D1 invoice. Posting
# keys on payment documents: 11 deposit, 15 payment. Sides: S debit, H credit.
IS_PAYMENT = "(doc_type = 'DZ')"
IS_COUNTER_PAYMENT = "(doc_type = 'CP')"
IS_DEPOSIT = f"({IS_PAYMENT} AND posting_key = '11')"
IS_TRANSFER = f"({IS_PAYMENT} AND posting_key = '15')"
IS_INVOICE = "(side = 'S' AND (doc_type LIKE 'F%' OR doc_type = 'D1'))"
IS_CASH_POSTING = "(posting_key IN ('11', '15'))"
HAS_CLEARING_GROUP = "(clearing_doc IS NOT NULL AND clearing_year IS NOT NULL)"

# Stored amounts are unsigned, so each measure applies its own sign convention.
COLLECTION_AMOUNT = "if(side = 'H', amount, -amount)"
DEBT_AMOUNT = "if(side = 'H', -amount, amount)"
NET_DEBIT_AMOUNT = "if(side = 'S', amount, -amount)"


def parse_document_key(line_id: str) -> tuple[str, str]:
    """Return SQL expressions that extract ``doc_id`` and ``fiscal_year`` from a line id column."""
    regexp_args = rf"{line_id}, r'(?s)\|([0-9]+)\|(.*)\|[0-9]+\z'"
    year_expr = f"try_cast(regexp_extract({regexp_args}, 1) AS INT) AS fiscal_year"
    return f"regexp_extract({regexp_args}, 2) AS doc_id", year_expr
