"""Table definitions for the clean layer and the warehouse: keys, partitioning and schemas."""

from duebook.functions.ledger import BANK_LINE_KEY, DOCUMENT_KEY, LINE_KEY
from duebook.operators.bridge import SOURCE_KEY, TARGET_KEY
from duebook.operators.cleaning import (
    COMPANY_DATA_KEY,
    CUSTOMER_KEY,
    PARTNER_ROLE_KEY,
    SALES_AREA_KEY,
)
from duebook.operators.forecast import SEGMENT_KEY
from duebook.operators.ledger import IS_OPEN_ITEM
from duebook.operators.payments import IS_REVERSED
from duebook.sources.store import Table

# Source tables that are upserted by key rather than overwritten.
HISTORY_SOURCES = ("cleared_items", "doc_headers", "bank_lines")

CLEARING_YEAR = "year(clearing_date)"
POSTING_YEAR = "year(posting_date)"

# Monthly partitions (YYYY-MM). Open lines have no clearing date, so they share one partition.
CLEARING_MONTH = "left(string(clearing_date), 7)"
POSTING_MONTH = "left(string(posting_date), 7)"

# Fact loads read only the few reversal headers, so those are stored in separate partitions.
REVERSAL_PARTITION_PREFIX = "reversals-"
_REVERSAL_PARTITION_EXPR = f"concat('{REVERSAL_PARTITION_PREFIX}', fiscal_year)"

_LINE_ID_KEY = ("line_id",)
_VERSION_KEY = ("customer_id", "version_no")

_AMOUNT_TYPE = "DECIMAL(15, 2)"
_BALANCE_TYPE = "DECIMAL(18, 2)"
_LINE_SCHEMA = (
    "line_id STRING, company STRING, fiscal_year INT, doc_id STRING, line_no INT"
)
_CLEARING_SCHEMA = "clearing_date DATE, clearing_doc STRING, clearing_year INT"
_EXTRACT_DATES_SCHEMA = "first_extract DATE, last_extract DATE"
_SCD2_SCHEMA = "customer_id STRING, version_no INT, valid_from DATE, valid_to DATE, is_current BOOLEAN"
_VERSION_NUMBERS_SCHEMA = "commercial_version INT, credit_version INT"

# Clean ledger

_ITEM_SCHEMA = f"""{_LINE_SCHEMA}, customer_id STRING, doc_type STRING, posting_key STRING, side STRING,
    amount {_AMOUNT_TYPE}, doc_amount {_AMOUNT_TYPE}, currency STRING, doc_date DATE, posting_date DATE,
    entry_date DATE, due_date DATE, term_days INT, terms STRING, assignment STRING,
    reference STRING, line_text STRING, ref_doc STRING, ref_year INT, ref_line INT,
    dunning_level STRING, last_dunned DATE, {_CLEARING_SCHEMA}"""
_BANK_LINE_SCHEMA = f"""company STRING, account STRING, fiscal_year INT, doc_id STRING, line_no INT,
    is_cleared BOOLEAN, doc_type STRING, posting_date DATE, doc_date DATE, value_date DATE,
    side STRING, amount {_AMOUNT_TYPE}, assignment STRING, reference STRING, line_text STRING,
    {_CLEARING_SCHEMA}, open_item_flag STRING, reset_flag STRING, {_EXTRACT_DATES_SCHEMA}"""

CLEAN_OPEN_ITEMS = Table(
    "clean_open_items", LINE_KEY, columns=f"extract_date DATE, {_ITEM_SCHEMA}"
)
CLEAN_CLEARED_ITEMS = Table(
    "clean_cleared_items",
    LINE_KEY,
    CLEARING_MONTH,
    f"{_ITEM_SCHEMA}, {_EXTRACT_DATES_SCHEMA}",
)
CLEAN_DOC_HEADERS = Table(
    "clean_doc_headers",
    DOCUMENT_KEY,
    f"if({IS_REVERSED}, {_REVERSAL_PARTITION_EXPR}, {POSTING_MONTH})",
    columns=f"""company STRING, fiscal_year INT, doc_id STRING, doc_type STRING, doc_date DATE,
        posting_date DATE, entry_date DATE, user_name STRING, transaction_code STRING,
        header_text STRING, reversal_doc STRING, reversal_year INT, reversal_reason STRING,
        reversal_indicator STRING, {_EXTRACT_DATES_SCHEMA}""",
)
CLEAN_CLEARED_BANK_LINES = Table(
    "clean_cleared_bank_lines", BANK_LINE_KEY, CLEARING_MONTH, _BANK_LINE_SCHEMA
)
# Every extract overwrites all open items regardless of age, so they share one partition.
OPEN_ITEM_PARTITION = "items"
CLEAN_OPEN_BANK_LINES = Table(
    "clean_open_bank_lines",
    BANK_LINE_KEY,
    f"if({IS_OPEN_ITEM}, '{OPEN_ITEM_PARTITION}', {POSTING_MONTH})",
    _BANK_LINE_SCHEMA,
)
DISPLACED_BANK_LINES = Table("displaced_bank_lines", columns=_BANK_LINE_SCHEMA)

# Clean master data, as of the latest extract

CLEAN_CUSTOMERS = Table(
    "clean_customers",
    CUSTOMER_KEY,
    columns="""extract_date DATE, customer_id STRING, customer_name STRING, second_name STRING,
        tax_id STRING, country STRING, province STRING, city STRING, postal_code STRING,
        street STRING, order_block STRING, account_group STRING, created DATE, is_blocked BOOLEAN,
        is_one_time BOOLEAN, is_natural_person BOOLEAN, is_vat_liable BOOLEAN""",
)
CLEAN_PARTNER_ROLES = Table(
    "clean_partner_roles",
    PARTNER_ROLE_KEY,
    columns="""extract_date DATE, customer_id STRING, channel STRING, division STRING,
        role_code STRING, counter STRING, role_name STRING, partner_id STRING, partner_name STRING,
        partner_customer_id STRING, is_default BOOLEAN""",
)
CLEAN_CREDIT = Table(
    "clean_credit",
    CUSTOMER_KEY,
    columns=f"""extract_date DATE, customer_id STRING, parent_id STRING, credit_limit {_AMOUNT_TYPE},
        receivables_exposure {_AMOUNT_TYPE}, orders_exposure {_AMOUNT_TYPE}, recommended_limit {_AMOUNT_TYPE},
        credit_block STRING, risk_class STRING, credit_label STRING, credit_group STRING,
        next_review DATE""",
)
CLEAN_SALES_AREAS = Table(
    "clean_sales_areas",
    SALES_AREA_KEY,
    columns="""extract_date DATE, customer_id STRING, channel STRING, division STRING,
        region STRING, route STRING, route_name STRING, terms STRING, shipping_code STRING,
        order_block STRING""",
)
CLEAN_COMPANY_DATA = Table(
    "clean_company_data",
    COMPANY_DATA_KEY,
    columns="""extract_date DATE, company STRING, customer_id STRING, created DATE, account STRING,
        terms STRING, payment_methods STRING, posting_block STRING, nets_with_vendor BOOLEAN""",
)
CLEAN_DUNNING = Table(
    "clean_dunning",
    columns="""extract_date DATE, company STRING, customer_id STRING, dunning_area STRING,
        dunning_procedure STRING, dunning_block STRING, last_dunned DATE""",
)
CLEAN_EMPLOYEES = Table(
    "clean_employees",
    ("employee_id",),
    columns="extract_date DATE, employee_id STRING, employee_name STRING",
)

# Dimensions

CALENDAR_DIMENSION = Table(
    "calendar_dimension",
    ("cal_date",),
    columns="""cal_date DATE, cal_year INT, cal_quarter INT, cal_month INT, cal_day INT,
        iso_week INT, year_month INT, weekday_no INT, weekday_name STRING, month_name STRING,
        month_label STRING, is_weekend BOOLEAN, is_holiday BOOLEAN, holiday_name STRING,
        is_business_day BOOLEAN, business_day_no INT, business_days_in_month INT,
        next_business_day DATE""",
)
EMPLOYEE_DIMENSION = Table(
    "employee_dimension",
    ("employee_id",),
    columns="employee_id STRING, employee_name STRING, last_seen DATE",
)
CUSTOMER_DIMENSION = Table(
    "customer_dimension",
    CUSTOMER_KEY,
    columns="""customer_id STRING, customer_name STRING, tax_id STRING, customer_type STRING,
        report_type STRING, country STRING, city STRING, street STRING, created DATE,
        is_blocked BOOLEAN, last_seen DATE""",
)
COMMERCIAL_HISTORY = Table(
    "commercial_history",
    _VERSION_KEY,
    columns=f"""{_SCD2_SCHEMA}, channel STRING, division STRING, region STRING, route STRING,
        route_name STRING, terms STRING, salesperson_id STRING, salesperson_name STRING,
        manager_id STRING, manager_name STRING, status STRING, in_scope BOOLEAN,
        region_key STRING""",
)
CREDIT_HISTORY = Table(
    "credit_history",
    _VERSION_KEY,
    columns=f"""{_SCD2_SCHEMA}, credit_limit {_AMOUNT_TYPE}, credit_block STRING, risk_class STRING,
        credit_label STRING, credit_group STRING, analyst_id STRING, analyst_name STRING,
        collector_id STRING, collector_name STRING, analyst_key STRING""",
)
ANALYST_DIMENSION = Table(
    "analyst_dimension",
    ("analyst_key",),
    columns="""analyst_key STRING, analyst_id STRING, handling STRING, is_collectable BOOLEAN,
        is_person BOOLEAN, is_reviewed BOOLEAN""",
)
REGION_CHANNEL_MEMBERS = Table(
    "region_channel_members",
    ("dimension_name", "member_key"),
    columns="""dimension_name STRING, member_key STRING, member_name STRING, in_scope BOOLEAN,
        is_commercial BOOLEAN""",
)

# Facts and the monitoring table

SETTLED_PAYMENTS = Table(
    "settled_payments",
    _LINE_ID_KEY,
    CLEARING_MONTH,
    columns=f"""line_id STRING, customer_id STRING, doc_date DATE, posting_date DATE, {_CLEARING_SCHEMA},
        amount {_AMOUNT_TYPE}""",
)
SETTLED_INVOICES = Table(
    "settled_invoices",
    _LINE_ID_KEY,
    CLEARING_MONTH,
    columns=f"""line_id STRING, customer_id STRING, doc_date DATE, due_date DATE, {_CLEARING_SCHEMA},
        amount {_AMOUNT_TYPE}""",
)
BALANCE_SNAPSHOT = Table(
    "balance_snapshot",
    ("snapshot_date", "customer_id"),
    "snapshot_date",
    columns=f"""snapshot_date DATE, customer_id STRING, balance {_BALANCE_TYPE}, not_due {_BALANCE_TYPE},
        grace {_BALANCE_TYPE}, overdue {_BALANCE_TYPE}, overdue_17_31 {_BALANCE_TYPE}, overdue_32_180 {_BALANCE_TYPE},
        overdue_181_plus {_BALANCE_TYPE}, line_count BIGINT, worst_days INT, dunned_lines BIGINT,
        top_dunning_level STRING, {_VERSION_NUMBERS_SCHEMA}""",
)
PAYMENTS_FACT = Table(
    "payments_fact",
    _LINE_ID_KEY,
    CLEARING_MONTH,
    columns=f"""{_LINE_SCHEMA}, customer_id STRING, is_cleared BOOLEAN, posting_key STRING,
        line_text STRING, doc_date DATE, posting_date DATE, {_CLEARING_SCHEMA}, amount {_AMOUNT_TYPE},
        cash_account STRING, {_VERSION_NUMBERS_SCHEMA}""",
    looked_up_by=_LINE_ID_KEY,
)
INVOICES_FACT = Table(
    "invoices_fact",
    _LINE_ID_KEY,
    CLEARING_MONTH,
    columns=f"""{_LINE_SCHEMA}, customer_id STRING, doc_type STRING, is_cleared BOOLEAN, doc_date DATE,
        posting_date DATE, due_date DATE, {_CLEARING_SCHEMA}, amount {_AMOUNT_TYPE}, {_VERSION_NUMBERS_SCHEMA}""",
    looked_up_by=_LINE_ID_KEY,
)
PAYMENT_ROUTES = Table(
    "payment_routes",
    SOURCE_KEY + TARGET_KEY,
    "left(string(last_payment_date), 7)",
    columns="""source_doc STRING, source_year INT, can_pass_on BOOLEAN, payment_count BIGINT,
        last_payment_date DATE, target_doc STRING, target_year INT, target_is_cleared BOOLEAN,
        invoice_count BIGINT, link_rule STRING""",
)
PAYMENT_BRIDGE = Table(
    "payment_bridge",
    ("payment_id", "invoice_id"),
    CLEARING_MONTH,
    columns="""payment_id STRING, invoice_id STRING, link_rule STRING, customer_id STRING,
        clearing_doc STRING, clearing_date DATE""",
    looked_up_by=("payment_id", "invoice_id"),
)
INVOICE_PAID_DATES = Table(
    "invoice_paid_dates",
    _LINE_ID_KEY,
    CLEARING_MONTH,
    columns=f"""line_id STRING, customer_id STRING, is_cleared BOOLEAN, doc_date DATE,
        due_date DATE, clearing_date DATE, amount {_AMOUNT_TYPE}, {_VERSION_NUMBERS_SCHEMA}, paid_date DATE,
        days_to_pay INT, cohort STRING, slice_no INT""",
)
UNAPPLIED_PAYMENTS = Table(
    "unapplied_payments",
    _LINE_ID_KEY,
    CLEARING_MONTH,
    columns=f"""line_id STRING, customer_id STRING, reason STRING, is_cleared BOOLEAN,
        doc_date DATE, clearing_date DATE, clearing_doc STRING, amount {_AMOUNT_TYPE}""",
)
AMBIGUOUS_CUSTOMERS = Table(
    "ambiguous_customers",
    CUSTOMER_KEY,
    columns="customer_id STRING, active_areas BIGINT",
)

# Issued budgets

DAILY_BUDGET = Table(
    "monthly_budget_issue",
    ("cal_date",),
    "month_start",
    columns="""month_start DATE, cal_date DATE, cutoff DATE, is_business_day BOOLEAN, slot STRING,
        origin STRING, amount DOUBLE""",
)
SEGMENT_BUDGET = Table(
    "segment_budget",
    ("month_start", "bucket", *SEGMENT_KEY),
    "month_start",
    columns="""month_start DATE, cutoff DATE, bucket STRING, analyst_key STRING, region_key STRING,
        channel STRING, status STRING, portfolio DECIMAL(19, 2), rate DOUBLE, rate_origin STRING,
        expected DOUBLE""",
)
ISSUED_TERMS = Table(
    "issued_budget_terms",
    ("month_start",),
    "month_start",
    columns="""month_start DATE, issued_on DATE, cutoff DATE, t1 DOUBLE, t2 DECIMAL(19, 2),
        k DOUBLE, t3 DOUBLE, budget DOUBLE, segments BIGINT, is_stored BOOLEAN""",
)
