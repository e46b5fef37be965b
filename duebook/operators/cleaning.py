"""Filter raw extracts and parse them into typed columns.

Every ``parse_*`` function keeps ``extract_date`` and any exact duplicate rows. Most consumers
aggregate anyway, so only those that need unique rows pay for the deduplication shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from duebook.functions.parsing import (
    amount,
    parse_customer_number,
    day,
    parse_flag,
    has_digits,
    number,
    text,
)
from duebook.operators.skew import skew_join
from duebook.rules import Rules
from duebook.sources.schemas import SOURCE_TABLES

CUSTOMER_KEY = ("customer_id",)
SALES_AREA_KEY = ("customer_id", "channel", "division")
PARTNER_ROLE_KEY = (*SALES_AREA_KEY, "role_code", "counter")
COMPANY_DATA_KEY = ("customer_id", "company")

IS_CURRENT_RECORD = "endda = '99991231'"

# Widths of the numeric key columns.
_KEY_DIGITS = {"kunnr": 10, "gjahr": 4, "buzei": 3}

# Also filters out rows with a null deletion flag, as they are not known to be active.
_NOT_DELETED = "trim(loevm) != 'X'"

# ERP partner role codes and their display names.
ROLE_NAMES = {
    "AG": "Solicitante",
    "RE": "Receptor de Factura",
    "RG": "Pagador",
    "WE": "Receptor de Mercancia",
    "VE": "Vendedor",
    "GR": "Gerente Regional",
    "E1": "Ejecutivo de Credito",
    "E2": "Ejecutivo de Telemarketing",
    "CC": "Cobrador de Credito",
    "ZP": "Aplicacion de Pagos",
    "Z1": "Paqueteria 1",
    "Z2": "Paqueteria 2",
    "Z3": "Paqueteria 3",
    "Z4": "Paqueteria 4",
}

# filter_valid_rows has already validated these keys, so they are cast without further checks.
_CUSTOMER_KEY_COLUMNS = {"customer_id": "string(try_cast(kunnr AS BIGINT))"}
_DOCUMENT_KEY_COLUMNS = {
    "company": "bukrs",
    "fiscal_year": "try_cast(gjahr AS INT)",
    "doc_id": "belnr",
}
_LINE_KEY_COLUMNS = {**_DOCUMENT_KEY_COLUMNS, "line_no": "try_cast(buzei AS INT)"}
_CLEARING_COLUMNS = {
    "clearing_date": day("augdt"),
    "clearing_doc": text("augbl"),
    "clearing_year": f"nullif({number('auggj')}, 0)",
}

_RAW_ITEM_COLUMNS = SOURCE_TABLES["cleared_items"].schema.names
ITEM_COLUMNS = {
    **_LINE_KEY_COLUMNS,
    **_CUSTOMER_KEY_COLUMNS,
    "doc_type": text("blart"),
    "posting_key": text("bschl"),
    "side": text("shkzg"),
    "amount": amount("dmbtr"),
    "doc_amount": amount("wrbtr"),
    "currency": text("waers"),
    "doc_date": day("bldat"),
    "posting_date": day("budat"),
    "entry_date": day("cpudt"),
    "due_date": f"date_add({day('zfbdt')}, coalesce(int(zbd1t), 0))",
    "term_days": "coalesce(int(zbd1t), 0)",
    "terms": text("zterm"),
    "assignment": text("zuonr"),
    "reference": text("xblnr"),
    "line_text": text("sgtxt"),
    "ref_doc": text("rebzg"),
    "ref_year": number("rebzj"),
    "ref_line": number("rebzz"),
    "dunning_level": text("manst"),
    "last_dunned": day("madat"),
    **_CLEARING_COLUMNS,
}

_HEADER_COLUMNS = {
    **_DOCUMENT_KEY_COLUMNS,
    "doc_type": text("blart"),
    "doc_date": day("bldat"),
    "posting_date": day("budat"),
    "entry_date": day("cpudt"),
    "user_name": text("usnam"),
    "transaction_code": text("tcode"),
    "header_text": text("bktxt"),
    "reversal_doc": text("stblg"),
    "reversal_year": number("stjah"),
    "reversal_reason": text("stgrd"),
    "reversal_indicator": text("xreversal"),
}

_BANK_LINE_COLUMNS = {
    "company": "bukrs",
    "account": "hkont",
    **_LINE_KEY_COLUMNS,
    "is_cleared": "src = 'BSAS'",
    "doc_type": text("blart"),
    "posting_date": day("budat"),
    "doc_date": day("bldat"),
    "value_date": day("valut"),
    "side": text("shkzg"),
    "amount": amount("dmbtr"),
    "assignment": text("zuonr"),
    "reference": text("xblnr"),
    "line_text": text("sgtxt"),
    **_CLEARING_COLUMNS,
    "open_item_flag": text("xopvw"),
    "reset_flag": text("xragl"),
}

_CUSTOMER_COLUMNS = {
    **_CUSTOMER_KEY_COLUMNS,
    "customer_name": text("name1"),
    "second_name": text("name2"),
    "tax_id": text("stcd1"),
    "country": text("land1"),
    "province": text("regio"),
    "city": text("ort01"),
    "postal_code": text("pstlz"),
    "street": text("stras"),
    "order_block": text("aufsd"),
    "account_group": text("ktokd"),
    "created": day("erdat"),
    "is_blocked": parse_flag("sperr"),
    "is_one_time": parse_flag("xcpdk"),
    "is_natural_person": parse_flag("stkzn"),
    "is_vat_liable": parse_flag("stkzu"),
}

_SALES_AREA_COLUMNS = {
    **_CUSTOMER_KEY_COLUMNS,
    "channel": "vtweg",
    "division": "spart",
    "region": text("bzirk"),
    "route": text("kvgr1"),
    "route_name": text("bezei"),
    "terms": text("zterm"),
    "shipping_code": f"if(length(trim(vsbed)) = 1, concat('0', trim(vsbed)), {text('vsbed')})",
    "order_block": text("aufsd"),
}

_ROLE_NAME_CASES = " ".join(
    f"WHEN '{code}' THEN '{name}'" for code, name in ROLE_NAMES.items()
)

_PARTNER_ROLE_COLUMNS = {
    **_CUSTOMER_KEY_COLUMNS,
    "channel": "vtweg",
    "division": "spart",
    "role_code": "parvw",
    "counter": "parza",
    "role_name": f"CASE parvw {_ROLE_NAME_CASES} END",
    "partner_id": text("pernr"),
    "partner_name": "employee_name",
    "partner_customer_id": parse_customer_number("kunn2"),
    "is_default": parse_flag("defpa"),
}

_CREDIT_COLUMNS = {
    **_CUSTOMER_KEY_COLUMNS,
    "parent_id": parse_customer_number("knkli"),
    "credit_limit": amount("klimk"),
    "receivables_exposure": amount("skfor"),
    "orders_exposure": amount("sauft"),
    "recommended_limit": "nullif(dbekr, 0)",
    "credit_block": text("crblb"),
    "risk_class": text("dbrtg"),
    "credit_label": text("kraus"),
    "credit_group": text("grupp"),
    "next_review": day("nxtrv"),
}

_COMPANY_DATA_COLUMNS = {
    "company": "bukrs",
    **_CUSTOMER_KEY_COLUMNS,
    "created": day("erdat"),
    "account": text("akont"),
    "terms": text("zterm"),
    "payment_methods": text("zwels"),
    "posting_block": text("sperr"),
    "nets_with_vendor": parse_flag("xzver"),
}

_DUNNING_COLUMNS = {
    "company": "bukrs",
    **_CUSTOMER_KEY_COLUMNS,
    "dunning_area": "coalesce(trim(entry.maber), '')",
    "dunning_procedure": text("entry.mahna"),
    "dunning_block": text("entry.mahns"),
    "last_dunned": day("entry.madat"),
}


def is_configured_tenant(rules: Rules) -> Column:
    return col("mandt") == rules.tenant


def has_well_formed_key(raw: DataFrame) -> Column:
    """Check that the customer, year and line number columns, where present, are all digits."""
    predicates = [
        has_digits(name, width)
        for name, width in _KEY_DIGITS.items()
        if name in raw.columns
    ]
    return expr(" AND ".join(predicates) or "true")


def filter_valid_rows(raw: DataFrame, rules: Rules) -> DataFrame:
    """Keep the rows that belong to the configured tenant and have well-formed keys."""
    return raw.filter(is_configured_tenant(rules) & has_well_formed_key(raw))


def _project(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        "extract_date", *(f"{sql} AS {name}" for name, sql in columns.items())
    )


def parse_items(raw: DataFrame, rules: Rules) -> DataFrame:
    """Parse open or cleared customer ledger lines and derive due dates. Amounts stay unsigned."""
    return _project(filter_valid_rows(raw, rules), ITEM_COLUMNS)


def get_item_source_columns(columns: Iterable[str]) -> list[str]:
    """Return the raw columns that the given parsed item columns are derived from."""
    tokens = re.findall(r"\w+", " ".join(ITEM_COLUMNS[column] for column in columns))
    return [token for token in dict.fromkeys(tokens) if token in _RAW_ITEM_COLUMNS]


def parse_doc_headers(raw: DataFrame, rules: Rules) -> DataFrame:
    """Parse payment document headers, including their reversal references."""
    return _project(
        filter_valid_rows(raw, rules).filter("trim(blart) = 'DZ'"), _HEADER_COLUMNS
    )


def parse_bank_lines(raw: DataFrame, rules: Rules) -> DataFrame:
    """Parse open and cleared general ledger lines of any account into a single schema."""
    return _project(filter_valid_rows(raw, rules), _BANK_LINE_COLUMNS)


def parse_customers(raw: DataFrame, rules: Rules) -> DataFrame:
    """Parse customers, excluding those flagged for deletion."""
    return _project(
        filter_valid_rows(raw, rules).filter(_NOT_DELETED), _CUSTOMER_COLUMNS
    )


def parse_credit(raw: DataFrame, rules: Rules) -> DataFrame:
    """Parse credit terms for the configured credit area."""
    return _project(
        filter_valid_rows(raw, rules).filter(col("kkber") == rules.credit_area),
        _CREDIT_COLUMNS,
    )


def parse_company_data(raw: DataFrame, rules: Rules) -> DataFrame:
    """Parse accounting data per customer and company, excluding rows flagged for deletion."""
    return _project(
        filter_valid_rows(raw, rules).filter(_NOT_DELETED), _COMPANY_DATA_COLUMNS
    )


def parse_dunning(raw_company_data: DataFrame, rules: Rules) -> DataFrame:
    """Explode each dunning array into one row per entry. The default area is an empty string."""
    entries = filter_valid_rows(raw_company_data, rules).selectExpr(
        "*", "explode(dunning) AS entry"
    )
    return _project(entries.filter("entry IS NOT NULL"), _DUNNING_COLUMNS)


def parse_sales_areas(raw: DataFrame, raw_routes: DataFrame, rules: Rules) -> DataFrame:
    """Parse the non-deleted sales areas of the configured sales organisation.

    Route names are looked up from the same extract date.
    """
    route_key = ["kvgr1", "extract_date"]
    routes = filter_valid_rows(raw_routes, rules).filter(
        col("spras") == rules.route_language
    )
    areas = (
        filter_valid_rows(raw, rules)
        .filter(col("vkorg") == rules.sales_organisation)
        .filter(_NOT_DELETED)
    )
    enriched = skew_join(
        areas, routes.select(*route_key, "bezei").distinct(), route_key, "left"
    )
    return _project(enriched, _SALES_AREA_COLUMNS)


def parse_partner_roles(
    raw: DataFrame, raw_employees: DataFrame, rules: Rules
) -> DataFrame:
    """Parse each sales area's partners, adding role names and employee names as of the extract."""
    employees = get_current_employees(raw_employees, rules).withColumnRenamed(
        "employee_id", "pernr"
    )
    roles = filter_valid_rows(raw, rules).filter(
        col("vkorg") == rules.sales_organisation
    )
    enriched = skew_join(roles, employees, ["pernr", "extract_date"], "left")
    return _project(enriched, _PARTNER_ROLE_COLUMNS)


def get_current_employees(raw: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate current records per extract and employee, keeping the greatest name."""
    return (
        filter_valid_rows(raw, rules)
        .filter(IS_CURRENT_RECORD)
        .groupBy("extract_date", expr("pernr AS employee_id"))
        .agg(expr(f"max({text('ename')}) AS employee_name"))
    )
