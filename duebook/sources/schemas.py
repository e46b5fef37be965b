"""Declared schemas and keys of the ERP tables. Columns keep their source names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class SourceTable:
    """An ERP source table. Within one extract, rows with the same key are exact duplicates."""

    name: str
    key: tuple[str, ...]
    schema: StructType

    @property
    def required(self) -> tuple[str, ...]:
        """The non-nullable columns: the key, plus the customer ID (``kunnr``) if present."""
        return tuple(name for name in self.schema.names if name in (*self.key, "kunnr"))

    @property
    def extract_schema(self) -> StructType:
        """The schema of landed extracts: the source schema plus ``extract_date``."""
        return StructType([*self.schema, StructField("extract_date", DateType())])


def _build_schema(column_names: str, **types: DataType) -> StructType:
    """Build a schema from space-separated column names. Types default to string."""
    return StructType(
        [
            StructField(name, types.get(name, StringType()))
            for name in column_names.split()
        ]
    )


_LINE_AMOUNT_TYPE = DecimalType(13, 2)
_CREDIT_AMOUNT_TYPE = DecimalType(15, 2)

_ITEM_KEY = ("belnr", "gjahr", "buzei", "bukrs", "mandt")
_ITEM_SCHEMA = _build_schema(
    "belnr mandt bukrs kunnr gjahr buzei augdt augbl auggj zuonr xblnr budat bldat cpudt blart "
    "bschl shkzg waers dmbtr wrbtr sgtxt zfbdt zterm zbd1t rebzg rebzj rebzz manst madat xarch",
    dmbtr=_LINE_AMOUNT_TYPE,
    wrbtr=_LINE_AMOUNT_TYPE,
    zbd1t=DecimalType(3, 0),
)

_TABLES = (
    SourceTable("cleared_items", _ITEM_KEY, _ITEM_SCHEMA),
    SourceTable("open_items", _ITEM_KEY, _ITEM_SCHEMA),
    SourceTable(
        "doc_headers",
        ("belnr", "gjahr", "bukrs", "mandt"),
        _build_schema(
            "belnr mandt bukrs gjahr blart bldat budat cpudt usnam tcode bktxt "
            "stblg stjah stgrd xreversal"
        ),
    ),
    SourceTable(
        "bank_lines",
        (*_ITEM_KEY, "hkont", "src"),
        _build_schema(
            "belnr mandt src bukrs hkont gjahr buzei blart budat bldat valut shkzg dmbtr "
            "zuonr xblnr sgtxt augdt augbl auggj xopvw xragl",
            dmbtr=_LINE_AMOUNT_TYPE,
        ),
    ),
    SourceTable(
        "customer_master",
        ("kunnr", "mandt"),
        _build_schema(
            "kunnr mandt name1 name2 stcd1 land1 regio ort01 pstlz aufsd ktokd erdat "
            "sperr xcpdk stkzn stkzu stras loevm"
        ),
    ),
    SourceTable(
        "sales_areas",
        ("kunnr", "vkorg", "vtweg", "spart", "mandt"),
        _build_schema(
            "kunnr mandt vkorg vtweg spart bzirk kvgr1 zterm vsbed aufsd loevm"
        ),
    ),
    SourceTable(
        "partner_roles",
        ("kunnr", "vkorg", "vtweg", "spart", "parvw", "parza", "mandt"),
        _build_schema("kunnr mandt vkorg vtweg spart parvw parza kunn2 pernr defpa"),
    ),
    SourceTable(
        "credit_control",
        ("kunnr", "kkber", "mandt"),
        _build_schema(
            "kunnr mandt kkber knkli klimk skfor sauft dbekr crblb dbrtg kraus grupp nxtrv",
            klimk=_CREDIT_AMOUNT_TYPE,
            skfor=_CREDIT_AMOUNT_TYPE,
            sauft=_CREDIT_AMOUNT_TYPE,
            dbekr=_CREDIT_AMOUNT_TYPE,
        ),
    ),
    SourceTable(
        "company_data",
        ("kunnr", "bukrs", "mandt"),
        _build_schema(
            "kunnr mandt bukrs erdat akont zterm zwels sperr xzver loevm dunning",
            dunning=ArrayType(_build_schema("maber mahna mahns madat")),
        ),
    ),
    SourceTable(
        "employees",
        ("pernr", "subty", "objps", "endda", "begda", "seqnr", "mandt"),
        _build_schema("pernr mandt subty objps endda begda seqnr ename"),
    ),
    SourceTable(
        "route_names",
        ("kvgr1", "spras", "mandt"),
        _build_schema("kvgr1 mandt spras bezei"),
    ),
)

SOURCE_TABLES = {table.name: table for table in _TABLES}

HOLIDAYS_SCHEMA = _build_schema(
    "holiday_date holiday_name holiday_kind", holiday_date=DateType()
)
