"""Generate small edge-case extracts. All names, numbers and malformed strings are synthetic.

Values are drawn from low-cardinality domains, so documents, clearing groups and reversals produce
key collisions, chains and cycles far more often than in a real ledger. Any column may change from
one extract to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from duebook.sources.schemas import HOLIDAYS_SCHEMA, SOURCE_TABLES

LEDGER_DAYS = (date(2026, 7, 6), date(2026, 8, 6), date(2026, 9, 3), date(2026, 9, 4))
MASTER_DAYS = (date(2022, 1, 3), date(2024, 3, 1), date(2025, 5, 5), *LEDGER_DAYS)

DEPOSIT_TEXT = "Asignación Aut. Deposito"

_CUSTOMERS = [f"{10000000 + number:010d}" for number in range(22)] + [
    "0050000001",
    "0000000000",
]
_BAD_CUSTOMERS = ["CPD0000001", "10000001", "001000000١", "0010000001\n"]
_DOCUMENTS = [f"{number:010d}" for number in range(900)]
_YEARS = ["2025", "2026"]
_ACCOUNTS = [
    "0000111010",
    "0000113010",
    "0000113020",
    "0000113050",
    "0000113090",
    "0000118010",
]
_ROUTES = ["001", "002", "003", "004", "005"]
_EMPLOYEES = [f"{number:08d}" for number in range(14)]
_STAFF_NAMES = [
    *("Ñorbek Tizhué", "ÑORBEK TIZHUÉ", "Olt Pex", "Wam Dra", "Rix Gal", "Lum Zun") * 2,
    *(
        "MESA JURIDICO",
        "BUFETE EXTRAJUDICIAL",
        "INACTIVOS SUR",
        "VACANTE 2",
        "EL CALL CENTER",
    ),
]
_MALFORMED_DATES = [
    "00000000",
    "20250230",
    "2025011",
    "2025-1-1",
    "20261301",
    "\t20260101",
    "2026٠١01",
]
_LONG_TEXT = 'say "hi", a\\"b\\\r\nc\rd\n;|日本語 🙂 ""'


def write_extracts(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all twelve tables to ``folder``. Missing tables are empty, missing columns null."""
    schemas = {name: table.extract_schema for name, table in SOURCE_TABLES.items()}
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in {**schemas, "holidays": HOLIDAYS_SCHEMA}.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


class _ExtractGenerator(Random):
    def often(
        self, default: object, *alternatives: object, share: float = 0.85
    ) -> object:
        return default if self.random() < share else self.choice(alternatives)

    def text(self, *values: str) -> str | None:
        value = self.choice(values)
        return self.often(
            value, f"  {value} ", f"{value} ", value.lower(), " ", "", None
        )

    def some_day(self) -> date:
        lookback_days = self.choice([45, 1000, 1000, 1800])
        return LEDGER_DAYS[-1] - timedelta(self.randrange(lookback_days))

    def day(self, base_date: date | None = None, window_days: int = 1) -> str | None:
        text = f"{(base_date or self.some_day()) + timedelta(self.randrange(window_days)):%Y%m%d}"
        return self.often(
            text,
            f" {text} ",
            f"{text} ",
            None,
            self.choice(_MALFORMED_DATES),
            share=0.9,
        )

    def year(self) -> str | None:
        year = self.choice(_YEARS)
        return self.often(
            year, f" 0{year}", "0000", "+2026", "99999999999", None, share=0.92
        )

    def money(self) -> Decimal | None:
        amount = Decimal(
            self.choice(["100.00", "100.00", "100.00", "99.01", "99.00", "2500.55"])
        )
        return self.often(amount, Decimal("0.00"), Decimal("-7.10"), None, share=0.93)

    def customer(self) -> str:
        return self.often(self.choice(_CUSTOMERS), *_BAD_CUSTOMERS, share=0.97)

    def document(self) -> dict:
        return {
            "mandt": self.often("400", "300", share=0.96),
            "belnr": self.choice(_DOCUMENTS),
            "bukrs": self.often("2000", "2100", share=0.9),
            "gjahr": self.often(self.choice(_YEARS), "26", "20X6", share=0.98),
        }

    def line(self) -> dict:
        doc_date = self.some_day()
        return self.document() | {
            "buzei": self.often(self.choice(["001", "002", "003"]), "1", share=0.98),
            "bldat": self.day(doc_date),
            "budat": self.day(doc_date, 5),
            "zfbdt": self.day(doc_date, 5),
            "augdt": self.day(doc_date, self.choice([20, 90, 500])),
            "augbl": self.text(*_DOCUMENTS[: self.choice([300, 900])]),
            "auggj": self.year(),
            "dmbtr": self.money(),
            "zuonr": self.text("A1", "A2"),
            "xblnr": self.text("R1", "R2"),
        }

    def item(self) -> dict:
        row = self.line()
        doc_type = self.choice(
            ["DZ"] * 7 + ["F1"] * 3 + ["F6", "FX", "D1", "C1", "SA", "AB"]
        )
        texts = {"DZ": [DEPOSIT_TEXT] * 5 + ["BB01"], "SA": ["REEMBOLSO"]}.get(
            doc_type, [_LONG_TEXT]
        )
        # Most lines in a clearing group share a customer, and groups are skewed to one customer.
        group_id = int((row["augbl"] or "").strip() or 0)
        group_customer = _CUSTOMERS[group_id % len(_CUSTOMERS) if group_id % 2 else 0]
        return row | {
            "kunnr": self.often(group_customer, self.customer(), share=0.8),
            "augbl": self.often(row["augbl"], row["belnr"], share=0.95),
            "blart": self.text(doc_type),
            "bschl": self.text("11", *["15"] * 5, "08", "02"),
            "shkzg": self.text(*("HHS" if doc_type == "DZ" else "SSSSH")),
            "sgtxt": self.text(*texts),
            "cpudt": self.day(),
            "waers": self.text("MXN", "USD"),
            "wrbtr": self.money(),
            "zterm": self.text("N030", "N060"),
            "zbd1t": self.choice(
                [None, Decimal(0), Decimal(16), Decimal(30), Decimal(90)]
            ),
            "rebzg": self.text("V", *_DOCUMENTS),
            "rebzj": self.year(),
            "rebzz": self.text("000", "001"),
            "manst": self.text("0", "1", "3", " "),
            "madat": self.day(),
            "xarch": self.text("X", " "),
        }

    def header(self) -> dict:
        return self.document() | {
            "blart": self.text("DZ", "DZ", "DZ", "F1"),
            "bldat": self.day(),
            "budat": self.day(),
            "usnam": self.text("U1", "U2"),
            "bktxt": self.text("H1", "H2"),
            "stblg": self.text(*_DOCUMENTS),
            "stjah": self.year(),
            "stgrd": self.text("01", "02"),
            "xreversal": self.text("1", "2", "2", " ", " ", " ", " "),
        }

    def bank_line(self) -> dict:
        return self.line() | {
            "belnr": self.choice(_DOCUMENTS[-self.choice([8, 900]) :]),
            "src": self.often(self.choice(["BSAS", "BSIS"]), "OTRO", share=0.97),
            "hkont": self.choice(_ACCOUNTS),
            "blart": self.text("DZ", "DZ", "SA"),
            "valut": self.day(),
            "shkzg": self.text("S", "H"),
            "sgtxt": self.text("T1", "T2"),
            "xopvw": self.text("X", " "),
            "xragl": self.text("X", " "),
        }

    def master(self) -> dict:
        return {
            "mandt": self.often("400", "300", share=0.96),
            "kunnr": self.customer(),
            "loevm": self.often(" ", "X", " X ", "x", "", None),
            "erdat": self.day(),
            "sperr": self.text("X", " "),
            "aufsd": self.often(" ", "01", None),
            "zterm": self.text("N030", "N060"),
        }

    def customer_record(self) -> dict:
        special_names = (
            "ZUNIPAGO SA",
            "VELTAPEX TRANSITORIA",
            "FERIALUX MX",
            "EL OMBUTREX",
        )
        return self.master() | {
            "name1": self.text(*special_names, *["Refacciones Olt", "Casa Pex"] * 10),
            "stcd1": self.text("XAXX010101000", *["AAA010101AA1", "BBB020202BB2"] * 4),
            "stkzn": self.text("X", " "),
        }

    def sales_area(self) -> dict:
        return self.master() | {
            "vkorg": self.often("2000", "1000", share=0.95),
            "vtweg": self.choice(["10", "10", "10", "40", "60", "20", "70"]),
            "spart": self.often("01", "02"),
            "bzirk": self.text("MXZLEG", *["MXNORTE", "MXSUR"] * 5),
            "kvgr1": self.text(*_ROUTES),
            "vsbed": self.text("1", "01", "123"),
        }

    def partner_role(self) -> dict:
        return self.sales_area() | {
            "parvw": self.choice(
                ["VE", "VE", "E1", "E1", "GR", "CC", "Z3", "ve", "XX"]
            ),
            "parza": self.choice(["000", "001", "10", "9"]),
            "pernr": self.text(*_EMPLOYEES, "99999999"),
            "kunn2": self.often(self.customer(), " 0010000001", None),
            "defpa": self.text("X", " "),
        }

    def credit(self) -> dict:
        return self.master() | {
            "kkber": self.often("2000", "1000"),
            "knkli": self.customer(),
            **{name: self.money() for name in ("klimk", "skfor", "sauft", "dbekr")},
            "crblb": self.text("X", " "),
            "dbrtg": self.text("A", "B"),
            "kraus": self.text("FILIAL", "NORMAL", "NORMAL", "NORMAL"),
            "nxtrv": self.day(),
        }

    def company_record(self) -> dict:
        entry = {
            "maber": self.text("01", " "),
            "mahna": self.text("P1"),
            "madat": self.day(),
        }
        return self.master() | {
            "bukrs": self.choice(["2000", "2100"]),
            "akont": self.text("0000120010"),
            "xzver": self.text("X", " "),
            "dunning": self.choice(
                [None, [], [entry], [entry, entry, None], [{}, entry]]
            ),
        }

    def staff_record(self) -> dict:
        return {
            "mandt": self.often("400", "300"),
            "pernr": self.choice(_EMPLOYEES),
            "subty": "",
            "objps": "",
            "seqnr": self.often("000", "001"),
            "begda": self.choice(
                ["20200101", "20230101", "20230102", "20250101", "00000000"]
            ),
            "endda": self.choice(
                ["99991231", "99991231", "20230101", "20221231", "20230230"]
            ),
            "ename": self.text(*_STAFF_NAMES),
        }

    def route(self) -> dict:
        return {
            "mandt": self.often("400", "300"),
            "kvgr1": self.choice(_ROUTES),
            "spras": self.choice("SSE"),
            "bezei": self.text("JUR-A01", *["601", "Ruta 1", "Ruta 2"] * 3),
        }

    def extracts(
        self,
        name: str,
        make_row: Callable[[], dict],
        size: int,
        days: Sequence[date],
        resend_rate: float,
    ) -> list[dict]:
        """Generate one extract per day, resending a fraction of earlier rows, some with updates."""
        key_columns = SOURCE_TABLES[name].key
        latest_by_key: dict[tuple, dict] = {}
        rows = []
        for day in days:
            extract = {}
            for key, row in latest_by_key.items():
                if self.random() < resend_rate:
                    updates = {
                        c: value
                        for c, value in make_row().items()
                        if self.random() < 0.08
                    }
                    extract[key] = (
                        row | updates | dict(zip(key_columns, key, strict=True))
                    )
            for row in (
                make_row() for _ in range(size // 8 if latest_by_key else size)
            ):
                extract[tuple(row[column] for column in key_columns)] = row
            latest_by_key |= extract
            for row in extract.values():
                rows += [row | {"extract_date": day}] * self.often(1, 2, 3, share=0.95)
        self.shuffle(rows)
        return rows

    def add_reversals(self, items: list[dict], headers: list[dict]) -> None:
        """Append reversals for a sample of payment lines, including reversals of reversals."""
        payments = [row for row in items if row["blart"] == "DZ"]
        for index, original in enumerate(self.sample(payments, 150)):
            for depth in range(self.choice([1, 1, 2, 3])):
                reversal = original | {
                    "belnr": f"7{depth}{index:08d}",
                    "shkzg": "S" if original["shkzg"] == "H" else "H",
                    "sgtxt": self.choice([DEPOSIT_TEXT, "Anulado"]),
                }
                link = {
                    "xreversal": "2",
                    "stblg": original["belnr"],
                    "stjah": original["gjahr"],
                }
                items.append(reversal)
                headers.append(reversal | link)
                original = reversal


def write_odd_extracts(folder: Path, seed: int) -> str:
    generator = _ExtractGenerator(seed)
    holidays = sorted({generator.some_day() for _ in range(60)})
    table_specs = {
        "cleared_items": (generator.item, 5000, LEDGER_DAYS, 0.2),
        "open_items": (generator.item, 2500, LEDGER_DAYS, 0.75),
        "doc_headers": (generator.header, 700, LEDGER_DAYS, 0.2),
        "bank_lines": (generator.bank_line, 1500, LEDGER_DAYS, 0.4),
        "customer_master": (generator.customer_record, 40, MASTER_DAYS, 0.95),
        "sales_areas": (generator.sales_area, 80, MASTER_DAYS, 0.9),
        "partner_roles": (generator.partner_role, 1000, MASTER_DAYS, 0.9),
        "credit_control": (generator.credit, 30, MASTER_DAYS, 0.9),
        "company_data": (generator.company_record, 40, MASTER_DAYS, 0.9),
        "employees": (generator.staff_record, 30, MASTER_DAYS, 0.9),
        "route_names": (generator.route, 20, MASTER_DAYS, 0.9),
    }
    tables = {
        name: generator.extracts(name, *spec) for name, spec in table_specs.items()
    }
    generator.add_reversals(tables["cleared_items"], tables["doc_headers"])
    tables["holidays"] = [
        {"holiday_date": day, "holiday_name": " Fiesta ", "holiday_kind": "OFICIAL"}
        for day in holidays
    ]
    return write_extracts(folder, **tables)
