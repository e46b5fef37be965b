"""Business rules that are configurable per installation."""

from __future__ import annotations

import json
from dataclasses import dataclass, fields
from datetime import date
from hashlib import sha256


@dataclass(frozen=True)
class Rules:
    """Codes, name patterns and thresholds. Fields ending in ``_like`` hold SQL LIKE patterns."""

    # Scope of the ERP data loaded into the warehouse.
    tenant: str = "400"
    sales_organisation: str = "2000"
    credit_area: str = "2000"
    route_language: str = "S"
    history_start: date = date(2022, 1, 1)
    first_versions_start: date = date(2020, 1, 1)

    # General-ledger cash accounts, and accounts excluded from collections.
    bank_account_prefix: str = "0000113"
    gateway_account_prefix: str = "0000111"
    excluded_accounts: tuple[str, ...] = ("0000113090",)

    # Line texts that identify deposits and refunds.
    deposit_text: str = "Asignación Aut. Deposito"
    transfer_text_like: tuple[str, ...] = ("BB%",)
    refund_text_like: tuple[str, ...] = ("REEM%",)
    refund_tolerance_cents: int = 100

    # Customer types.
    gateway_name_like: tuple[str, ...] = ("ZUNIPAGO%", "VELTAPEX TRANSITORIA")
    marketplace_name_like: tuple[str, ...] = ("FERIALUX%", "%OMBUTREX%")
    subsidiary_label: str = "FILIAL"
    generic_tax_ids: tuple[str, ...] = ("XAXX010101000", "XEXX010101000")

    # Commercial status and scope.
    wholesale_channels: tuple[str, ...] = ("10", "20", "40", "60")
    scope_channels: tuple[str, ...] = ("10", "40", "60")
    out_of_scope_customer_like: tuple[str, ...] = ("5%", "6%", "7%", "9%")
    legal_routes: tuple[str, ...] = ("JUR-A01", "JUR-B02")
    legal_region: str = "MXZLEG"
    legal_region_name: str = "Cobranza legal"
    legal_desks: tuple[str, ...] = ("MESA JURIDICO", "BUFETE EXTRAJUDICIAL")
    inactive_route_like: tuple[str, ...] = ("6%",)
    inactive_salesperson_like: tuple[str, ...] = ("%INACTIVOS%",)

    # Placeholder analyst names that denote a collection method or a pool rather than a person.
    vacant_analyst_like: tuple[str, ...] = ("VACANTE%",)
    agency_analyst_like: tuple[str, ...] = ("%EXTRAJUDICIAL%",)
    legal_analyst_like: tuple[str, ...] = ("%JURIDICO%",)
    inactive_analyst_like: tuple[str, ...] = ("INACTIVOS%",)
    pool_analyst_like: tuple[str, ...] = (
        "CAJERA%",
        "BTOB%",
        "VERIFICACION%",
        "%CALL CENTER%",
    )

    # Budget model and reporting horizon.
    cutoff_business_day: int = 4
    calibration_months: int = 24
    min_rate_rows: int = 500
    report_months: int = 36

    def digest(self) -> str:
        """Return a short hash that changes whenever any rule changes."""
        return sha256(repr(self).encode()).hexdigest()[:16]

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse a JSON object of overrides, with dates as ISO strings and tuples as arrays."""
        defaults = {field.name: field.default for field in fields(cls)}
        overrides = {}
        for name, value in json.loads(text).items():
            if name not in defaults:
                raise ValueError(f"unknown rule {name!r}")
            if isinstance(defaults[name], date):
                value = date.fromisoformat(value)
            elif isinstance(value, list):
                value = tuple(value)
            if not isinstance(value, type(defaults[name])):
                raise ValueError(f"rule {name!r} must look like {defaults[name]!r}")
            overrides[name] = value
        return cls(**overrides)
