"""Example-based tests for the dimensions that define the scope of other tables. All names are fictional."""

from datetime import date

from duebook.operators import calendars, customers, members
from tests.support import frame, rows_of

FIRST = date(2026, 1, 5)
SECOND = date(2026, 2, 5)
THIRD = date(2026, 3, 5)
SALES_AREA_COLUMNS = "customer_id extract_date channel division"


def test_customer_type_uses_first_matching_rule(rows, rules):
    cases = [
        ("ZUNIPAGO OMBUTREX", None, "TRANSITORIA", "Transitoria"),
        ("VELTAPEX TRANSITORIA", "T", "TRANSITORIA", "Transitoria"),
        ("VELTAPEX TRANSITORIA SA", "T", "PADRE", "Mayoreo"),
        ("LA OMBUTREX SA", None, "MARKETPLACE", "Marketplace"),
        ("LA FERIALUX", None, "FILIAL", "Mayoreo"),
        ("Zunipago", None, "SIN_RFC", "Mayoreo"),
        (None, "XEXX010101000", "GENERICO", "Contado"),
        ("Once a subsidiary", "T", "PADRE", "Mayoreo"),
    ]
    master_df = rows(
        "customer_id extract_date customer_name tax_id country city street created is_blocked",
        *((customer_id, SECOND, *case[:2]) for customer_id, case in enumerate(cases)),
        (7, FIRST, "ZUNIPAGO"),
    )
    subsidiary_keys = [(3, SECOND), (4, SECOND), (7, FIRST)]
    credit_df = rows(
        "customer_id extract_date", *subsidiary_keys, credit_label="FILIAL"
    )

    classified_df = customers.classify_customers(master_df, credit_df, rules)

    expected = [(str(customer_id), *case[2:]) for customer_id, case in enumerate(cases)]
    assert (
        rows_of(classified_df, "customer_id", "customer_type", "report_type")
        == expected
    )


def test_primary_partner_has_lexicographically_lowest_counter(rows):
    roles_df = rows(
        "role_code counter partner_id partner_name",
        ("VE", "9", "a", "Nine"),
        ("VE", "10", "b", None),
        ("CC", "0", "c", "Collector"),
        **dict(zip(SALES_AREA_COLUMNS.split(), (1, FIRST, 10, 1), strict=True)),
    )
    partners_df = customers.get_primary_partners(
        roles_df, "salesperson", "analyst"
    ).drop(*SALES_AREA_COLUMNS.split())
    assert rows_of(partners_df) == [("b", None, None, None)]


def test_channel_status_uses_first_matching_rule(rows, rules):
    defaults = {
        "channel": "10",
        "region": None,
        "route_name": None,
        "order_block": None,
    }
    defaults |= {"tax_id": "T", "VE": "Ana", "E1": "Bea"}
    cases = {
        "10": ({}, "ACTIVO"),
        "11": ({"channel": "20"}, "ACTIVO"),
        "12": ({"channel": "30", "region": "MXZLEG"}, "FUERA_DE_ALCANCE"),
        "13": ({"region": "MXZLEG", "route_name": "6A"}, "LEGAL"),
        "14": ({"region": "mxzleg"}, "ACTIVO"),
        "15": ({"route_name": "JUR-B02"}, "LEGAL"),
        "16": ({"VE": "MESA JURIDICO"}, "LEGAL"),
        "17": ({"E1": "BUFETE EXTRAJUDICIAL"}, "LEGAL"),
        "18": ({"route_name": "6A", "tax_id": None}, "INACTIVO"),
        "19": ({"VE": "LOS INACTIVOS"}, "INACTIVO"),
        "20": ({"tax_id": None}, "REVISAR"),
        "21": ({"tax_id": "XAXX010101000"}, "REVISAR"),
        "22": ({"order_block": "01"}, "REVISAR"),
        "23": ({"VE": None}, "REVISAR"),
        "50": ({}, "FUERA_DE_ALCANCE"),
    }
    inputs = {
        customer_id: defaults | overrides
        for customer_id, (overrides, _) in cases.items()
    }

    def select_fields(*names):
        return [
            (customer_id, *(case[name] for name in names))
            for customer_id, case in inputs.items()
        ]

    constants = {"extract_date": FIRST, "division": "01"}
    area_columns = ("channel", "region", "route_name", "order_block")
    areas_df = rows(
        f"customer_id {' '.join(area_columns)} shipping_code",
        *select_fields(*area_columns),
        **constants,
    )
    role_rows = [
        (*row, role)
        for role in ("VE", "E1")
        for row in select_fields("channel", role, role)
    ]
    role_columns = "customer_id channel partner_id partner_name role_code"
    roles_df = rows(role_columns, *role_rows, counter=0, **constants)
    master_df = rows("customer_id tax_id", *select_fields("tax_id"), **constants)

    actual = rows_of(
        customers.build_channel_status(areas_df, roles_df, master_df, rules),
        "customer_id",
        "status",
    )

    assert dict(actual) == {
        customer_id: expected for customer_id, (_, expected) in cases.items()
    }


def test_commercial_history_tracks_top_ranked_area_and_ignores_channel_only_changes(
    rows, rules
):
    null_columns = dict.fromkeys(
        set(customers.COMMERCIAL_TRACKED_COLUMNS) - {"status", "region"}
    )
    status_df = rows(
        f"{SALES_AREA_COLUMNS} status region",
        (1, FIRST, "10", "01", "LEGAL", "legal"),
        (1, FIRST, "60", "01", "ACTIVO", "far"),
        (1, FIRST, "40", "02", "ACTIVO", "other"),
        (1, FIRST, "40", "01", "ACTIVO", "north"),
        (1, SECOND, "20", "01", "ACTIVO", "north"),
        (1, THIRD, "10", "01", "INACTIVO", "idle"),
        (1, THIRD, "20", "01", "REVISAR", None),
        (2, SECOND, "10", "01", "FUERA_DE_ALCANCE", "south"),
        **null_columns,
    )
    history_df = customers.commercial_history(None, status_df, FIRST, rules)
    columns = (
        "customer_id",
        "valid_from",
        "valid_to",
        "channel",
        "in_scope",
        "region_key",
    )
    assert rows_of(history_df, *columns) == [
        ("1", date(2020, 1, 1), date(2026, 3, 4), "40", True, "NORTH"),
        ("1", THIRD, None, "20", False, "SIN REGION"),
        ("2", SECOND, None, "10", False, "SOUTH"),
    ]


def test_credit_history_uses_partners_from_sales_area_as_of_extract_date(rows, rules):
    null_terms = dict.fromkeys(customers.CREDIT_TERM_COLUMNS)
    snapshot_keys = [(1, FIRST), (1, SECOND), (1, THIRD), (2, THIRD)]
    partners_df = rows(
        f"{SALES_AREA_COLUMNS} analyst_name analyst_id collector_id collector_name",
        *(
            (*key, *area)
            for key in snapshot_keys
            for area in (("10", "01", "Ana"), ("40", "01", "Bea"))
        ),
    )
    commercial_df = rows(
        "customer_id channel division valid_from valid_to",
        (1, "10", "01", "2020-01-01", "2026-03-04"),
        (1, "40", "01", THIRD),
    )
    credit_df = rows("customer_id extract_date", *snapshot_keys, **null_terms)

    history_df = customers.credit_history(
        None, credit_df, partners_df, commercial_df, FIRST, rules
    )

    assert rows_of(
        history_df, "customer_id", "version_no", "valid_from", "analyst_key"
    ) == [
        ("1", 1, date(2020, 1, 1), "ANA"),
        ("1", 2, THIRD, "BEA"),
        ("2", 1, THIRD, "(SIN ASIGNAR)"),
    ]


def test_analysts_are_classified_by_name(rows, rules):
    names = (
        "VACANTE JURIDICO",
        "JURIDICO EXTRAJUDICIAL",
        "EL JURIDICO",
        "INACTIVOS 2",
        "CAJERA 1",
    )
    history_df = rows(
        "analyst_key analyst_id", ("ANA", "10"), ("ANA", "9"), *zip(names)
    )
    assert rows_of(
        members.build_analyst_dimension(history_df, rules).drop("is_reviewed")
    ) == [
        ("(SIN ASIGNAR)", None, "SIN_ASIGNAR", False, False),
        ("ANA", "9", "GESTIONABLE", True, True),
        ("CAJERA 1", None, "GESTIONABLE", True, False),
        ("EL JURIDICO", None, "JURIDICO", True, False),
        ("INACTIVOS 2", None, "INACTIVO", False, False),
        ("JURIDICO EXTRAJUDICIAL", None, "EXTRAJUDICIAL", False, False),
        ("VACANTE JURIDICO", None, "SIN_ASIGNAR", False, False),
    ]


def test_calendar_attributes_and_report_periods_across_year_boundary(spark):
    new_year = date(2027, 1, 1)
    holidays_df = frame(spark, "holiday_date DATE, holiday_name STRING")
    calendar_df = calendars.calendar(holidays_df, date(2026, 12, 31), new_year)
    columns = (
        "cal_date",
        "cal_quarter",
        "iso_week",
        "year_month",
        "weekday_no",
        "weekday_name",
    )
    assert rows_of(calendar_df, *columns) == [
        (date(2026, 12, 31), 4, 53, 202612, 5, "Jueves"),
        (new_year, 1, 53, 202701, 6, "Viernes"),
    ]
    report_df = calendars.report_calendar(
        calendar_df, [date(2026, 12, 1)], date(2027, 1, 20)
    )
    assert rows_of(
        report_df, "months_ago", "period_label", "has_budget", "week_start"
    ) == [
        (0, "Mes actual", False, date(2026, 12, 28)),
        (1, "Dic 2026", True, date(2026, 12, 28)),
    ]
