import json
import re

import pytest

from duebook import Extracts
from duebook.cli import main
from duebook.jobs import tables
from tests.support import rows_of


def test_single_table_refresh_applies_rules_file_and_is_queryable(
    spark, odd_dir, tmp_path, capsys
):
    rules_path = tmp_path / "rules.json"
    store_args = ["--store", str(tmp_path / "store")]
    rules_path.write_text(json.dumps({"gateway_name_like": ["%"]}))
    refresh_args = [
        "--extracts",
        odd_dir,
        "--run-date",
        "2026-09-04",
        "--rules",
        str(rules_path),
    ]
    query = "SELECT DISTINCT customer_type FROM customer_dimension WHERE customer_name IS NOT NULL"

    main(["refresh", "--only", "customer_dimension", *refresh_args, *store_args])
    main(["sql", query, *store_args, "--output", str(tmp_path / "types")])
    main(["log", *store_args])

    assert rows_of(spark.read.parquet(str(tmp_path / "types"))) == [("TRANSITORIA",)]
    assert "|refresh_table|customer_dimension|OK" in capsys.readouterr().out


def test_query_reports_as_of_run_date(spark, odd_dir, tmp_path, capsys):
    path_args = ["--extracts", odd_dir, "--store", str(tmp_path)]
    main(["query", "portfolio_trend", *path_args, "--run-date", "2026-08-31"])
    snapshot_dates = re.findall(r"^\|(2026-\S+)", capsys.readouterr().out, re.MULTILINE)
    assert snapshot_dates == ["2026-07-06", "2026-08-06"]


def test_refresh_preserves_manual_edit_and_invalid_edits_are_rejected(
    spark, odd_dir, store, tmp_path
):
    table = tables.REGION_CHANNEL_MEMBERS
    edits_path = tmp_path / "edits.json"
    store_args = ["--store", store.root.path]
    refresh_args = [
        "refresh",
        "--only",
        table.name,
        "--extracts",
        odd_dir,
        "--run-date",
        "2026-09-04",
    ]

    def apply_edit(**values):
        edits_path.write_text(
            json.dumps({"dimension_name": "CHANNEL", "member_key": "10"} | values)
        )
        main(["edit", table.name, "--edits", str(edits_path), *store_args])

    main([*refresh_args, *store_args])
    apply_edit(member_name="Mayoreo")
    main([*refresh_args, *store_args])

    edited_df = store.read(table).filter(
        "dimension_name = 'CHANNEL' AND member_name != member_key"
    )
    assert rows_of(edited_df) == [("CHANNEL", "10", "Mayoreo", True, None)]
    with pytest.raises(ValueError, match="no member"):
        apply_edit(member_key="99", member_name="Nadie")
    with pytest.raises(ValueError, match="no columns"):
        apply_edit(name="Mayoreo")


def test_seeding_holidays_adds_only_missing_dates(spark, tmp_path):
    common_args = [
        "--extracts",
        str(tmp_path),
        "--store",
        str(tmp_path),
        "--run-date",
        "2026-09-04",
    ]

    main(["seed-holidays", *common_args, "--first-year", "2026"])
    main(["seed-holidays", *common_args, "--first-year", "2022", "--last-year", "2030"])

    dates = [
        str(row.holiday_date)
        for row in Extracts(spark, str(tmp_path)).holidays().collect()
    ]
    assert len(dates) == len(set(dates)) == 101
    assert {
        "2026-02-02",
        "2026-04-02",
        "2026-04-03",
        "2026-11-16",
        "2030-10-01",
    } <= set(dates)


@pytest.mark.parametrize(
    "arguments", [[], ["refresh"], ["query", "nothing", "--extracts", "x"]]
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
