from datetime import date
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from duebook.sources.delimited import read_extract_files, write_extract_files
from duebook.sources.schemas import SOURCE_TABLES
from tests.support import assert_same_table, frame, rows_of

ROUTES = SOURCE_TABLES["route_names"]
TODAY = date(2026, 9, 4)


def write_files(folder, **files):
    partition_dir = folder / f"extract_date={TODAY}"
    partition_dir.mkdir()
    for name, text in files.items():
        (partition_dir / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


@pytest.mark.parametrize("order", [1, -1], ids=["text last", "text first"])
def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, order):
    # Synthetic data: every string of up to four characters that stress CSV escaping and encoding.
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in product('", \\\r\nñ', repeat=size)
    ]
    texts += [
        None,
        "null",
        "\\N",
        "#",
        "\0",
        "\N{BYTE ORDER MARK}",
        "007",
        "語🙂" * 5000,
    ]
    df = frame(
        spark,
        "extract_date DATE, kvgr1 STRING, mandt STRING, spras STRING, bezei STRING",
        *((TODAY, str(i), None, "", text) for i, text in enumerate(texts)),
    )
    write_extract_files(df.select(df.columns[::order]), str(tmp_path))
    assert_same_table(read_extract_files(spark, str(tmp_path), ROUTES), df)


def test_columns_are_resolved_by_header_name_per_file(spark, tmp_path):
    folder = write_files(
        tmp_path,
        plain="kvgr1,mandt,spras,bezei\n001,400,S,Norte\n",
        shuffled="\N{BYTE ORDER MARK}bezei,extra,spras,mandt,kvgr1\nSur,x,E,300,002\n",
        windows='kvgr1,mandt,spras,bezei\r\n003,400,S,"a\r\nb"\r\n004,400,S,Este\r\n',
    )
    assert rows_of(read_extract_files(spark, folder, ROUTES)) == [
        ("001", "400", "S", "Norte", TODAY),
        ("002", "300", "E", "Sur", TODAY),
        ("003", "400", "S", "a\r\nb", TODAY),
        ("004", "400", "S", "Este", TODAY),
    ]


def test_rejects_file_missing_schema_column(spark, tmp_path):
    folder = write_files(
        tmp_path, sound="kvgr1,mandt,spras,bezei\n", short="kvgr1,mandt,bezei\n"
    )
    with pytest.raises(ValueError, match="short.csv lacks the columns spras"):
        read_extract_files(spark, folder, ROUTES)


BANK_COLUMNS = ("src", "belnr", "hkont", "budat", "augdt", "xopvw", "sgtxt", "dmbtr")
DOC_NUMBERS = [
    f"{prefix + offset}0000" for prefix in (100000, 900000) for offset in range(12)
]
IN_WINDOW_ROWS = [
    *(
        ("BSAS", doc, "0000113010", "20200101", "20260801", None, "", "1.50")
        for doc in DOC_NUMBERS
    ),
    ("BSIS", "posted", "0000111010", "20260801", None, " ", " ñ\n~null~ ", None),
    ("BSIS", None, "0000111010", "20200101", None, "X", None, "-0.01"),
]
BEFORE_WINDOW_ROWS = [
    ("BSAS", "old", "0000113010", "20260901", "20260731", "X", "NULL", "0.00"),
    ("BSAS", None, "0000113010", "20260901", None, "X", None, None),
    ("BSIS", "stale", "0000111010", "20260731", None, None, "007", None),
]
NON_CASH_ROWS = [("BSIS", "no cash", "0000118010", "20260901", None, "X", None, None)]
