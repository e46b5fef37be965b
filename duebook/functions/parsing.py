"""Parsers for raw ERP values.

Each function takes a column name and returns a Spark SQL expression string, so a whole table can
be cast in a single ``selectExpr``. The expressions never raise: unparseable values become null.
"""


def text(column: str) -> str:
    """Trim a string, converting blanks to null."""
    return f"nullif(trim({column}), '')"


def has_digits(column: str, width: int) -> str:
    """Check whether the value is exactly ``width`` ASCII digits."""
    return rf"{column} RLIKE r'\A[0-9]{{{width}}}\z'"


def number(column: str) -> str:
    """Parse an unsigned integer, allowing surrounding spaces."""
    return rf"CASE WHEN {column} RLIKE r'\A *[0-9]+ *\z' THEN try_cast({column} AS INT) END"


def day(column: str) -> str:
    """Parse a YYYYMMDD date, allowing padding. The ERP's all-zero "no date" becomes null."""
    value = f"trim({column})"
    # Casting an ISO string is much cheaper than parsing with a date pattern.
    iso = f"concat_ws('-', substr({value}, 1, 4), substr({value}, 5, 2), substr({value}, 7, 2))"
    return rf"CASE WHEN {value} RLIKE r'\A(?!0000)[0-9]{{8}}\z' THEN try_to_date({iso}) END"


def parse_flag(column: str) -> str:
    """Parse an ERP boolean flag, where X means true. The result is never null."""
    return f"trim({column}) <=> 'X'"


def amount(column: str) -> str:
    """Cast a line amount to decimal, treating null as zero."""
    return f"CAST(coalesce({column}, 0) AS DECIMAL(15, 2))"


def parse_customer_number(column: str) -> str:
    """Parse a ten-digit customer number, stripping leading zeros."""
    return f"CASE WHEN {has_digits(column, 10)} THEN string(try_cast({column} AS BIGINT)) END"


def extract_year(column: str) -> str:
    """Extract the year from a raw date string that sorts between YYYY0101 and YYYY1231."""
    year = f"substr({column}, 1, 4)"
    in_range = f"{column} BETWEEN concat({year}, '0101') AND concat({year}, '1231')"
    return f"CASE WHEN {has_digits(year, 4)} AND {in_range} THEN try_cast({year} AS INT) END"


def extract_year_month(column: str) -> str:
    """Extract the month from a raw date string, formatted as YYYY-MM."""
    month = f"concat_ws('-', substr({column}, 1, 4), substr({column}, 5, 2))"
    return f"CASE WHEN {column} RLIKE '^[0-9]{{4}}(0[1-9]|1[0-2])' THEN {month} END"
