"""Parse raw string cells into typed values. Missing or malformed values become null and never raise."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, when

# Placeholders that spreadsheets and CSV exports use for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "null",
    "NULL",
    "None",
    "nan",
    "-nan",
    "NaN",
    "-NaN",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

MONEY_COLUMNS = ("price", "adjusted_price")

# Spark's casts also accept '12d', 'inf', hexadecimal and '2025-1', so validate the format first.
_NUMBER_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"^-?[0-9]++\z"
_ZERO_PATTERN = r"^[^1-9eE]*+(?:[eE]|\z)"
_OVER_19_DIGITS_PATTERN = r"[^1-9eE]*+[1-9](?:\.?[0-9]){18}[0.]*+[1-9]"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_missing(cell: Column) -> Column:
    """Check whether the cell is null, empty or an exact match for a missing-value marker."""
    return cell.isNull() | cell.isin(*MISSING_MARKERS)


def text(cell: Column) -> Column:
    """Replace missing-value markers with null, leaving other strings unchanged."""
    return when(~cell.isin(*MISSING_MARKERS), cell)


def number(cell: Column) -> Column:
    """Parse a finite double, allowing a sign, an exponent and surrounding spaces."""
    value = cell.try_cast("double")
    return when(cell.rlike(f"^{_NUMBER_PATTERN}") & (F.abs(value) < math.inf), value)


def money(cell: Column) -> Column:
    """Parse an amount that may contain dollar signs and thousands separators, such as ``$1,200.00``."""
    return number(replace(replace(cell, lit("$")), lit(",")))


def whole_number(cell: Column) -> Column:
    """Parse a 64-bit integer, accepting ``7.0`` and ``1e3`` but not ``1.5``.

    IDs have up to 19 digits, which exceeds double precision, so decimal and scientific notation
    are cast via a decimal. A valid value has at most 19 significant digits and is either zero or
    at least 1 in magnitude, which guarantees that the decimal cast is lossless.
    """
    as_decimal = cell.try_cast("decimal(38,19)")
    return (
        when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("bigint"))
        .when(~cell.rlike(f"^(?!{_OVER_19_DIGITS_PATTERN}){_NUMBER_PATTERN}"), None)
        .when(cell.rlike(_ZERO_PATTERN), 0)
        .when(
            F.abs(cell.try_cast("double")).between(1, 1e19) & (as_decimal % 1 == 0),
            as_decimal.try_cast("bigint"),
        )
    )


def flag(cell: Column) -> Column:
    """Parse a boolean, accepting only ``t`` and ``f``."""
    return when(cell == "t", True).when(cell == "f", False)


def iso_date(cell: Column) -> Column:
    """Parse a valid date in strict ``YYYY-MM-DD`` format."""
    return when(cell.rlike(_ISO_DATE_PATTERN), cell.try_cast("date"))


_PARSERS = {
    "string": text,
    "double": number,
    "bigint": whole_number,
    "boolean": flag,
    "date": iso_date,
}


def get_cell_parser(column: str, sql_type: str) -> Callable[[Column], Column]:
    """Return the parser for a target column, based on its name and SQL type."""
    return money if column in MONEY_COLUMNS else _PARSERS[sql_type]
