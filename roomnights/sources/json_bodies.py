"""Strict parsing of JSON string columns."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    lit,
    map_keys,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_SENTINEL = f"x{uuid.uuid4().hex}"


def parse_json(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Replace the JSON string in ``column`` with its parsed value of type ``schema``, or null if malformed.

    By itself, ``from_json`` returns partial results on error, ignores trailing text and accepts an array
    in place of an object. The input is therefore wrapped as the first value of a two-entry map whose name and
    second key are a random sentinel. Anything but one complete value changes the keys or yields a corrupt record.
    The result passes through ``explode`` so that downstream filters reuse it instead of parsing again.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":{{"value":'), col(column), lit(f',"{_SENTINEL}":null}}}}')
    )
    parsed = from_json(
        wrapped,
        f"{_SENTINEL} map<string, {schema}>, damage string",
        _STRICT_JSON_OPTIONS,
    )
    envelope = col(column)
    is_valid = envelope["damage"].isNull() & (
        map_keys(envelope[_SENTINEL]) == lit(["value", _SENTINEL])
    )
    return df.withColumn(column, explode(array(parsed))).withColumn(
        column, when(is_valid, envelope[_SENTINEL]["value"])
    )
