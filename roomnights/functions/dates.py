"""Date and timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    cos,
    date_from_unix_date,
    date_sub,
    dayofweek,
    dayofyear,
    floor,
    greatest,
    length,
    lit,
    month,
    regexp_extract,
    sin,
    substring,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from roomnights.functions.cells import iso_date

SUNDAY, FRIDAY, SATURDAY = 1, 6, 7

_SECONDS_PER_DAY = 86_400
_MICROS_PER_DAY = _SECONDS_PER_DAY * 1_000_000

# Matches an ISO 8601 timestamp, capturing the date, time of day and UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:([T ]\d{2}(?::\d{2}(?::\d{2}(?:\.\d+)?)?)?)"
    r"(Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?)?\z"
)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before ``day``."""
    return date_sub(day, dayofweek(day) - SUNDAY)


def sunday_week(day: Column | str) -> Column:
    """Return the Sunday-based week of the year. Days before the first Sunday are in week 0."""
    return floor((dayofyear(day) + 7 - dayofweek(day)) / 7).cast("int")


def date_parts(day: Column | str) -> dict[str, Column]:
    """Return the date-derived features, keyed by column name."""
    return {
        "day_of_week": dayofweek(day),
        "month": month(day),
        "year": year(day),
        "week_of_year": sunday_week(day),
        "is_weekend": dayofweek(day).isin(SATURDAY, SUNDAY).cast("int"),
    }


def is_weekend_night(day: Column | str) -> Column:
    """Check whether the night falls on a Friday or Saturday."""
    return dayofweek(day).isin(FRIDAY, SATURDAY)


def encode_day_of_year(day: Column | str) -> dict[str, Column]:
    """Encode the day of the year as cyclical sine and cosine features, so December is adjacent to January."""
    angle = dayofyear(day) * (math.tau / 365.25)
    return {"season_cos": cos(angle), "season_sin": sin(angle)}


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def parse_local_date(timestamp_str: Column) -> Column:
    """Parse the local date from the start of a timestamp string, ignoring any UTC offset."""
    return iso_date(substring(timestamp_str, 1, len("YYYY-MM-DD")))


def duration_days(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods between two ISO timestamp strings, with a minimum of 1.

    Defaults to 1 when the duration is unknown: either timestamp is invalid, or only one of the
    two has a UTC offset.
    """
    (start_micros, start_offset), (end_micros, end_offset) = _parse_timestamp(
        start
    ), _parse_timestamp(end)
    full_days = call_function("div", end_micros - start_micros, lit(_MICROS_PER_DAY))
    is_comparable = (start_offset == "") == (end_offset == "")
    return greatest(when(is_comparable, full_days), lit(1))


def _parse_timestamp(timestamp_str: Column) -> tuple[Column, Column]:
    """Return epoch microseconds and the raw offset string, assuming UTC if there is no offset."""
    date_str, time_str, offset = (
        regexp_extract(timestamp_str, _ISO_TIMESTAMP_PATTERN, group)
        for group in (1, 2, 3)
    )
    padded_time = concat(time_str, substring(lit("T00:00:00"), length(time_str) + 1, 9))
    timestamp = concat(
        date_str, padded_time, when(offset == "", "Z").otherwise(offset)
    ).try_cast("timestamp")
    # Without this check, Spark would parse a time-only string as a timestamp on the current date.
    return when(date_str != "", unix_micros(timestamp)), offset
