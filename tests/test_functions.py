"""Tests for cell parsing, date arithmetic and distance functions."""

from __future__ import annotations

import itertools
import math
import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from roomnights.functions import cells, dates, geo
from tests.support import make_dataframe, settings


def apply(spark, column_fn, values, data_type="string"):
    df = make_dataframe(spark, {"x": data_type}, [(x,) for x in values])
    return [value for (value,) in df.select(column_fn(col("x"))).collect()]


def check(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def test_parses_money(spark):
    valid_cases = {
        "$1,200.00": 1200.0,
        "-5": -5.0,
        " 7 ": 7.0,
        "1e2": 100.0,
        "$1.200,50": 1.2005,
        "$ 3": 3.0,
    }
    check(
        spark,
        cells.money,
        {
            **valid_cases,
            **dict.fromkeys([None, "", "$", "N/A", "nan", "12d", "€95", "inf", "7\n"]),
        },
    )


def test_integer_parsing_preserves_precision(spark):
    valid_cases = {
        "7.0": 7,
        " 7 ": 7,
        "+7.": 7,
        "1.5e1": 15,
        "100e-2": 1,
        "-0.0": 0,
        "0e999999999999": 0,
        "1234567890123456789.0": 1234567890123456789,
        "1.234567890123456789e18": 1234567890123456789,
        "-9223372036854775808.0": -(2**63),
        "0" * 50 + "7." + "0" * 50: 7,
    }
    invalid_inputs = [
        "1.5",
        "9223372036854775808",
        "9223372036854775808.0",
        "7." + "0" * 50 + "1",
        "1e-999999999",
        "\t7",
        "٧",
    ]
    check(spark, cells.whole_number, {**valid_cases, **dict.fromkeys(invalid_inputs)})


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_matches_decimal_on_all_short_strings(spark, ansi):
    inputs = [
        "".join(chars)
        for length in range(1, 6)
        for chars in itertools.product("019.e- ", repeat=length)
    ]
    number_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *")
    expected_decimals = [
        (
            Decimal(text)
            if number_pattern.fullmatch(text) and math.isfinite(float(text))
            else None
        )
        for text in inputs
    ]
    expected_integers = [
        (
            int(x)
            if x is not None and abs(x) < 2**63 and x == x.to_integral_value()
            else None
        )
        for x in expected_decimals
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, cells.number, inputs) == [
            x if x is None else float(x) for x in expected_decimals
        ]
        assert apply(spark, cells.whole_number, inputs) == expected_integers


def test_parses_booleans_dates_and_text(spark):
    check(
        spark,
        cells.flag,
        {"t": True, "f": False, "T": None, "t ": None, "true": None, None: None},
    )
    invalid_dates = [
        "2025-02-29",
        "2025-13-01",
        "2025-6-1",
        " 2025-06-01",
        "2025-06-01T00:00",
        "0000-01-01",
        "2025-06-01\n",
    ]
    check(
        spark,
        cells.iso_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )
    check(
        spark,
        cells.text,
        {" ": " ", "Nan": "Nan", " NA": " NA", **dict.fromkeys(cells.MISSING_MARKERS)},
    )


def test_weeks_start_on_sunday_over_thirty_year_range(spark):
    days = [date(1999, 12, 1) + timedelta(days=offset) for offset in range(11_000)]
    assert apply(spark, dates.sunday_week, days, "date") == [
        int(day.strftime("%U")) for day in days
    ]
    assert apply(spark, dates.week_start, days, "date") == [
        day - timedelta(day.isoweekday() % 7) for day in days
    ]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Madrid", "Pacific/Kiritimati"])
def test_durations_and_utc_dates_ignore_session_time_zone(spark, zone):
    expected_durations = {
        ("2026-03-28T12:00:00", "2026-03-30T12:00:00"): 2,
        ("2026-01-01T00:00:00Z", "2026-01-04T01:00:00+02:00"): 2,
        ("2026-01-01T00:00Z", "2026-01-03T23:00-0100"): 3,
        ("2026-01-01T00:00:00.5Z", "2026-01-04T00:00:00Z"): 2,
        ("2026-01-01", "2026-01-05"): 4,
        ("2026-01-01T00:00:00Z", "2026-01-09T00:00:00"): 1,
        ("2026-01-09T00:00:00Z", "2026-01-01T00:00:00Z"): 1,
        ("2020-01-01T00:00:00", ""): 1,
        ("2020-01-01T00:00:00", "open ended"): 1,
        ("2020-01-01T00:00:00", "2020-02-30T00:00:00"): 1,
        ("2020-01-01T00:00:00", None): 1,
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        intervals_df = make_dataframe(
            spark, {"start": "string", "end": "string"}, list(expected_durations)
        )
        actual_rows = intervals_df.select(
            "*", dates.duration_days(col("start"), col("end"))
        ).collect()
        assert {
            (start, end): days for start, end, days in actual_rows
        } == expected_durations
        check(
            spark,
            dates.utc_date,
            {datetime(2026, 3, 15, 23, 59, tzinfo=timezone.utc): date(2026, 3, 15)},
            "timestamp",
        )


def test_haversine(spark):
    columns = dict.fromkeys("abcd", "double")
    pairs = make_dataframe(
        spark,
        columns,
        [(0, 0, 0, 1), (0, 179.5, 0, -179.5), (10, 20, -10, -160), (1, 1, None, 1)],
    )
    distances = [
        value
        for (value,) in pairs.select(geo.haversine_m(*map(col, columns))).collect()
    ]
    metres_per_degree = geo.EARTH_RADIUS_M * math.pi / 180
    assert distances == [
        pytest.approx(metres_per_degree),
        pytest.approx(metres_per_degree),
        pytest.approx(180 * metres_per_degree),
        None,
    ]
