"""Tests for the landing zone CSV and JSON readers. The malformed inputs are synthetic."""

from __future__ import annotations

import itertools
import json
from collections import Counter
from datetime import date, datetime, timezone

import pytest

from roomnights.schemas import (
    LISTINGS,
    RAW_EVENT_PAGES,
    RAW_HOLIDAYS,
    RAW_LISTINGS,
    RAW_WEATHER,
)
from roomnights.sources import event_pages, holiday_answers, weather_responses
from roomnights.sources.csv_snapshots import read_snapshots
from roomnights.sources.json_bodies import parse_json
from roomnights.sources.tables import read_table
from tests.support import to_row_multiset, make_dataframe, write_csv

NOW = datetime(2026, 3, 16, 2, tzinfo=timezone.utc)
FIRST = date(2025, 9, 14)
SECOND = date(2025, 12, 14)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_values_round_trip_across_headers_and_line_endings(
    spark, tmp_path, line_end
):
    names = [
        " a ",
        'say "hi", twice',
        "back\\",
        '\\"',
        "two\n\nlines\n",
        "cr\rlf\r\nend",
        "#hash",
        '""',
        "\U0001f3e0" * 9000,
    ]
    rows = [
        (str(index), name, "unwanted\ntext")
        for index, name in enumerate([*names, "NA", ""])
    ]
    write_csv(tmp_path, FIRST, ["id", "name", "description"], rows, line_end=line_end)
    write_csv(
        tmp_path,
        SECOND,
        ["name", "price", "id"],
        [("#first", "$1", "99")],
        line_end=line_end,
    )

    result_df = read_snapshots(spark, str(tmp_path), RAW_LISTINGS)

    assert result_df.columns == list(RAW_LISTINGS.columns)
    expected = [
        (str(index), name, None, FIRST)
        for index, name in enumerate([*names, None, None])
    ]
    assert to_row_multiset(
        result_df, "id", "name", "price", "snapshot_date"
    ) == Counter([*expected, ("99", "#first", "$1", SECOND)])


def test_csv_special_character_sequences_round_trip(spark, tmp_path):
    values = [
        "".join(chars)
        for length in range(1, 5)
        for chars in itertools.product('"\\,\n\r \0#a', repeat=length)
    ]
    write_csv(
        tmp_path,
        FIRST,
        ["name", "id", "host_name"],
        [(value, index, value) for index, value in enumerate(values)],
    )
    result_df = read_snapshots(spark, str(tmp_path), RAW_LISTINGS)
    assert to_row_multiset(result_df, "id", "name", "host_name") == Counter(
        (str(index), value, value) for index, value in enumerate(values)
    )


def test_csv_parts_with_different_headers_fail_instead_of_shifting_columns(
    spark, tmp_path
):
    write_csv(tmp_path, FIRST, ["id", "name"], [("1", "a")])
    write_csv(tmp_path, FIRST, ["name", "id"], [("b", "2")])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_snapshots(spark, str(tmp_path), RAW_LISTINGS).collect()


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="listings"):
        read_table(spark, str(tmp_path), LISTINGS)


def test_parse_json_accepts_only_valid_json_matching_schema(spark):
    valid = ['{"a": 1}', ' {\n"b": [{}], "a": 1}\n', "{}"]
    invalid = [
        None,
        "",
        "null",
        "7",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}]}',
        "{},{}",
        "{'a': 1}",
    ]
    # Synthetic injection payloads that try to close or extend any enclosing JSON wrapper.
    invalid += [
        '{}],"closed":true} junk',
        '{}],"x":[1',
        '{},"x":{}',
        '{},"value":{}',
        '{}},"x":{"value":{}',
        "{}}}",
    ]
    bodies_df = make_dataframe(
        spark,
        {"text": "string", "body": "string"},
        [(text, text) for text in valid + invalid],
    )
    parsed_df = parse_json(bodies_df, "body", "struct<a int>")
    assert {text for text, body in parsed_df.collect() if body is not None} == set(
        valid
    )


def test_invalid_weather_responses_are_rejected_with_reason(spark):
    daily_payloads = [
        {
            "time": ["2026-03-16", "2026-03-16"],
            "rain_sum": [1.5, None],
            "weathercode": None,
        },
        {"time": []},
        {"rain_sum": [1]},
        {"time": ["2026-03-16", "2026-02-30"]},
        {"time": ["2026-03-16"], "rain_sum": []},
    ]
    bodies = [
        *(json.dumps({"daily": daily}) for daily in daily_payloads),
        '{"daily": {"time": ["2026-03-16"]',
    ]
    parsed_df = weather_responses.parse_responses(
        make_dataframe(
            spark, RAW_WEATHER, [(i, NOW, None, body) for i, body in enumerate(bodies)]
        )
    )

    daily_df = weather_responses.explode_daily_weather(parsed_df)
    assert to_row_multiset(
        daily_df, "response_id", "position", "rain_mm", "weather_code", "source"
    ) == Counter([(0, 0, 1.5, None, "forecast"), (0, 1, None, None, "forecast")])
    assert to_row_multiset(
        weather_responses.get_rejected_responses(parsed_df), "response_id", "reason"
    ) == Counter(
        [(2, "no_days"), (3, "bad_date"), (4, "unequal_arrays"), (5, "invalid_json")]
    )


def test_every_event_in_page_is_extracted_or_rejected(spark):
    results = [
        {
            "id": "late",
            "start": "2026-01-01T23:30:00-05:00",
            "end": "2026-01-04T04:30:00Z",
            "location": [2.0, 41.0],
        },
        {"id": "bare", "start": "2026-01-02", "location": [2.0], "labels": ["a", "b"]},
        {"start": "2026-01-02"},
        {"id": "vague", "start": "soon"},
        None,
    ]
    bodies = [json.dumps({"results": results}), '{"results": [', "{}"]
    pages_df = make_dataframe(
        spark,
        RAW_EVENT_PAGES,
        [{"page_id": i, "run_at": NOW, "body": body} for i, body in enumerate(bodies)],
    )
    parsed_df = event_pages.parse_pages(pages_df)

    columns = (
        "position",
        "start_date",
        "duration_days",
        "latitude",
        "longitude",
        "labels",
        "description",
    )
    assert to_row_multiset(event_pages.extract_events(parsed_df), *columns) == Counter(
        [
            (0, date(2026, 1, 1), 2, 41.0, 2.0, "", ""),
            (1, date(2026, 1, 2), 1, None, 2.0, "a, b", ""),
        ]
    )
    assert to_row_multiset(
        event_pages.rejected_events(parsed_df), "page_id", "position", "reason"
    ) == Counter(
        [
            (0, 2, "missing_id"),
            (0, 3, "bad_start"),
            (0, 4, "missing_id"),
            (1, None, "unreadable_page"),
        ]
    )


def test_holiday_with_null_counties_is_national(spark):
    counties_by_name = {
        "national": None,
        "ours": ["XX-A", "XX-B"],
        "theirs": ["XX-BB", None],
        "nowhere": [],
    }
    body = json.dumps(
        [
            {"date": "2027-01-01", "name": name, "counties": counties}
            for name, counties in counties_by_name.items()
        ]
    )
    parsed_df = holiday_answers.parse_valid_responses(
        make_dataframe(spark, RAW_HOLIDAYS, [(2027, NOW, body)])
    )
    holidays_df = holiday_answers.extract_holidays(
        parsed_df, region="XX-B", country="XX"
    )

    assert to_row_multiset(
        holidays_df, "name", "is_national", "applies_to_region", "counties"
    ) == Counter(
        [
            ("national", True, True, None),
            ("ours", False, True, "XX-A, XX-B"),
            ("theirs", False, False, "XX-BB"),
            ("nowhere", False, False, None),
        ]
    )
    assert set(
        to_row_multiset(holidays_df, "country_code", "holiday_type", "fixed")
    ) == {("XX", "", False)}
