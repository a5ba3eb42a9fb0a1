"""Tests for weather, event, holiday and sign-up ingestion. All payloads, emails and passwords are synthetic."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from datetime import date, datetime, timezone
from pathlib import Path

import pytest

from roomnights.ingest import events, holidays, signups, weather
from roomnights.market import Period
from roomnights.schemas import (
    EVENTS,
    HOLIDAYS,
    RAW_EVENT_PAGES,
    RAW_HOLIDAYS,
    RAW_WEATHER,
    SIGNUPS,
    WEATHER,
)
from roomnights.sources.event_pages import REJECTED_EVENTS
from roomnights.sources.warehouse import Warehouse, append
from roomnights.sources.weather_responses import REJECTED_RESPONSES
from tests.support import to_row_multiset, get_executed_plan, make_dataframe


def march(day: int) -> date:
    return date(2026, 3, day)


def at(day: int) -> datetime:
    return datetime(2026, 3, day, 2, tzinfo=timezone.utc)


def make_response_row(
    response_id: int, fetch_day: int, mode: str | None, days: list[int]
) -> tuple:
    daily = {
        "time": [str(march(day)) for day in days],
        "temperature_2m_mean": [response_id] * len(days),
    }
    return response_id, at(fetch_day), mode, json.dumps({"daily": daily})


def page(
    page_id: int, run_day: int, window: tuple[int, int], **start_days: int
) -> tuple:
    results = [
        {"id": event_id, "start": f"{march(day)}T20:00:00Z", "category": "sports"}
        for event_id, day in start_days.items()
    ]
    return (
        page_id,
        at(run_day),
        None,
        *map(march, window),
        json.dumps({"results": results}),
    )


@pytest.fixture
def stored_weather(spark, warehouse) -> Warehouse:
    rows = [
        (9, "historical"),
        (10, "forecast"),
        (10, "historical"),
        (11, "forecast"),
        (20, "forecast"),
    ]
    warehouse.publish(
        append(
            WEATHER,
            make_dataframe(
                spark,
                WEATHER,
                [{"date": march(d), "source": s, "temp_mean": 0} for d, s in rows],
            ),
        )
    )
    return warehouse


@pytest.fixture
def stored_events(spark, warehouse) -> Warehouse:
    rows = [
        {"event_id": event_id, "start_date": march(day), "ingested_at": at(1)}
        for event_id, day in dict(a=2, b=10, c=12).items()
    ]
    warehouse.publish(append(EVENTS, make_dataframe(spark, EVENTS, rows)))
    return warehouse


def weather_rows(warehouse: Warehouse) -> list[tuple]:
    return sorted(
        (row.date.day, row.source[0], row.temp_mean)
        for row in warehouse.read(WEATHER).collect()
    )


def event_rows(warehouse: Warehouse) -> list[tuple]:
    return sorted(
        (row.event_id, row.start_date.day) for row in warehouse.read(EVENTS).collect()
    )


def test_forecast_load_overwrites_only_forecast_rows(spark, stored_weather):
    raw_rows = [
        make_response_row(2, 15, None, [10]),
        make_response_row(1, 15, "forecast", [10, 12]),
        (3, at(16), None, "{"),
    ]
    responses_df = make_dataframe(
        spark, RAW_WEATHER, [*raw_rows, make_response_row(4, 16, "historical", [11])]
    )

    first_result = weather.WeatherLoadResult(
        "forecast", "loaded", Period(march(10), march(12)), 2, 1, forecasts_applied=2
    )
    for expected in (first_result, weather.WeatherLoadResult("forecast", "empty")):
        assert weather.ingest_weather(stored_weather, responses_df) == expected
        assert weather_rows(stored_weather) == [
            (9, "h", 0),
            (10, "f", 2),
            (10, "h", 0),
            (11, "f", 0),
            (12, "f", 1),
            (20, "f", 0),
        ]
        assert to_row_multiset(
            stored_weather.read(REJECTED_RESPONSES), "response_id", "reason"
        ) == {(3, "invalid_json"): 1}


def test_late_arriving_forecast_does_not_overwrite_newer_forecast(spark, warehouse):
    for response in (
        make_response_row(2, 16, None, [20]),
        make_response_row(1, 15, None, [19, 20]),
    ):
        weather.ingest_weather(
            warehouse, make_dataframe(spark, RAW_WEATHER, [response])
        )
    assert weather_rows(warehouse) == [(19, "f", 1), (20, "f", 2)]


def test_historical_load_starts_at_earliest_forecast_date(spark, stored_weather):
    responses_df = make_dataframe(
        spark, RAW_WEATHER, [make_response_row(7, 21, "historical", [9, 10, 11, 20])]
    )

    result = weather.ingest_weather(
        stored_weather, responses_df, "historical", run_date=march(20)
    )
    assert (result.period, result.rows_loaded) == (Period(march(10), march(19)), 2)
    assert weather_rows(stored_weather) == [
        (9, "h", 0),
        (10, "h", 7),
        (11, "h", 7),
        (20, "f", 0),
    ]

    result = weather.ingest_weather(
        stored_weather, responses_df, "historical", run_date=march(20)
    )
    assert result.status == "nothing_pending"

    weather.ingest_weather(
        stored_weather, responses_df, "historical", start=march(9), end=march(9)
    )
    assert weather_rows(stored_weather)[0] == (9, "h", 7)


def test_drop_superseded_rows_scans_once_and_keeps_duplicates_and_rows_without_lineage(
    spark,
):
    schema = weather.WEATHER_WITH_LINEAGE.pick(
        "date", "source", "ingested_at", "response_id"
    )
    expected_rows = [
        *[(march(1), "forecast", at(3), 3), (march(1), "historical", at(2), 2)] * 2,
        *(
            (march(2), source, at(day), None)
            for source in ("forecast", "station", None)
            for day in (1, 2)
        ),
        (march(3), "historical", None, 5),
    ]
    dropped_rows = [
        *((march(1), source, at(1), 1) for source in ("forecast", "historical")),
        *(
            (march(3), source, at(9), None)
            for source in ("forecast", "historical", "station", None)
        ),
        (march(3), "forecast", None, 4),
        (None, "forecast", at(3), 3),
    ]
    result_df = weather.drop_superseded_rows(
        make_dataframe(spark, schema, expected_rows + dropped_rows)
    )

    assert to_row_multiset(result_df) == to_row_multiset(
        make_dataframe(spark, schema, expected_rows)
    )
    plan = get_executed_plan(result_df).split("== Initial Plan ==")[0]
    assert plan.count("Scan") == 1 and re.search("WindowGroupLimit.*Partial", plan)


def test_valid_responses_create_quarantine_table_without_rewriting_it(
    spark, warehouse, written
):
    for response in (
        make_response_row(1, 15, None, [20]),
        make_response_row(2, 16, None, []),
    ):
        result = weather.ingest_weather(
            warehouse, make_dataframe(spark, RAW_WEATHER, [response])
        )
    assert result == weather.WeatherLoadResult("forecast", "empty", forecasts_applied=1)
    assert [df.columns for df in written].count(list(REJECTED_RESPONSES.columns)) == 1


def test_unknown_mode_raises_value_error(spark, warehouse):
    with pytest.raises(ValueError, match="mode"):
        weather.ingest_weather(warehouse, make_dataframe(spark, RAW_WEATHER), "history")
    with pytest.raises(ValueError, match="mode"):
        events.ingest_events(
            warehouse, make_dataframe(spark, RAW_EVENT_PAGES), "history"
        )


def test_event_run_overwrites_date_window_idempotently(spark, stored_events):
    pages_df = make_dataframe(spark, RAW_EVENT_PAGES, [page(1, 5, (10, 12), a=2, d=11)])

    assert events.ingest_events(stored_events, pages_df) == events.EventLoadResult(
        1, 0, 0, 2, Period(march(10), march(12))
    )
    reopened_warehouse = Warehouse(spark, stored_events.root)
    assert events.ingest_events(reopened_warehouse, pages_df).runs_applied == 0

    assert event_rows(reopened_warehouse) == [("a", 2), ("a", 2), ("d", 11)]
    assert len(reopened_warehouse.folders(EVENTS)) == 2
    assert to_row_multiset(
        reopened_warehouse.read(events.RUN_CATEGORIES), "category", "n_events"
    ) == {("sports", 2): 1}


def test_event_run_prunes_partitions_outside_all_windows(spark, stored_events):
    (partition_dir,) = stored_events.partitions(EVENTS)[f"start_date={march(2)}"]
    (parquet_file,) = Path(partition_dir).glob("*.parquet")
    original_bytes = parquet_file.read_bytes()
    # Deliberately corrupt the file so that any read of this partition fails.
    parquet_file.write_bytes(bytes(len(original_bytes)))

    events.ingest_events(
        stored_events,
        make_dataframe(spark, RAW_EVENT_PAGES, [page(1, 5, (10, 11), d=11)]),
    )

    parquet_file.write_bytes(original_bytes)
    assert event_rows(stored_events) == [("a", 2), ("c", 12), ("d", 11)]
    assert to_row_multiset(stored_events.read(events.EVENT_ARCHIVE), "event_id") == {
        ("b",): 1,
        ("d",): 1,
    }


def test_empty_and_failed_runs_delete_nothing_and_can_be_retried(spark, stored_events):
    valid_page = page(2, 6, (10, 12), d=11)
    corrected_page = page(3, 6, (10, 12), e=12)
    malformed_page = (*corrected_page[:-1], corrected_page[-1][:-5])

    result = events.ingest_events(
        stored_events,
        make_dataframe(
            spark, RAW_EVENT_PAGES, [page(1, 5, (1, 31)), valid_page, malformed_page]
        ),
    )
    assert result == events.EventLoadResult(0, 1, 1, 0, None)
    assert event_rows(stored_events) == [("a", 2), ("b", 10), ("c", 12)]
    assert to_row_multiset(
        stored_events.read(REJECTED_EVENTS), "page_id", "reason"
    ) == {(3, "unreadable_page"): 1}

    events.ingest_events(
        stored_events,
        make_dataframe(spark, RAW_EVENT_PAGES, [valid_page, corrected_page]),
    )
    assert event_rows(stored_events) == [("a", 2), ("d", 11), ("e", 12)]
    assert to_row_multiset(stored_events.read(events.EVENT_RUNS), "status") == {
        ("empty",): 1,
        ("applied",): 1,
    }


def test_late_arriving_run_does_not_overwrite_newer_run(spark, stored_events):
    older_page = page(1, 5, (10, 12), d=10, e=12)
    newer_page = page(2, 6, (12, 14), f=12)
    for batch in ([newer_page], [newer_page, older_page]):
        events.ingest_events(
            stored_events, make_dataframe(spark, RAW_EVENT_PAGES, batch)
        )
    assert event_rows(stored_events) == [("a", 2), ("d", 10), ("f", 12)]


@pytest.mark.parametrize("mode", ["upcoming", "historical"])
def test_incremental_page_loads_match_single_load(spark, stored_events, mode):
    base_pages = [page(1, 15, (10, 12), d=11, e=20), page(2, 15, (10, 12), f=12, d=11)]
    pages = [(page_id, run_at, mode, *rest) for page_id, run_at, _, *rest in base_pages]
    single_load_warehouse = Warehouse.scratch(spark, stored_events.root)
    events.ingest_events(
        single_load_warehouse, make_dataframe(spark, RAW_EVENT_PAGES, pages), mode
    )

    for batch in (pages[:1], pages):
        assert (
            events.ingest_events(
                stored_events, make_dataframe(spark, RAW_EVENT_PAGES, batch), mode
            ).rows_loaded
            == 2
        )
    for table in (EVENTS, events.RUN_CATEGORIES, events.EVENT_RUNS):
        assert to_row_multiset(stored_events.read(table)) == to_row_multiset(
            single_load_warehouse.read(table)
        )

    manifests = sorted(Path(stored_events.root, "manifests").iterdir())
    assert (
        events.ingest_events(
            stored_events, make_dataframe(spark, RAW_EVENT_PAGES, pages), mode
        )
        == events.EventLoadResult()
    )
    assert sorted(Path(stored_events.root, "manifests").iterdir()) == manifests


def test_late_malformed_page_rolls_back_run_and_is_reported_once(spark, stored_events):
    def load(*pages: tuple) -> events.EventLoadResult:
        return events.ingest_events(
            stored_events, make_dataframe(spark, RAW_EVENT_PAGES, pages)
        )

    corrected_page = page(3, 6, (10, 12), g=10)
    malformed_page = (*corrected_page[:-1], "{")
    load(page(1, 5, (11, 12), d=11), page(2, 6, (10, 12), e=12, f=25))
    assert event_rows(stored_events) == [("a", 2), ("e", 12), ("f", 25)]

    assert (load(malformed_page), load(malformed_page)) == (
        events.EventLoadResult(runs_withdrawn=1),
        events.EventLoadResult(),
    )
    assert event_rows(stored_events) == [("a", 2), ("b", 10), ("d", 11)]
    assert to_row_multiset(stored_events.read(events.RUN_CATEGORIES), "n_events") == {
        (1,): 1
    }

    assert load(corrected_page).rows_loaded == 3
    assert event_rows(stored_events) == [("a", 2), ("e", 12), ("f", 25), ("g", 10)]
    load((4, *malformed_page[1:]))
    assert event_rows(stored_events) == [("a", 2), ("b", 10), ("d", 11)]


def test_period_filter_loads_only_matching_fetches(spark, stored_events):
    pages_df = make_dataframe(
        spark, RAW_EVENT_PAGES, [page(1, 5, (1, 3), d=3), page(2, 6, (10, 12), e=11)]
    )
    events.ingest_events(stored_events, pages_df, period=Period(march(1), march(3)))
    assert event_rows(stored_events) == [("b", 10), ("c", 12), ("d", 3)]


def test_upsert_removes_rescheduled_event_from_old_partition(spark, stored_events):
    unchanged_partition = stored_events.folders(EVENTS)[0]
    pages_df = make_dataframe(spark, RAW_EVENT_PAGES, [page(1, 5, (1, 31), b=12, d=12)])

    actions = to_row_multiset(
        events.upsert_events(stored_events, pages_df), "event_id", "action"
    )
    assert actions == Counter(
        [("a", "kept"), ("b", "updated"), ("c", "kept"), ("d", "inserted")]
    )
    events.upsert_events(stored_events, pages_df)

    assert event_rows(stored_events) == [("a", 2), ("b", 12), ("c", 12), ("d", 12)]
    assert len(
        stored_events.folders(EVENTS)
    ) == 2 and unchanged_partition in stored_events.folders(EVENTS)


def test_holiday_years_load_independently(spark, warehouse):
    bodies_by_year = {
        2027: '[{"date": "2027-01-01"}]',
        2028: "[]",
        2029: '[{"date": "2029-01-01"}, {"date": "2029-02-30"}]',
    }
    responses_df = make_dataframe(
        spark,
        RAW_HOLIDAYS,
        [(year, at(16), body) for year, body in bodies_by_year.items()],
    )

    def load(**options) -> list[tuple]:
        return sorted(
            to_row_multiset(
                holidays.ingest_holidays(warehouse, responses_df, **options),
                "year",
                "status",
                "rows_stored",
            )
        )

    years = holidays.parse_years("2027, 2028,2029 ,2030,2027")
    assert load(years=years) == [
        (2027, "loaded", 1),
        (2028, "empty", 0),
        (2029, "error", 0),
        (2030, "error", 0),
    ]
    assert load(run_date=march(16)) == [(2027, "skipped", 1)]
    assert load(run_date=march(16), force=True) == [(2027, "loaded", 2)]
    assert warehouse.read(HOLIDAYS).count() == 2


def test_register_users_deduplicates_by_email(spark, warehouse):
    first_batch = [
        (2, at(1), "Ana", " ana@MAIL.example ", "made-up-secret"),
        (1, at(2), "Ana B", "ana@mail.example", "made-up-other"),
    ]
    second_batch = [
        (3, at(3), "Other", "Ana@mail.example", "made-up-secret"),
        (4, at(3), "Bo", "bo@mail.example", "short"),
    ]

    def register(rows) -> dict[int, str]:
        return dict(
            signups.register_users(warehouse, make_dataframe(spark, SIGNUPS, rows))
            .select("request_id", "status")
            .collect()
        )

    assert register(first_batch) == {1: "duplicate", 2: "created"}
    assert register(first_batch + second_batch) == {
        1: "duplicate",
        2: "duplicate",
        3: "created",
        4: "invalid",
    }
    digest = hashlib.sha256(b"made-up-secret").hexdigest()
    users = to_row_multiset(warehouse.read(signups.USERS), "email", "password_hash")
    assert users == Counter(
        [("ana@mail.example", digest), ("Ana@mail.example", digest)]
    )
