"""Tests that a multi-night run passes each incremental load only the input no earlier night has processed."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from roomnights.ingest.events import EventLoadResult
from roomnights.ingest.weather import WeatherLoadResult
from roomnights.plans import nightly
from roomnights.plans.features import FEATURES
from roomnights.schemas import HISTORICAL, RAW_EVENT_PAGES, RAW_WEATHER
from roomnights.sources.tables import read_table
from tests.support import make_dataframe, append_table_file, settings

TUESDAY = date(2026, 3, 17)


def test_assigns_each_fetch_to_next_pending_nightly_run(spark, warehouse, monkeypatch):
    cutoff = datetime.combine(TUESDAY, nightly.CUTOFF)
    offsets = [
        timedelta(-9),
        -timedelta.resolution,
        timedelta(0),
        timedelta(2),
        timedelta(3),
    ]
    fetches = [(fetch_id, cutoff + offset) for fetch_id, offset in enumerate(offsets)]
    feeds = make_dataframe(spark, RAW_WEATHER, fetches), make_dataframe(
        spark, RAW_EVENT_PAGES, fetches
    )
    forecast_batches, page_batches = [], []

    def fake_ingest_weather(draft, batch_df, mode, run_date):
        forecast_batches.append(sorted(row.response_id for row in batch_df.collect()))
        return WeatherLoadResult(mode, "empty")

    def fake_ingest_events(draft, batch_df):
        page_batches.append(sorted(row.page_id for row in batch_df.collect()))
        return EventLoadResult()

    monkeypatch.setattr(nightly, "ingest_weather", fake_ingest_weather)
    monkeypatch.setattr(nightly, "ingest_events", fake_ingest_events)
    monkeypatch.setattr(
        nightly, "build_models", lambda draft, period: {FEATURES.name: 0}
    )

    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        nightly.run_nightly_loads(warehouse, *feeds, TUESDAY, TUESDAY + timedelta(3))
    assert forecast_batches == page_batches == [[0, 1], [2], [], [3]]

    # Older fetches may have arrived late, so a later call passes them all and lets the loader identify the new ones.
    nightly.run_nightly_loads(warehouse, *feeds, TUESDAY, TUESDAY + timedelta(4))
    assert forecast_batches[4:] == page_batches[4:] == [[0, 1, 2, 3, 4]]


def test_monday_backfill_receives_cumulative_history_without_rescanning_feed(
    spark, warehouse, tmp_path, monkeypatch
):
    monday = TUESDAY - timedelta(1)
    cutoff = datetime.combine(monday, nightly.CUTOFF)
    fetches = [
        (0, -1, HISTORICAL),
        (0, -1, HISTORICAL),
        (1, -1, None),
        (2, 0, HISTORICAL),
        (3, 7, HISTORICAL),
    ]
    append_table_file(
        tmp_path,
        RAW_WEATHER,
        [
            (fetch_id, cutoff + timedelta(days), mode)
            for fetch_id, days, mode in fetches
        ],
    )
    responses = read_table(spark, str(tmp_path), RAW_WEATHER)
    backfills = []

    def fake_ingest_weather(draft, batch_df, mode, run_date):
        if mode == HISTORICAL:
            backfills.append(batch_df)
        return WeatherLoadResult(mode, "empty")

    monkeypatch.setattr(nightly, "ingest_weather", fake_ingest_weather)
    monkeypatch.setattr(
        nightly, "ingest_events", lambda draft, batch_df: EventLoadResult()
    )
    monkeypatch.setattr(
        nightly, "build_models", lambda draft, period: {FEATURES.name: 0}
    )

    nightly.run_nightly_loads(
        warehouse,
        responses,
        make_dataframe(spark, RAW_EVENT_PAGES),
        monday,
        monday + timedelta(7),
    )

    assert [
        sorted(row.response_id for row in batch_df.collect()) for batch_df in backfills
    ] == [[0, 0], [0, 0, 2]]
    assert all(
        set(batch_df.inputFiles()).isdisjoint(responses.inputFiles())
        for batch_df in backfills
    )
