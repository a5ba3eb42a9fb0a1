"""Test full and date-partitioned feature table builds, and recovery from an interrupted nightly run."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import assert_true, col, count_distinct, spark_partition_id

from roomnights.ingest.events import ingest_events
from roomnights.ingest.weather import ingest_weather
from roomnights.plans import build, duckdb_sql, nightly
from roomnights.plans.features import FEATURES, occupancy_features
from roomnights.plans.staging import STAGED_TABLES, MarketData, stage
from roomnights.schemas import CALENDAR, EVENTS, RAW_EVENT_PAGES, RAW_WEATHER, WEATHER
from roomnights.sources.tables import read_table
from roomnights.sources.warehouse import Warehouse
from tests.night_replay import replay_night
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_dataframe,
    open_tables,
    run_sql,
)

MONDAY = date(2026, 3, 16)


@pytest.fixture
def market(spark, tmp_path, awkward_market) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), str(awkward_market))


def run_night(warehouse: Warehouse, run_date: date) -> list[str]:
    reopened = Warehouse(warehouse.spark, warehouse.root, warehouse.opening_folder)
    outcomes = nightly.run_night(
        reopened, warehouse.read(RAW_WEATHER), warehouse.read(RAW_EVENT_PAGES), run_date
    )
    return [outcome.status for outcome in outcomes]


def test_failed_build_preserves_previous_feature_table(
    spark, market, awkward_market, monkeypatch
):
    row_counts = build.build_models(market)
    assert row_counts == {
        table.name: market.read(table).count() for table in (*STAGED_TABLES, FEATURES)
    }

    def failing_features(staged, period):
        return occupancy_features(staged, period).withColumn(
            "beds", assert_true(col("month") != 3, "stopped")
        )

    monkeypatch.setattr(build, "occupancy_features", failing_features)
    with pytest.raises(Exception, match="stopped"):
        build.build_models(market)
    assert_same_rows(
        read_table(spark, market.root, FEATURES),
        run_sql(awkward_market, duckdb_sql.OCCUPANCY_FEATURES),
    )

    monkeypatch.undo()
    assert build.build_models(market) == row_counts


def test_refresh_rewrites_only_changed_partitions_and_matches_full_build(market):
    build.build_features_by_date(market)
    original_paths = set(market.folders(build.FEATURES_BY_DATE))
    ingest_weather(market, market.read(RAW_WEATHER))
    ingest_events(market, market.read(RAW_EVENT_PAGES))

    changed_partitions = {
        f"date={row.date}" for row in build.refresh_changed_dates(market).collect()
    }

    new_paths = set(market.folders(build.FEATURES_BY_DATE)) - original_paths
    assert 0 < len(changed_partitions) < len(original_paths)
    assert {path.rsplit("/", 1)[-1] for path in new_paths} == changed_partitions
    assert build.refresh_changed_dates(market).count() == 0
    assert_same_rows(
        market.read(build.FEATURES_BY_DATE),
        occupancy_features(stage(MarketData.read(market.read))),
    )


def test_partitioned_build_and_refresh_do_not_shuffle_wide_rows(market, written):
    build.build_features_by_date(market)
    ingest_weather(market, market.read(RAW_WEATHER))
    build.refresh_changed_dates(market)

    build_plan, refresh_plan = (
        get_executed_plan(df) for df in written if df.columns == list(FEATURES.columns)
    )
    post_join_plans = [
        plan.split("BroadcastHashJoin")[0] for plan in (build_plan, refresh_plan)
    ]
    assert not any("Exchange" in fragment for fragment in post_join_plans)


def test_partitioned_build_spreads_hot_key_across_tasks(spark, market, monkeypatch):
    monkeypatch.setattr("roomnights.operators.spans.VALUES_PER_TASK", 2000)
    base_row = {"listing_id": 1, "date": MONDAY, "snapshot_date": MONDAY}
    calendar_df = make_dataframe(
        spark,
        CALENDAR,
        [
            {**base_row, "available": available}
            for available in [True, False, None] * 300
        ],
    )
    staged = stage(MarketData.read(market.read)._replace(calendar=calendar_df))

    features_df = occupancy_features(staged, by_date=True)

    assert_same_rows(features_df, occupancy_features(staged))
    assert (
        max(
            size
            for _, size in features_df.groupBy(spark_partition_id()).count().collect()
        )
        < features_df.count() / 4
    )


def test_partitioned_build_bounds_task_size_by_eight_day_range(
    spark, market, monkeypatch
):
    rows_for_32_days = 640
    monkeypatch.setattr(
        "roomnights.operators.spans.VALUES_PER_TASK",
        rows_for_32_days * len(FEATURES.columns),
    )
    ids = [None, 1, *range(20 * spark.sparkContext.defaultParallelism)]
    calendar_rows = [
        (listing_id, MONDAY + timedelta(day), [True, False, None][day % 3])
        for listing_id in ids
        for day in range(32)
    ]
    staged = stage(
        MarketData.read(market.read)._replace(
            calendar=make_dataframe(spark, CALENDAR, [*calendar_rows, (1, None)])
        )
    )

    features_df = occupancy_features(staged, by_date=True)

    assert_same_rows(features_df, occupancy_features(staged))
    partition_counts_df = features_df.groupBy(spark_partition_id()).agg(
        count_distinct("listing_id", "date")
    )
    assert max(size for _, size in partition_counts_df.collect()) < rows_for_32_days / 2


def test_refresh_requires_existing_table(market):
    with pytest.raises(ValueError, match="build it first"):
        build.refresh_changed_dates(market)


def test_nightly_run_resumes_from_interrupted_stage(
    spark, market, awkward_market, monkeypatch
):
    def ingest_events_then_fail(warehouse, pages):
        ingest_events(warehouse, pages)
        raise InterruptedError

    monkeypatch.setattr(nightly, "ingest_events", ingest_events_then_fail)
    with pytest.raises(InterruptedError):
        run_night(market, MONDAY)
    monkeypatch.undo()

    assert run_night(market, MONDAY) == ["already_done", "already_done", "done", "done"]
    assert run_night(market, MONDAY) == ["already_done"] * 4
    totals_df = build.daily_feature_totals(read_table(spark, market.root, FEATURES))
    assert_same_rows(totals_df, run_sql(awkward_market, duckdb_sql.NIGHTLY_REFRESH))
    assert run_night(market, date(2026, 3, 17)) == ["done", "not_due", "done", "done"]


def test_consecutive_nightly_runs_match_duckdb_replay(market, awkward_market):
    def catch_up(days: int) -> list[nightly.StageOutcome]:
        feeds = market.read(RAW_WEATHER), market.read(RAW_EVENT_PAGES)
        return nightly.run_nightly_loads(
            market, *feeds, MONDAY, MONDAY + timedelta(days=days)
        )

    outcomes = catch_up(2)
    original_paths = market.folders(WEATHER), market.folders(EVENTS)
    outcomes += catch_up(3)
    assert (market.folders(WEATHER), market.folders(EVENTS)) == original_paths
    outcomes += catch_up(7)

    with open_tables(awkward_market) as conn:
        expected_summaries = pa.concat_tables(
            replay_night(conn, MONDAY + timedelta(days=days)) for days in range(8)
        )
        assert_same_rows(nightly.summarise_nightly_runs(market), expected_summaries)
        for table in (WEATHER, EVENTS):
            assert_same_rows(
                market.read(table), conn.table(table.name).to_arrow_table()
            )
        assert_same_rows(
            market.read(FEATURES),
            conn.sql(duckdb_sql.OCCUPANCY_FEATURES).to_arrow_table(),
        )
    assert sum(outcome.runs_failed for outcome in outcomes) == sum(
        expected_summaries["runs_failed"].to_pylist()
    )
