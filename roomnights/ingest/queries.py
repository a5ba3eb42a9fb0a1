"""Run the ingestion jobs against a folder of input tables.

The input folder is never modified. Each load writes to a scratch warehouse in the shared folder and
returns the result, so these functions act as dry runs of the real jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roomnights.ingest import (
    calendar_upkeep,
    cleaning,
    events,
    holidays,
    signups,
    snapshots,
    weather,
)
from roomnights.market import SNAPSHOTS
from roomnights.schemas import (
    CALENDAR,
    EVENTS,
    HISTORICAL,
    HOLIDAYS,
    LISTINGS,
    PAGE_ARRIVALS,
    RAW_CALENDAR,
    RAW_EVENT_PAGES,
    RAW_HOLIDAYS,
    RAW_LISTINGS,
    RAW_WEATHER,
    REVIEWS,
    SIGNUPS,
    WEATHER,
    Table,
)
from roomnights.session import checkpointed
from roomnights.sources import event_pages, weather_responses
from roomnights.sources.tables import read_table, read_tables
from roomnights.sources.warehouse import Warehouse, append

# Page arrival cutoffs for the replayed event loads; None includes all pages.
LOAD_TIMES = (
    datetime(2026, 3, 21, tzinfo=timezone.utc),
    datetime(2026, 4, 14, tzinfo=timezone.utc),
    None,
    None,
)


def consistent_listing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's snapshot counts and whether it is priced in every snapshot."""
    return cleaning.listing_consistency(
        read_table(spark, folder, RAW_LISTINGS), SNAPSHOTS
    )


def listings_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the raw listings to their schema, keeping only listings priced in every snapshot."""
    return _rebuild_and_read(spark, folder, LISTINGS)


def calendar_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the raw calendar to its schema, keeping only listings priced in every snapshot."""
    return _rebuild_and_read(spark, folder, CALENDAR)


def reviews_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the raw reviews to their schema, keeping only listings priced in every snapshot."""
    return _rebuild_and_read(spark, folder, REVIEWS)


def calendar_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw calendar rows quarantined for a missing or invalid required value."""
    warehouse = Warehouse.scratch(spark)
    snapshots.validate_calendar(warehouse, read_table(spark, folder, RAW_CALENDAR))
    return warehouse.read(snapshots.REJECTED_CALENDAR)


def calendar_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the calendar rows and listings that pass each load stage, per snapshot."""
    raw_calendar, raw_listings = read_tables(spark, folder, RAW_CALENDAR, RAW_LISTINGS)
    audit = cleaning.build_load_audit(
        raw_calendar,
        CALENDAR,
        cleaning.get_consistent_ids(raw_listings, SNAPSHOTS),
        SNAPSHOTS,
    )
    return audit.withColumnRenamed("ids_without_rows", "ids_without_calendar")


def calendar_snapshot_replace(
    spark: SparkSession, folder: str, snapshot: date = SNAPSHOTS[0]
) -> DataFrame:
    """Reload one snapshot from the raw data and return the calendar's control totals."""
    raw_calendar, raw_listings = read_tables(spark, folder, RAW_CALENDAR, RAW_LISTINGS)
    batch = cleaning.clean_rows(
        raw_calendar,
        CALENDAR,
        cleaning.get_consistent_ids(raw_listings, SNAPSHOTS),
        [snapshot],
    )
    warehouse = Warehouse.scratch(spark, folder)
    calendar_upkeep.replace_snapshot(warehouse, batch, snapshot)
    return calendar_upkeep.calendar_totals(
        warehouse.read(CALENDAR), "date", "snapshot_date"
    )


def calendar_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calendar compacted to the latest row per listing and date."""
    warehouse = Warehouse.scratch(spark, folder)
    calendar_upkeep.compact_calendar(warehouse)
    return warehouse.read(calendar_upkeep.COMPACT_CALENDAR)


def weather_responses_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten raw weather responses into daily rows, quarantining invalid responses with a reason."""
    parsed = checkpointed(
        weather_responses.parse_responses(read_table(spark, folder, RAW_WEATHER))
    )
    rejected = weather_responses.get_rejected_responses(parsed)
    Warehouse.scratch(spark).publish(
        append(weather_responses.REJECTED_RESPONSES, rejected)
    )
    return weather_responses.explode_daily_weather(parsed)


def weather_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invalid weather responses with their rejection reasons."""
    parsed = weather_responses.parse_responses(read_table(spark, folder, RAW_WEATHER))
    return weather_responses.get_rejected_responses(parsed)


def weather_forecast_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw forecasts and return the weather table."""
    warehouse = Warehouse.scratch(spark, folder)
    weather.ingest_weather(warehouse, read_table(spark, folder, RAW_WEATHER))
    return warehouse.read(WEATHER)


def weather_history_backfill(
    spark: SparkSession, folder: str, run_date: date = date(2026, 4, 13)
) -> DataFrame:
    """Replace forecasts for past dates with observations and return the weather table."""
    warehouse = Warehouse.scratch(spark, folder)
    weather.ingest_weather(
        warehouse, read_table(spark, folder, RAW_WEATHER), HISTORICAL, run_date
    )
    return warehouse.read(WEATHER)


def events_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten raw event pages into event rows, quarantining invalid pages and events with a reason."""
    parsed = checkpointed(
        event_pages.parse_pages(read_table(spark, folder, RAW_EVENT_PAGES))
    )
    Warehouse.scratch(spark).publish(
        append(event_pages.REJECTED_EVENTS, event_pages.rejected_events(parsed))
    )
    return event_pages.extract_events(parsed).drop(*event_pages.RUN_KEY)


def events_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invalid pages and events with their rejection reasons."""
    parsed = event_pages.parse_pages(read_table(spark, folder, RAW_EVENT_PAGES))
    return event_pages.rejected_events(parsed).drop("event_json")


def events_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status a load would assign to each fetch run: applied, empty or failed."""
    return events.compute_run_statuses(
        event_pages.parse_pages(read_table(spark, folder, RAW_EVENT_PAGES))
    )


def events_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fetch run's date window and event counts by category."""
    parsed = event_pages.parse_pages(read_table(spark, folder, RAW_EVENT_PAGES))
    return events.category_counts(event_pages.extract_events(parsed))


def events_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the upcoming and custom-range fetch runs and return the events table."""
    warehouse = Warehouse.scratch(spark, folder)
    events.ingest_events(warehouse, read_table(spark, folder, RAW_EVENT_PAGES))
    return warehouse.read(EVENTS)


def events_history_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Reload event history from the latest historical run and return reconciliation counts per date."""
    pages = read_table(spark, folder, RAW_EVENT_PAGES)
    warehouse = Warehouse.scratch(spark, folder)
    existing_runs = warehouse.read(events.EVENT_RUNS)
    before = warehouse.read(EVENTS)
    events.ingest_events(warehouse, pages, HISTORICAL)
    runs = warehouse.read(events.EVENT_RUNS).subtract(existing_runs)
    return events.reconcile_load(
        before,
        events.select_pages_to_load(pages, HISTORICAL),
        runs,
        warehouse.read(EVENTS),
    )


def events_late_pages(
    spark: SparkSession, folder: str, load_times: Sequence[datetime | None] = LOAD_TIMES
) -> DataFrame:
    """Replay loads with the pages available at each of ``load_times`` and return the control totals after each."""
    pages, arrivals = read_tables(spark, folder, RAW_EVENT_PAGES, PAGE_ARRIVALS)
    warehouse = Warehouse.scratch(spark, folder)
    totals = []
    for load_no, load_time in enumerate(load_times, 1):
        available_pages = (
            event_pages.filter_landed_before(pages, arrivals, load_time)
            if load_time
            else pages
        )
        events.ingest_events(warehouse, available_pages, events.ALL_RUNS)
        totals.append(
            events.event_totals(warehouse.read(EVENTS)).select(
                lit(load_no).alias("load_no"), "*"
            )
        )
    return reduce(DataFrame.unionByName, totals)


def events_upsert_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all raw events by id and return the events table with each row's merge action."""
    return events.upsert_events(
        Warehouse.scratch(spark, folder), read_table(spark, folder, RAW_EVENT_PAGES)
    )


def holidays_ingest(
    spark: SparkSession, folder: str, years: str = "2024, 2026,2027,2028,2029,2030,2031"
) -> DataFrame:
    """Load the requested years that are not already stored and return the holidays table."""
    warehouse = Warehouse.scratch(spark, folder)
    holidays.ingest_holidays(
        warehouse, read_table(spark, folder, RAW_HOLIDAYS), holidays.parse_years(years)
    )
    return warehouse.read(HOLIDAYS)


def holidays_ingest_forced(
    spark: SparkSession, folder: str, years: Sequence[int] = range(2026, 2032)
) -> DataFrame:
    """Append holidays for ``years``, even if already stored, and return the load result per year."""
    responses = read_table(spark, folder, RAW_HOLIDAYS)
    return holidays.ingest_holidays(
        Warehouse.scratch(spark, folder), responses, years, force=True
    )


def signup_register(spark: SparkSession, folder: str) -> DataFrame:
    """Process sign-up requests against an empty users table and return the status of each."""
    return signups.register_users(
        Warehouse.scratch(spark), read_table(spark, folder, SIGNUPS)
    )


def _rebuild_and_read(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    raw, raw_listings = read_tables(
        spark, folder, snapshots.RAW_TABLE_BY_NAME[table.name], RAW_LISTINGS
    )
    warehouse = Warehouse.scratch(spark)
    snapshots.rebuild_table(warehouse, table, raw, raw_listings)
    return warehouse.read(table)
