"""Run each stream over all available input in a table folder, writing to a scratch warehouse in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomnights.ingest.calendar_upkeep import calendar_totals
from roomnights.schemas import (
    CALENDAR,
    LISTINGS,
    RAW_CALENDAR,
    RAW_EVENT_PAGES,
    RAW_LISTINGS,
    RAW_REVIEWS,
    RAW_WEATHER,
    SIGNUPS,
    WEATHER,
)
from roomnights.sources.tables import read_table, stream_table
from roomnights.sources.warehouse import Warehouse
from roomnights.streaming import feeds, snapshots
from roomnights.streaming.sink import run_available_now


def stream_calendar_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw calendar rows into the calendar table and return its control totals."""
    warehouse = Warehouse.scratch(spark)
    raw_listings = read_table(spark, folder, RAW_LISTINGS)
    run_available_now(
        snapshots.calendar_writer(
            warehouse, stream_table(spark, folder, RAW_CALENDAR), raw_listings
        )
    )
    return calendar_totals(warehouse.read(CALENDAR), "snapshot_date", "date")


def stream_listings_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream listing snapshots and return the latest version of each listing."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        snapshots.current_listings_writer(
            warehouse, stream_table(spark, folder, LISTINGS)
        )
    )
    return warehouse.read(snapshots.CURRENT_LISTINGS)


def stream_neighbourhood_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Stream calendar rows and return weekly occupancy per neighbourhood."""
    warehouse = Warehouse.scratch(spark)
    listings = read_table(spark, folder, LISTINGS)
    run_available_now(
        snapshots.weekly_occupancy_writer(
            warehouse, stream_table(spark, folder, CALENDAR), listings
        )
    )
    return warehouse.read(snapshots.WEEKLY_OCCUPANCY)


def stream_availability_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream calendar rows and return the newly booked or released nights."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        snapshots.availability_changes_writer(
            warehouse, stream_table(spark, folder, CALENDAR)
        )
    )
    return warehouse.read(snapshots.AVAILABILITY_CHANGES).drop("month_start")


def stream_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw reviews and return review counts per listing and month."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        snapshots.monthly_reviews_writer(
            warehouse, stream_table(spark, folder, RAW_REVIEWS)
        )
    )
    return warehouse.read(snapshots.MONTHLY_REVIEWS)


def stream_weather_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed API responses into a copy of the weather table and return the result."""
    warehouse = Warehouse.scratch(spark, folder)
    run_available_now(
        feeds.weather_writer(warehouse, stream_table(spark, folder, RAW_WEATHER))
    )
    return warehouse.read(WEATHER)


def stream_events_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Stream event pages and return daily event totals."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        feeds.daily_events_writer(
            warehouse, stream_table(spark, folder, RAW_EVENT_PAGES)
        )
    )
    return warehouse.read(feeds.DAILY_EVENTS).drop("month_start")


def stream_signup_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream sign-up requests and return one account per email address."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        feeds.accounts_writer(warehouse, stream_table(spark, folder, SIGNUPS))
    )
    return warehouse.read(feeds.ACCOUNTS)
