"""Staging models that filter and project each stored table to the rows and columns needed for features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roomnights.operators.keyed import deduplicate_by_key
from roomnights.plans.nights import is_occupied
from roomnights.schemas import (
    CALENDAR,
    EVENTS,
    HISTORICAL,
    HOLIDAYS,
    LISTINGS,
    STORED_TABLES,
    WEATHER,
    WEATHER_MEASURES,
    Table,
)
from roomnights.sources.tables import read_tables

_LISTING_RENAMES = {"id": "listing_id", "price": "listing_price"}

STAGED_LISTINGS = Table(
    "staged_listings",
    {
        _LISTING_RENAMES.get(name, name): dtype
        for name, dtype in LISTINGS.without(
            "host_name", "bathrooms_text", "amenities"
        ).items()
    },
    key=("listing_id",),
)
STAGED_CALENDAR = Table(
    "staged_calendar",
    {
        **CALENDAR.pick("listing_id", "date", "snapshot_date", "available"),
        "is_occupied": "int",
        **CALENDAR.pick("price", "adjusted_price", "minimum_nights", "maximum_nights"),
    },
)
STAGED_WEATHER = Table(
    "staged_weather",
    {"date": "date", **WEATHER_MEASURES, "weather_source": "string"},
    key=("date",),
)
STAGED_EVENTS = Table(
    "staged_events", EVENTS.without("labels", "description", "ingested_at")
)
STAGED_HOLIDAYS = Table(
    "staged_holidays",
    HOLIDAYS.pick(
        "date", "local_name", "name", "is_national", "applies_to_region", "holiday_type"
    ),
)

STAGED_TABLES = (
    STAGED_LISTINGS,
    STAGED_CALENDAR,
    STAGED_WEATHER,
    STAGED_EVENTS,
    STAGED_HOLIDAYS,
)


class MarketData(NamedTuple):
    """The five tables that describe a market, in either stored or staged form."""

    listings: DataFrame
    calendar: DataFrame
    weather: DataFrame
    events: DataFrame
    holidays: DataFrame

    @classmethod
    def read(
        cls,
        reader: Callable[[Table], DataFrame],
        tables: Sequence[Table] = STORED_TABLES,
    ) -> MarketData:
        """Read the five tables with ``reader``, such as a warehouse's ``read``."""
        return cls(*map(reader, tables))


def read_market(spark: SparkSession, data_dir: str) -> MarketData:
    """Read the stored market tables from ``data_dir``."""
    return MarketData(*read_tables(spark, data_dir, *STORED_TABLES))


def stage(stored: MarketData) -> MarketData:
    """Build all five staging models from the stored tables."""
    return MarketData(
        stage_listings(stored.listings),
        stage_calendar(stored.calendar),
        stage_weather(stored.weather),
        stage_events(stored.events),
        stage_holidays(stored.holidays),
    )


def current_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Return ``listing_id`` and ``columns`` from each listing's latest snapshot."""
    return _get_latest_versions(
        listings, ["id"], "snapshot_date", columns
    ).withColumnRenamed("id", "listing_id")


def listings_by_snapshot(listings: DataFrame, *columns: str) -> DataFrame:
    """Return ``listing_id``, ``snapshot_date`` and ``columns``, deduplicated by listing and snapshot."""
    return _get_latest_versions(
        listings, LISTINGS.key, "snapshot_date", columns
    ).withColumnRenamed("id", "listing_id")


def get_latest_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return ``event_id`` and ``columns`` from each event's most recently ingested row."""
    return _get_latest_versions(events, EVENTS.key, "ingested_at", columns)


def stage_listings(listings: DataFrame) -> DataFrame:
    """Return the latest version of each listing with the staging schema."""
    columns = [
        name
        for name in LISTINGS.without("id")
        if _LISTING_RENAMES.get(name, name) in STAGED_LISTINGS.columns
    ]
    return current_listings(listings, *columns).withColumnsRenamed(_LISTING_RENAMES)


def stage_calendar(calendar: DataFrame) -> DataFrame:
    """Drop calendar rows with a null listing ID or date, and add the occupancy label."""
    valid_df = calendar.filter(col("listing_id").isNotNull() & col("date").isNotNull())
    return valid_df.withColumn("is_occupied", is_occupied()).select(
        *STAGED_CALENDAR.columns
    )


def stage_weather(weather: DataFrame) -> DataFrame:
    """Deduplicate weather by date, preferring observations and then the most recently ingested row."""
    priority_columns = [
        (col("source") == HISTORICAL).alias("is_observed"),
        "ingested_at",
    ]
    deduplicated_df = deduplicate_by_key(
        weather.select(*WEATHER.columns), ["date"], priority_columns
    )
    return deduplicated_df.withColumnRenamed("source", "weather_source").select(
        *STAGED_WEATHER.columns
    )


def stage_events(events: DataFrame) -> DataFrame:
    """Drop events with a null start date and select the staging columns, which omit labels and descriptions."""
    return events.filter(col("start_date").isNotNull()).select(*STAGED_EVENTS.columns)


def stage_holidays(holidays: DataFrame) -> DataFrame:
    """Return the holidays that apply to the market's region."""
    return holidays.filter("applies_to_region").select(*STAGED_HOLIDAYS.columns)


def _get_latest_versions(
    df: DataFrame, key: Sequence[str], version_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Ties are broken in column order, so unused trailing columns are safely pruned."""
    data_columns = [name for name in df.columns if name != version_column]
    last_required_index = max(
        data_columns.index(name) for name in (*key, *columns) if name != version_column
    )
    pruned_df = df.select(*data_columns[: last_required_index + 1], version_column)
    return deduplicate_by_key(pruned_df, key, [version_column]).select(*key, *columns)
