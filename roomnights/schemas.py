"""Schema definitions for stored tables and raw inputs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Table:
    """A table definition: column names, SQL types and storage layout.

    ``key`` is the intended grain. Loads append, so stored rows may have duplicate keys. A table with
    ``revised_by`` columns keeps its recent changes in a revision table; see ``sources.revisions``.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    revised_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def pick(self, *names: str) -> dict[str, str]:
        """Return the named columns and their types, for defining a derived table."""
        return {name: self.columns[name] for name in names}

    def without(self, *names: str) -> dict[str, str]:
        """Return the columns and their types in schema order, excluding ``names``."""
        return {
            name: dtype for name, dtype in self.columns.items() if name not in names
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match this schema. A null in a required column fails the job."""
        return df.selectExpr(*map(self._conformed, self.columns))

    def _conformed(self, name: str) -> str:
        expr = f"CAST(`{name}` AS {self.columns[name]})"
        if name in self.required:
            expr = f"coalesce({expr}, raise_error('{self.name}.{name} is required'))"
        return f"{expr} AS `{name}`"


LISTINGS = Table(
    "listings",
    {
        "id": "bigint",
        "name": "string",
        "host_id": "bigint",
        "host_name": "string",
        "neighbourhood_cleansed": "string",
        "latitude": "double",
        "longitude": "double",
        "room_type": "string",
        "accommodates": "bigint",
        "bedrooms": "double",
        "bathrooms_text": "string",
        "beds": "double",
        "amenities": "string",
        "price": "double",
        "minimum_nights": "bigint",
        "maximum_nights": "bigint",
        "number_of_reviews": "bigint",
        "review_scores_rating": "double",
        "review_scores_cleanliness": "double",
        "review_scores_location": "double",
        "review_scores_value": "double",
        "instant_bookable": "boolean",
        "snapshot_date": "date",
    },
    required=("id", "snapshot_date"),
    key=("id", "snapshot_date"),
    partition_by="snapshot_date",
    cluster_by=("neighbourhood_cleansed", "room_type"),
)

CALENDAR = Table(
    "calendar_days",
    {
        "listing_id": "bigint",
        "date": "date",
        "available": "boolean",
        "price": "double",
        "adjusted_price": "double",
        "minimum_nights": "bigint",
        "maximum_nights": "bigint",
        "snapshot_date": "date",
    },
    required=("listing_id", "date", "snapshot_date"),
    key=("listing_id", "date", "snapshot_date"),
    partition_by="date",
    cluster_by=("listing_id",),
)

REVIEWS = Table(
    "reviews",
    {
        "listing_id": "bigint",
        "id": "bigint",
        "date": "date",
        "reviewer_id": "bigint",
        "reviewer_name": "string",
        "comments": "string",
        "snapshot_date": "date",
    },
    required=("listing_id", "id", "date", "snapshot_date"),
    key=("id", "snapshot_date"),
    partition_by="snapshot_date",
    cluster_by=("listing_id",),
)

WEATHER_MEASURES = {
    "temp_max": "double",
    "temp_min": "double",
    "temp_mean": "double",
    "precipitation_mm": "double",
    "rain_mm": "double",
    "wind_max_kmh": "double",
    "weather_code": "bigint",
}

# Values of the weather ``source`` column, also used as fetch modes.
HISTORICAL = "historical"
FORECAST = "forecast"

WEATHER = Table(
    "weather",
    {
        "date": "date",
        **WEATHER_MEASURES,
        "source": "string",
        "ingested_at": "timestamp",
    },
    required=("date", "source"),
    key=("date", "source"),
    partition_by="date",
)

EVENTS = Table(
    "city_events",
    {
        "event_id": "string",
        "title": "string",
        "category": "string",
        "start_date": "date",
        "end_date": "date",
        "duration_days": "bigint",
        "latitude": "double",
        "longitude": "double",
        "rank": "bigint",
        "local_rank": "bigint",
        "phq_attendance": "bigint",
        "labels": "string",
        "description": "string",
        "ingested_at": "timestamp",
    },
    required=("event_id", "start_date"),
    key=("event_id",),
    partition_by="start_date",
    cluster_by=("category",),
)

HOLIDAYS = Table(
    "holidays",
    {
        "date": "date",
        "local_name": "string",
        "name": "string",
        "country_code": "string",
        "is_national": "boolean",
        "applies_to_region": "boolean",
        "counties": "string",
        "holiday_type": "string",
        "fixed": "boolean",
        "ingested_at": "timestamp",
    },
    required=("date",),
    key=("date", "name"),
)

STORED_TABLES = (LISTINGS, CALENDAR, WEATHER, EVENTS, HOLIDAYS)


def _to_raw_table(name: str, table: Table) -> Table:
    """Derive the raw CSV schema of ``table``: string columns, plus ``snapshot_date`` from the directory name."""
    string_columns = dict.fromkeys(table.without("snapshot_date"), "string")
    return Table(name, {**string_columns, "snapshot_date": "date"})


RAW_LISTINGS = _to_raw_table("raw_listings", LISTINGS)
RAW_CALENDAR = _to_raw_table("raw_calendar", CALENDAR)
RAW_REVIEWS = _to_raw_table("raw_reviews", REVIEWS)

RAW_WEATHER = Table(
    "raw_weather",
    {
        "response_id": "bigint",
        "fetched_at": "timestamp",
        "mode": "string",
        "body": "string",
    },
)

RAW_EVENT_PAGES = Table(
    "raw_event_pages",
    {
        "page_id": "bigint",
        "run_at": "timestamp",
        "mode": "string",
        "range_start": "date",
        "range_end": "date",
        "body": "string",
    },
)

PAGE_ARRIVALS = Table("page_arrivals", {"page_id": "bigint", "landed_at": "timestamp"})

RAW_HOLIDAYS = Table(
    "raw_holidays",
    {"request_year": "bigint", "fetched_at": "timestamp", "body": "string"},
)

SIGNUPS = Table(
    "signups",
    {
        "request_id": "bigint",
        "received_at": "timestamp",
        "name": "string",
        "email": "string",
        "password": "string",
    },
)

PRICE_TRIALS = Table(
    "price_trials",
    {
        "trial_id": "bigint",
        "listing_id": "bigint",
        "date": "date",
        "host_price": "double",
        "offered_price": "double",
        "booked": "boolean",
    },
)

LANDED_TABLES = (
    RAW_LISTINGS,
    RAW_CALENDAR,
    RAW_REVIEWS,
    RAW_WEATHER,
    RAW_EVENT_PAGES,
    PAGE_ARRIVALS,
    RAW_HOLIDAYS,
    SIGNUPS,
    PRICE_TRIALS,
)
