"""The wide occupancy feature table and its modelling and exploration variants.

Date-level features are computed once per day and broadcast. The calendar, by far the largest input,
is shuffled at most once: for the listings join, if the listings are too large to broadcast.
When the output is partitioned by date, the calendar is packed into spans before any shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, broadcast, col, explode, lit, sequence

from roomnights.functions.dates import date_parts
from roomnights.market import EXPLORATION_PERIOD, FEATURE_PERIOD, Period
from roomnights.operators.keyed import broadcast_if_small, join_dimension_by_size
from roomnights.operators.spans import repartition_by_date, pack_spans, unpack_spans
from roomnights.plans.days import (
    DATE_FEATURES,
    EVENT_MEASURES,
    daily_events,
    day_features,
)
from roomnights.plans.nights import NIGHT_KEY, nights
from roomnights.plans.staging import (
    STAGED_LISTINGS,
    MarketData,
    get_latest_events,
    stage,
)
from roomnights.schemas import WEATHER_MEASURES, Table

LISTING_FEATURES = STAGED_LISTINGS.pick(
    "listing_id",
    "neighbourhood_cleansed",
    "room_type",
    "accommodates",
    "bedrooms",
    "beds",
    "listing_price",
    "minimum_nights",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_cleanliness",
    "review_scores_location",
    "review_scores_value",
    "instant_bookable",
    "latitude",
    "longitude",
)

FEATURES = Table(
    "occupancy_features",
    {
        "is_occupied": "int",
        "date": "date",
        **DATE_FEATURES,
        **LISTING_FEATURES,
        **WEATHER_MEASURES,
        **EVENT_MEASURES,
        "is_holiday": "int",
        "holiday_name": "string",
    },
    required=("is_occupied", "date", "listing_id"),
)

# Each task writes one file per day in its span, and these rows are too wide for one task to write a full month.
_WRITE_SPAN_DAYS = 8

_EXPLORATION_WEATHER_COLUMNS = ("temp_max", "temp_min", "temp_mean", "precipitation_mm")
_EXPLORATION_EVENT_COLUMNS = ("num_events", "max_attendance")

EXPLORATION_COLUMNS = FEATURES.pick(
    "is_occupied",
    "date",
    "day_of_week",
    "month",
    "year",
    "is_weekend",
    *LISTING_FEATURES,
    *_EXPLORATION_WEATHER_COLUMNS,
    *_EXPLORATION_EVENT_COLUMNS,
    "is_holiday",
)


def occupancy_features(
    staged: MarketData, period: Period = FEATURE_PERIOD, by_date: bool = False
) -> DataFrame:
    """Join each calendar row in ``period`` to its listing, weather, event and holiday features.

    All snapshots and duplicates are kept, and a date with several holidays yields one row per holiday.
    Use ``NightlyFeatures`` for exactly one row per listing and night. With ``by_date``, each task
    holds only a few dates, ready for a date-partitioned write.
    """
    calendar = staged.calendar.filter(period.contains()).select(
        *NIGHT_KEY, "is_occupied"
    )
    listings = staged.listings.select(*LISTING_FEATURES)
    with_listings = (
        _join_listings_for_write(calendar, listings)
        if by_date
        else join_dimension_by_size(calendar, listings, "listing_id")
    )
    enriched = with_listings.join(broadcast(day_features(staged, period)), "date")
    return with_holiday_rows(enriched, staged.holidays, period).select(
        *FEATURES.columns
    )


def with_holiday_rows(df: DataFrame, holidays: DataFrame, period: Period) -> DataFrame:
    """Add ``is_holiday`` and ``holiday_name``, repeating a row for each holiday on its date."""
    holiday_lookup = holidays.filter(period.contains()).select(
        "date", lit(1).alias("is_holiday"), col("local_name").alias("holiday_name")
    )
    return df.join(broadcast_if_small(holiday_lookup), "date", "left").fillna(
        0, ["is_holiday"]
    )


class NightlyFeatures(NamedTuple):
    """Features at listing-night grain, held as a fact table with listing and date dimensions.

    Reports and models aggregate ``nights`` before joining the dimensions to avoid processing wide rows.
    """

    nights: DataFrame
    listings: DataFrame
    days: DataFrame

    @classmethod
    def build(
        cls, market_data: MarketData, period: Period | None = FEATURE_PERIOD
    ) -> NightlyFeatures:
        """Build the tables for ``period`` (all dates if None), deduplicating nights, events and holiday dates."""
        events = get_latest_events(
            market_data.events, "category", "start_date", "phq_attendance"
        )
        staged = stage(market_data)._replace(events=events)
        holiday_dates = staged.holidays.groupBy("date").agg(
            lit(1).alias("is_holiday"), F.min("local_name").alias("holiday_name")
        )
        calendar = (
            market_data.calendar.filter(period.contains())
            if period
            else market_data.calendar
        )
        return cls(
            nights(calendar).select(*NIGHT_KEY, "is_occupied"),
            staged.listings.select(*LISTING_FEATURES),
            day_features(staged, period)
            .join(broadcast(holiday_dates), "date", "left")
            .fillna(0, ["is_holiday"]),
        )

    def wide(self) -> DataFrame:
        """Join the fact and dimension tables into the wide feature table."""
        with_listings = self.nights.join(self.listings, "listing_id", "left")
        return with_listings.join(broadcast(self.days), "date").select(
            *FEATURES.columns
        )


def exploration_dataset(
    market_data: MarketData, period: Period = EXPLORATION_PERIOD
) -> DataFrame:
    """Build a narrower dataset for exploratory analysis of the data as stored.

    Weather is not deduplicated to its preferred source, so rows fan out to every weather row for their date.
    ``listing_id`` is null when the id has no match in the listings table.
    """
    staged = stage_for_exploration(market_data)
    calendar = staged.calendar.filter(period.contains()).select(
        *NIGHT_KEY, "is_occupied"
    )
    with_listings = join_dimension_by_size(
        calendar.withColumnRenamed("listing_id", "calendar_id"),
        staged.listings.select(*LISTING_FEATURES),
        [col("calendar_id") == col("listing_id")],
    )
    return with_exploration_day_features(with_listings, staged, period).select(
        *EXPLORATION_COLUMNS
    )


def stage_for_exploration(market_data: MarketData) -> MarketData:
    """Build the staging models without deduplicating weather."""
    return stage(market_data)._replace(weather=market_data.weather)


def with_exploration_day_features(
    df: DataFrame, staged: MarketData, period: Period
) -> DataFrame:
    """Add date-level exploration features, repeating a row for each weather row and holiday on its date."""
    events = daily_events(staged.events.filter(period.contains("start_date"))).select(
        "date", *_EXPLORATION_EVENT_COLUMNS
    )
    days = (
        period.days(df.sparkSession).join(broadcast(events), "date", "left").fillna(0)
    )
    weather = broadcast_if_small(
        staged.weather.filter(period.contains()).select(
            "date", *_EXPLORATION_WEATHER_COLUMNS
        )
    )
    enriched = df.join(broadcast(days.withColumns(date_parts("date"))), "date").join(
        weather, "date", "left"
    )
    return with_holiday_rows(enriched, staged.holidays, period)


def _join_listings_for_write(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Join listings to the calendar, shuffling packed counts that the write task expands back into rows.

    Each duplicate of a span's nights gets its own packed row, which spreads skewed listings across tasks.
    """
    duplicate_index = col("repeat")
    counts = calendar.select(
        *NIGHT_KEY, lit(1).alias("n_rows"), col("is_occupied").alias("n_occupied")
    )
    exploded_indices = explode(sequence(lit(1), array_max("n_rows_by_day")))
    spans = join_dimension_by_size(
        pack_spans(counts, F.sum, _WRITE_SPAN_DAYS).withColumn(
            "repeat", exploded_indices
        ),
        listings,
        "listing_id",
    )
    n_values = calendar.count() * len(FEATURES.columns)
    spans = repartition_by_date(
        spans, n_values, "listing_id", "repeat", days=_WRITE_SPAN_DAYS
    )
    unpacked = unpack_spans(spans, _WRITE_SPAN_DAYS).filter(
        duplicate_index <= col("n_rows")
    )
    return unpacked.select(
        "date",
        (duplicate_index <= col("n_occupied")).cast("int").alias("is_occupied"),
        *listings.columns,
    )
