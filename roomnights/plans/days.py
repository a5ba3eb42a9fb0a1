"""Date-level features shared by all listings: calendar attributes, weather and events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit

from roomnights.functions.dates import date_parts
from roomnights.market import Period
from roomnights.operators.timeline import with_days_until
from roomnights.plans.staging import MarketData
from roomnights.schemas import WEATHER_MEASURES

# Event categories that have a dedicated count column.
COUNTED_CATEGORIES = ("concerts", "sports", "festivals")

DATE_FEATURES = dict.fromkeys(
    (
        "day_of_week",
        "month",
        "year",
        "week_of_year",
        "is_weekend",
        "days_to_next_holiday",
    ),
    "int",
)
EVENT_MEASURES = dict.fromkeys(
    (
        "num_events",
        *(f"num_{category}" for category in COUNTED_CATEGORIES),
        "max_attendance",
        "total_attendance",
    ),
    "bigint",
)


def daily_events(events: DataFrame) -> DataFrame:
    """Aggregate event counts and attendance by start date."""
    return events.groupBy(col("start_date").alias("date")).agg(
        count("*").alias("num_events"),
        *(
            count_if(col("category") == category).alias(f"num_{category}")
            for category in COUNTED_CATEGORIES
        ),
        F.max("phq_attendance").alias("max_attendance"),
        F.sum(coalesce("phq_attendance", lit(0))).alias("total_attendance"),
    )


def with_date_features(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add date parts and the number of days until the next holiday, based on each row's ``date``."""
    return with_days_until(
        df.withColumns(date_parts("date")), holidays, "days_to_next_holiday"
    )


def calendar_features(staged: MarketData) -> DataFrame:
    """Return every calendar row with its occupancy label and date features, without shuffling the calendar."""
    calendar_df = staged.calendar.select(
        "listing_id", "date", "snapshot_date", "is_occupied", "price", "minimum_nights"
    )
    return with_date_features(calendar_df, staged.holidays)


def day_conditions(staged: MarketData, period: Period | None) -> DataFrame:
    """Return weather and event measures for each date in ``period``, or in the calendar if ``period`` is ``None``.

    Missing weather measures stay null; missing event measures are filled with zero.
    """
    dates = staged.calendar.select("date").distinct()
    weather = staged.weather
    events = staged.events
    if period:
        dates = period.days(weather.sparkSession)
        weather = weather.filter(period.contains())
        events = events.filter(period.contains("start_date"))
    return (
        dates.join(broadcast(weather.select("date", *WEATHER_MEASURES)), "date", "left")
        .join(broadcast(daily_events(events)), "date", "left")
        .fillna(0, list(EVENT_MEASURES))
    )


def day_features(staged: MarketData, period: Period | None) -> DataFrame:
    """Add date features to ``day_conditions``. The result has one row per date, so it can be broadcast."""
    return with_date_features(day_conditions(staged, period), staged.holidays)
