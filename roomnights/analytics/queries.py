"""Entry points that run the market reports on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomnights.analytics import (
    bookings,
    estimates,
    events,
    hosts,
    occupancy,
    places,
    weather,
)
from roomnights.market import EVENT_HISTORY_START, Period
from roomnights.plans.features import NightlyFeatures
from roomnights.plans.nights import NIGHT_KEY, nights
from roomnights.plans.staging import read_market, stage
from roomnights.schemas import CALENDAR, EVENTS, LISTINGS, RAW_REVIEWS, RAW_WEATHER
from roomnights.sources.tables import read_table, read_tables
from roomnights.sources.weather_responses import parse_responses, explode_daily_weather


def occupancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly occupancy and price by city, neighbourhood and room type."""
    return occupancy.monthly_rollup(*read_tables(spark, data_dir, CALENDAR, LISTINGS))


def occupancy_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booking curve: occupancy by weeks between the snapshot and the night."""
    return occupancy.booking_curve(*read_tables(spark, data_dir, CALENDAR, LISTINGS))


def rolling_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's occupancy over the 7 and 28 days preceding each night."""
    return occupancy.rolling_occupancy_rates(read_table(spark, data_dir, CALENDAR))


def top_hosts_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hosts with the most occupied nights in each neighbourhood."""
    return occupancy.top_hosts(*read_tables(spark, data_dir, CALENDAR, LISTINGS))


def occupancy_by_day_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each neighbourhood's occupancy on weekends, holidays, rainy days and busy event days with other days."""
    return occupancy.compare_day_conditions(
        NightlyFeatures.build(read_market(spark, data_dir))
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the main numeric features and their correlation with occupancy."""
    return occupancy.feature_correlations(stage(read_market(spark, data_dir)))


def booking_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nights booked, released and repriced between snapshots."""
    return bookings.booking_pickup_by_date(read_table(spark, data_dir, CALENDAR))


def occupied_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer likely stays from streaks of consecutive occupied nights."""
    return bookings.find_occupied_streaks(read_table(spark, data_dir, CALENDAR))


def listing_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's monthly revenue, average daily rate and revenue per listed night."""
    return bookings.monthly_revenue(read_table(spark, data_dir, CALENDAR))


def bookable_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the supply and price of three-night stays per neighbourhood and check-in date."""
    return bookings.bookable_stays(*read_tables(spark, data_dir, CALENDAR, LISTINGS))


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five nearest competitors within 250 m, with their prices."""
    return places.nearest_comparables(read_table(spark, data_dir, LISTINGS))


def listing_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of listings, regardless of neighbourhood boundaries."""
    return places.find_hotspots(read_table(spark, data_dir, LISTINGS))


def listing_event_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the events starting within 250 m of each listing, per night."""
    return places.event_exposure(
        *read_tables(spark, data_dir, CALENDAR, LISTINGS, EVENTS)
    )


def host_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group host accounts into networks linked by transferred listings."""
    return hosts.host_networks(read_table(spark, data_dir, LISTINGS))


def events_scope_filter(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 3, 16)
) -> DataFrame:
    """Return the events relevant to rentals, from the start of the event history through ``run_date``."""
    return events.filter_events_in_scope(
        read_table(spark, data_dir, EVENTS), Period(EVENT_HISTORY_START, run_date)
    )


def events_active_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active event counts and prorated attendance for each day of the feature period."""
    return events.daily_active_events(read_table(spark, data_dir, EVENTS))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast error for mean temperature by lead time in days."""
    return weather.forecast_errors(
        explode_daily_weather(parse_responses(read_table(spark, data_dir, RAW_WEATHER)))
    )


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total and occupied distinct listings per snapshot and month."""
    return estimates.estimate_distinct_listings(read_table(spark, data_dir, CALENDAR))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nightly price quantiles per neighbourhood and month."""
    return estimates.estimate_price_quantiles(
        *read_tables(spark, data_dir, CALENDAR, LISTINGS)
    )


def approx_reviewer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers per month, over the trailing 12 months, and cumulatively."""
    return estimates.estimate_distinct_reviewers(
        read_table(spark, data_dir, RAW_REVIEWS)
    )


def approx_heavy_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter listing ids that account for roughly 1% or more of the calendar rows."""
    return estimates.find_heavy_hitter_listings(read_table(spark, data_dir, CALENDAR))
