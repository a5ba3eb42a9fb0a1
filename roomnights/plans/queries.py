"""Entry points that build each model from a folder of input tables. All writes go to the shared folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roomnights.ingest.calendar_upkeep import compact_calendar
from roomnights.ingest.cleaning import get_valid_rows
from roomnights.ingest.events import ingest_events
from roomnights.ingest.weather import ingest_weather
from roomnights.plans import (
    build,
    days,
    features,
    history,
    nightly,
    pricing_features,
    staging,
)
from roomnights.plans.staging import read_market
from roomnights.schemas import (
    CALENDAR,
    EVENTS,
    HISTORICAL,
    LISTINGS,
    RAW_EVENT_PAGES,
    RAW_REVIEWS,
    RAW_WEATHER,
    REVIEWS,
    STORED_TABLES,
    WEATHER,
)
from roomnights.session import run_in_parallel
from roomnights.sources.tables import read_table, read_tables
from roomnights.sources.views import run_sql
from roomnights.sources.warehouse import Warehouse

# Calendar, weather, event and holiday summary per calendar date. Each table is aggregated before it is joined.
DAILY_OVERVIEW = """
WITH days AS (
    SELECT date, sum(n_rows) AS calendar_rows, sum(n_occupied) AS n_occupied, count(id) AS n_listings
    FROM (SELECT listing_id, date, count(*) AS n_rows, count_if(NOT available) AS n_occupied
          FROM calendar_days GROUP BY ALL)
    LEFT JOIN (SELECT DISTINCT id FROM listings) ON id = listing_id
    GROUP BY date)
SELECT date, calendar_rows, n_occupied, n_listings, coalesce(weather_rows, 0) AS weather_rows, temp_mean,
       coalesce(num_events, 0) AS num_events, coalesce(is_holiday, 0) AS is_holiday
FROM days
LEFT JOIN (SELECT date, count(*) AS weather_rows, avg(temp_mean) AS temp_mean FROM weather GROUP BY date) USING (date)
LEFT JOIN (SELECT start_date AS date, count(*) AS num_events FROM city_events GROUP BY ALL) USING (date)
LEFT JOIN (SELECT DISTINCT date, 1 AS is_holiday FROM holidays WHERE applies_to_region) USING (date)"""


def listings_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each listing."""
    return staging.stage_listings(read_table(spark, folder, LISTINGS))


def calendar_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Return all calendar rows with their occupancy label, as staged for the feature build."""
    return staging.stage_calendar(read_table(spark, folder, CALENDAR))


def events_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Return all event rows without their free-text columns, as staged for the feature build."""
    return staging.stage_events(read_table(spark, folder, EVENTS))


def weather_best_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return one weather row per day, preferring observations to forecasts."""
    return staging.stage_weather(read_table(spark, folder, WEATHER))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return all calendar rows with their occupancy label, date features and days to the next regional holiday."""
    return days.calendar_features(staging.stage(read_market(spark, folder)))


def events_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate event counts and attendance by start date."""
    return days.daily_events(read_table(spark, folder, EVENTS))


def occupancy_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full build and return the occupancy feature table."""
    warehouse = Warehouse.scratch(spark, folder)
    build.build_models(warehouse)
    return warehouse.read(features.FEATURES)


def occupancy_features_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature table deduplicated to one row per listing and night."""
    return features.NightlyFeatures.build(read_market(spark, folder)).wide()


def occupancy_features_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw forecasts and events, refresh the feature table incrementally and return the rewritten dates."""
    warehouse = Warehouse.scratch(spark, folder)
    build.build_features_by_date(warehouse)
    inputs = {ingest_weather: RAW_WEATHER, ingest_events: RAW_EVENT_PAGES}
    run_in_parallel(
        spark,
        lambda ingest: ingest(warehouse, warehouse.require(inputs[ingest])),
        inputs,
    )
    return build.refresh_changed_dates(warehouse)


def nightly_refresh(
    spark: SparkSession, folder: str, run_date: date = date(2026, 3, 16)
) -> DataFrame:
    """Run the nightly pipeline for ``run_date`` and return the feature table's daily totals."""
    warehouse = Warehouse.scratch(spark, folder)
    nightly.run_night(
        warehouse, *read_tables(spark, folder, RAW_WEATHER, RAW_EVENT_PAGES), run_date
    )
    return build.daily_feature_totals(warehouse.read(features.FEATURES))


def schedule_catch_up(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2026, 3, 16),
    end_date: date = date(2026, 4, 14),
) -> DataFrame:
    """Run the nightly loads from ``start_date`` through ``end_date`` in order on one warehouse and summarise each run."""
    warehouse = Warehouse.scratch(spark, folder)
    nightly.run_nightly_loads(
        warehouse,
        *read_tables(spark, folder, RAW_WEATHER, RAW_EVENT_PAGES),
        start_date,
        end_date,
    )
    return nightly.summarise_nightly_runs(warehouse).filter(
        col("run_date").between(start_date, end_date)
    )


def warehouse_sql(
    spark: SparkSession,
    folder: str,
    query: str = DAILY_OVERVIEW,
    run_date: date = date(2026, 4, 13),
) -> DataFrame:
    """Return the results of ``query`` before and after compaction, a weather backfill and an event load."""
    warehouse = Warehouse.scratch(spark, folder)
    warehouse.adopt(*STORED_TABLES)

    def run_query(stage: str) -> DataFrame:
        return run_sql(warehouse, query).select(lit(stage).alias("stage"), "*")

    before = run_query("before")
    write_jobs = (
        lambda: compact_calendar(warehouse, in_place=True),
        lambda: ingest_weather(
            warehouse, warehouse.require(RAW_WEATHER), HISTORICAL, run_date
        ),
        lambda: ingest_events(warehouse, warehouse.require(RAW_EVENT_PAGES)),
    )
    run_in_parallel(spark, lambda job: job(), write_jobs)
    return before.unionByName(run_query("after"))


def exploration_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the exploratory analysis dataset directly from the stored tables."""
    return features.exploration_dataset(read_market(spark, folder))


def daily_listing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the pricing feature table from the stored tables and raw reviews."""
    warehouse = Warehouse.scratch(spark, folder)
    pricing_features.build_pricing_features(
        warehouse, get_valid_rows(read_table(spark, folder, RAW_REVIEWS), REVIEWS)
    )
    return warehouse.read(pricing_features.PRICING_FEATURES)


def listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's SCD Type 2 versions with their validity periods."""
    return history.listing_versions(read_table(spark, folder, LISTINGS))


def listing_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listings added, removed or repriced between consecutive snapshots."""
    return history.snapshot_changes(read_table(spark, folder, LISTINGS))


def calendar_listing_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Join each calendar row to its listing attributes as of the row's snapshot date."""
    return history.join_listings_asof(*read_tables(spark, folder, CALENDAR, LISTINGS))
