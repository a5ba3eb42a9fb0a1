"""Write the staging and feature tables, as a full rebuild or an incremental refresh of changed dates."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct

from roomnights.market import FEATURE_PERIOD, Period
from roomnights.plans.days import EVENT_MEASURES, day_conditions
from roomnights.plans.features import FEATURES, occupancy_features
from roomnights.plans.staging import STAGED_TABLES, MarketData, stage
from roomnights.schemas import WEATHER_MEASURES, Table
from roomnights.session import checkpointed
from roomnights.sources.warehouse import Warehouse, overwrite

logger = logging.getLogger(__name__)

# The feature table partitioned by date, for incremental refreshes. This layout costs a shuffle of the
# packed calendar and a sort, which a table that is always fully rebuilt can skip.
FEATURES_BY_DATE = replace(
    FEATURES,
    name="occupancy_features_by_date",
    partition_by="date",
    cluster_by=("listing_id",),
)

# The weather and event values last written to the partitioned feature table for each date.
APPLIED_CONDITIONS = Table(
    "applied_day_conditions",
    {"date": "date", **WEATHER_MEASURES, **EVENT_MEASURES},
    key=("date",),
)


def build_models(
    warehouse: Warehouse, period: Period = FEATURE_PERIOD
) -> dict[str, int]:
    """Rebuild the five staging tables and the feature table derived from them, and return row counts by table.

    The previous feature table stays in place until the new one is complete.
    """
    staged = stage(MarketData.read(warehouse.read))
    row_counts = warehouse.publish(*map(overwrite, STAGED_TABLES, staged))
    published = MarketData.read(warehouse.read, STAGED_TABLES)
    row_counts += warehouse.publish(
        overwrite(FEATURES, occupancy_features(published, period))
    )
    rows_by_table = {
        table.name: n_rows
        for table, n_rows in zip((*STAGED_TABLES, FEATURES), row_counts)
    }
    logger.info("Models built: %s", rows_by_table)
    return rows_by_table


def build_features_by_date(
    warehouse: Warehouse, period: Period = FEATURE_PERIOD
) -> int:
    """Fully rebuild the partitioned feature table. Required after a snapshot or holiday load."""
    staged = stage(MarketData.read(warehouse.read))
    n_rows, _ = warehouse.publish(
        overwrite(
            FEATURES_BY_DATE,
            occupancy_features(staged, period, by_date=True),
            gathered=True,
        ),
        overwrite(APPLIED_CONDITIONS, day_conditions(staged, period)),
    )
    return n_rows


def refresh_changed_dates(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the partitioned feature table from the weather and events tables.

    Changes are detected by comparing current and last-applied daily conditions. Existing rows are updated
    with the new values, so neither the calendar nor the listings are read. Returns one row per rewritten date.
    """
    applied_df = warehouse.read(APPLIED_CONDITIONS)
    period = Period(*applied_df.agg(F.min("date"), F.max("date")).first())
    if period.start is None:
        raise ValueError(
            "There is no partitioned feature table to refresh; build it first."
        )

    weather = struct(*WEATHER_MEASURES)
    events = struct(*EVENT_MEASURES)
    previous_df = applied_df.select(
        "date", weather.alias("old_weather"), events.alias("old_events")
    )
    conditions_df = checkpointed(
        day_conditions(stage(MarketData.read(warehouse.read)), period)
        .join(broadcast(previous_df), "date")
        .withColumn("weather_changed", ~weather.eqNullSafe(col("old_weather")))
        .withColumn("events_changed", ~events.eqNullSafe(col("old_events")))
    )
    changed_df = conditions_df.filter(col("weather_changed") | col("events_changed"))

    def with_new_conditions(existing_df: DataFrame) -> DataFrame:
        return existing_df.drop(*WEATHER_MEASURES, *EVENT_MEASURES).join(
            broadcast(conditions_df), "date"
        )

    pending_write = replace(
        warehouse.rewrite(FEATURES_BY_DATE, changed_df, with_new_conditions),
        gathered=True,
    )
    n_rows, _ = warehouse.publish(
        pending_write, overwrite(APPLIED_CONDITIONS, conditions_df)
    )
    logger.info("Feature rows rewritten: %d", n_rows)

    row_counts = pending_write.rows.groupBy("date").agg(
        count("*").alias("rows_rewritten")
    )
    return row_counts.join(broadcast(changed_df), "date").select(
        "date",
        "weather_changed",
        "events_changed",
        "rows_rewritten",
        "temp_mean",
        "num_events",
        "total_attendance",
    )


def daily_feature_totals(features: DataFrame) -> DataFrame:
    """Summarise a feature table by date: row count, occupied count and the main weather, event and holiday values."""
    daily_cols = (
        "temp_mean",
        "precipitation_mm",
        "num_events",
        "total_attendance",
        "is_holiday",
    )
    return features.groupBy("date").agg(
        count("*").alias("n_rows"),
        F.sum("is_occupied").alias("n_occupied"),
        *(F.max(name).alias(name) for name in daily_cols),
    )
