"""Entry points that train and apply the predictive models on a folder of tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roomnights.models import (
    experiment,
    forecast,
    occupancy,
    price,
    recommendation,
    segments,
)
from roomnights.plans.features import NightlyFeatures
from roomnights.plans.nights import NIGHT_KEY
from roomnights.plans.staging import read_market
from roomnights.schemas import CALENDAR, LISTINGS, PRICE_TRIALS
from roomnights.sources.tables import read_table, read_tables
from roomnights.sources.warehouse import Warehouse

TRAINING_CUTOFF = date(2026, 1, 1)
BACKTEST_MONTHS = (date(2025, 10, 1), date(2025, 11, 1), date(2025, 12, 1))
FORECAST_START = date(2025, 11, 1)


def occupancy_classifier(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the occupancy probability of each night on or after ``cutoff``, training on earlier nights."""
    scored_df = occupancy.predict_occupancy(
        NightlyFeatures.build(read_market(spark, folder)), cutoff
    )
    return scored_df.select(*NIGHT_KEY, "is_occupied", "probability")


def occupancy_drivers(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the contributions of calendar, weather, event, holiday and listing factors to predicted occupancy."""
    scored_df = occupancy.predict_occupancy(
        NightlyFeatures.build(read_market(spark, folder)), cutoff
    )
    return occupancy.factor_contributions(scored_df)


def occupancy_backtest(
    spark: SparkSession, folder: str, months: Sequence[date] = BACKTEST_MONTHS
) -> DataFrame:
    """Return monthly Brier scores for the occupancy model and a constant baseline."""
    return occupancy.backtest(
        Warehouse.scratch(spark),
        NightlyFeatures.build(read_market(spark, folder)),
        months,
    )


def nightly_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and actual prices for a 20% holdout set, split by listing ID."""
    return price.predict_prices(
        *read_tables(spark, folder, CALENDAR, LISTINGS),
        held_out=col("listing_id") % 5 == 0,
    )


def neighbourhood_occupancy_forecast(
    spark: SparkSession, folder: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each neighbourhood's occupancy for the two weeks from ``start``, using its history."""
    return forecast.forecast_occupancy(
        *read_tables(spark, folder, CALENDAR, LISTINGS), start
    )


def listing_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each listing to one of six market segments."""
    return segments.segment_listings(read_table(spark, folder, LISTINGS))


def price_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the price that maximises expected revenue for each available night, using price trials if present."""
    warehouse = Warehouse(spark, folder)
    trials = warehouse.read(PRICE_TRIALS) if warehouse.has(PRICE_TRIALS) else None
    return recommendation.recommend_prices(read_market(spark, folder), trials)


def price_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price sensitivity of bookings per neighbourhood and room type from the price experiment."""
    return experiment.estimate_price_sensitivities(
        *read_tables(spark, folder, PRICE_TRIALS, LISTINGS)
    )
