"""Forecast each neighbourhood's daily occupancy by exponential smoothing."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
)

from roomnights.plans.nights import nights
from roomnights.plans.staging import current_listings
from roomnights.session import checkpointed

# Half-lives in days. The short one is only used city-wide, because a single neighbourhood is too noisy.
_HALF_LIVES = {"recent": 7, "usual": 56}


def forecast_occupancy(
    calendar: DataFrame, listings: DataFrame, start: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily occupancy from ``start`` onwards, using only earlier nights.

    The forecast is the neighbourhood's long-term smoothed rate, adjusted for the recent city-wide trend and
    day-of-week seasonality. ``baseline_rate`` is the unweighted historical mean, included for comparison.
    """
    age_days = datediff(lit(start), "date")
    weights = {
        "all": lit(1.0),
        **{
            name: F.pow(0.5, age_days / half_life)
            for name, half_life in _HALF_LIVES.items()
        },
    }
    weighted_sums = checkpointed(
        nights(calendar.filter(col("date") < start))
        .join(
            current_listings(listings, "neighbourhood_cleansed").dropna(), "listing_id"
        )
        .groupBy("neighbourhood_cleansed", "date")
        .agg(count("*").alias("nights"), F.sum("is_occupied").alias("occupied"))
        .groupBy("neighbourhood_cleansed", dayofweek("date").alias("weekday"))
        .agg(
            *(
                F.sum(col(count_col) * weight).alias(f"{weighting}_{count_col}")
                for weighting, weight in weights.items()
                for count_col in ("nights", "occupied")
            )
        )
    )
    city_rates = weighted_sums.agg(
        struct(
            _occupancy_rate("recent").alias("recent"),
            _occupancy_rate("usual").alias("usual"),
        )
    ).scalar()
    adjustment = (city_rates["recent"] - city_rates["usual"]) + (
        col("weekday_rate") - city_rates["usual"]
    )
    weekday_adjustments = (
        weighted_sums.groupBy("weekday")
        .agg(_occupancy_rate("usual").alias("weekday_rate"))
        .withColumn("shift", adjustment)
    )
    forecast_dates = sequence(lit(start), lit(start + timedelta(days=horizon_days - 1)))
    forecast = coalesce("usual_rate", "baseline_rate") + coalesce("shift", lit(0.0))
    return (
        weighted_sums.groupBy("neighbourhood_cleansed")
        .agg(
            _occupancy_rate("all").alias("baseline_rate"),
            _occupancy_rate("usual").alias("usual_rate"),
        )
        .withColumn("date", explode(forecast_dates))
        .join(
            broadcast(weekday_adjustments), dayofweek("date") == col("weekday"), "left"
        )
        .select(
            "neighbourhood_cleansed",
            "date",
            "baseline_rate",
            least(greatest(forecast, lit(0.0)), lit(1.0)).alias("forecast_rate"),
        )
    )


def _occupancy_rate(weighting: str) -> Column:
    return try_divide(F.sum(f"{weighting}_occupied"), F.sum(f"{weighting}_nights"))
