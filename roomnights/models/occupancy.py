"""Train, backtest and explain a model of nightly occupancy.

A night's log-odds are the sum of a day effect and a listing effect. Each is fitted by regressing
empirical log-odds, aggregated by day and by listing respectively. Training therefore needs only
two aggregation passes over the nights, whereas a night-level model would scan them on
every iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    ln,
    log1p,
    struct,
    try_divide,
    when,
)

from roomnights.functions.dates import is_weekend_night, month_start, encode_day_of_year
from roomnights.models.linear import fit_linear, with_group_effect
from roomnights.operators.logistic import logistic
from roomnights.plans.features import NightlyFeatures
from roomnights.plans.nights import NIGHT_KEY
from roomnights.schemas import Table
from roomnights.session import cached, checkpointed, run_in_parallel
from roomnights.sources.literals import create_literal_df
from roomnights.sources.warehouse import Warehouse, overwrite

DAY_FACTORS = ("calendar", "weather", "events", "holidays")
LISTING_FACTORS = ("listing_traits", "listing_history")
FACTORS = DAY_FACTORS + LISTING_FACTORS

# Smoothing pseudo-count added to both sides of the odds. Nights are booked in stays, so it is one stay's length.
_STAY_NIGHTS = 4
# Number of nights at which a listing's history gets half weight, and the fraction of that effect that persists.
_SHRINKAGE_NIGHTS = 60
_PERSISTENCE = 0.7

BACKTEST_SCORES = Table(
    "occupancy_backtest_scores",
    {
        "month_start": "date",
        "listing_id": "bigint",
        "date": "date",
        "is_occupied": "int",
        "probability": "double",
    },
    required=("probability",),
    key=tuple(NIGHT_KEY),
)


@dataclass(frozen=True)
class OccupancyModel:
    """A fitted occupancy model: base log-odds plus additive factor effects per date and per listing."""

    base: float
    day_effects: DataFrame
    listing_effects: DataFrame
    n_nights: int
    n_occupied: int

    def score(
        self,
        nights: DataFrame,
        unpack_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Add a column per factor, ``log_odds`` (the base plus all factors) and ``probability``.

        Listing effects are joined while nights are still packed; ``unpack_fn`` then expands them to one row per night.
        """
        return (
            unpack_fn(nights.join(self.listing_effects, "listing_id", "left"))
            .join(broadcast(self.day_effects), "date", "left")
            .fillna(0.0, list(FACTORS))
            .withColumn("log_odds", sum(map(col, FACTORS), lit(self.base)))
            .withColumn("probability", logistic(col("log_odds")))
        )


def fit_occupancy(
    features: NightlyFeatures, before: date | None = None
) -> OccupancyModel:
    """Fit the model on all nights or, if ``before`` is set, only on earlier nights so that no later labels leak."""
    count_aggs = [
        count("*").alias("n_nights"),
        F.sum("is_occupied").alias("n_occupied"),
    ]
    log_odds = ln(
        (col("n_occupied") + _STAY_NIGHTS)
        / (col("n_nights") - col("n_occupied") + _STAY_NIGHTS)
    )
    day_features = _day_features()

    with cached(
        features.nights.filter(col("date") < before) if before else features.nights
    ) as train_df:
        days = checkpointed(
            features.days.join(
                broadcast(train_df.groupBy("date").agg(*count_aggs)), "date", "left"
            )
        )
        day_fit = fit_linear(
            days.withColumns({"label": log_odds, "weight": col("n_nights")}),
            {
                name: value
                for factor in DAY_FACTORS
                for name, value in day_features[factor].items()
            },
        )
        day_predictions = days.select(
            "date", (day_fit.mean + day_fit.effect()).alias("expected")
        )
        listing_stats = (
            train_df.join(broadcast(day_predictions), "date")
            .groupBy("listing_id")
            .agg(*count_aggs, avg("expected").alias("expected"))
        )
        listings = checkpointed(
            features.listings.join(listing_stats, "listing_id", "full").withColumns(
                {
                    "label": log_odds - col("expected"),
                    "weight": col("n_nights") / (col("n_nights") + _SHRINKAGE_NIGHTS),
                }
            )
        )

    listings = checkpointed(
        reduce(with_group_effect, ("room_type", "neighbourhood_cleansed"), listings)
    )
    listing_fit = fit_linear(listings, _listing_features())
    residual = col("label") - listing_fit.mean - col("listing_traits")
    listing_effects = listings.withColumn(
        "listing_traits", listing_fit.effect()
    ).select(
        "listing_id",
        "listing_traits",
        (_PERSISTENCE * col("weight") * residual).alias("listing_history"),
    )
    day_effects = days.select(
        "date",
        *(day_fit.effect(day_features[factor]).alias(factor) for factor in DAY_FACTORS),
    )
    n_nights, n_occupied = days.agg(F.sum("n_nights"), F.sum("n_occupied")).first()
    return OccupancyModel(
        day_fit.mean + listing_fit.mean,
        day_effects,
        listing_effects,
        n_nights or 0,
        n_occupied or 0,
    )


def predict_occupancy(features: NightlyFeatures, cutoff: date) -> DataFrame:
    """Train on the nights before ``cutoff`` and score the nights on or after it."""
    return fit_occupancy(features, cutoff).score(
        features.nights.filter(col("date") >= cutoff)
    )


def backtest(
    warehouse: Warehouse, features: NightlyFeatures, months: Sequence[date]
) -> DataFrame:
    """Run a monthly expanding-window backtest against a baseline that always predicts the training occupancy rate.

    The scored nights are written to the warehouse, and the Brier scores are computed from that table.
    """
    spark = warehouse.spark
    with cached(features.nights.filter(month_start("date") <= max(months))) as nights:
        shared_features = NightlyFeatures(
            nights,
            *run_in_parallel(spark, checkpointed, (features.listings, features.days)),
        )
        models = run_in_parallel(
            spark, lambda month: fit_occupancy(shared_features, month), months
        )
        nights_with_month = nights.withColumn("month_start", month_start("date"))
        scored_dfs = [
            model.score(nights_with_month.filter(col("month_start") == month))
            for month, model in zip(months, models)
        ]
        warehouse.publish(
            overwrite(BACKTEST_SCORES, reduce(DataFrame.unionByName, scored_dfs))
        )

    train_counts = create_literal_df(
        spark,
        {"month_start": "date", "n_train": "bigint", "n_occupied": "bigint"},
        [
            (month, model.n_nights, model.n_occupied)
            for month, model in zip(months, models)
        ],
    )
    test_metrics = (
        warehouse.read(BACKTEST_SCORES)
        .groupBy("month_start")
        .agg(
            count("*").alias("n_test"),
            avg("is_occupied").alias("rate"),
            avg((col("probability") - col("is_occupied")) ** 2).alias("brier"),
        )
    )
    baseline = try_divide("n_occupied", "n_train")
    return train_counts.join(broadcast(test_metrics), "month_start", "left").select(
        "month_start",
        "n_train",
        coalesce("n_test", lit(0)).alias("n_test"),
        (col("rate") * (1 - baseline) ** 2 + (1 - col("rate")) * baseline**2).alias(
            "baseline_brier"
        ),
        when(col("n_train") > 0, col("brier")).alias("model_brier"),
    )


def factor_contributions(scored_df: DataFrame) -> DataFrame:
    """Measure each factor's contribution to the predictions in ``scored_df`` by leave-one-out ablation.

    ``mean_effect`` and ``mean_abs_effect`` are changes in probability, and ``share`` is the factor's
    fraction of the total absolute change. ``brier_gain`` is the increase in Brier score when the factor
    is removed; on held-out nights, a factor that only fits noise shows no gain.
    """
    probability = col("probability")
    label = col("is_occupied")
    ablated_probs = {
        factor: logistic(col("log_odds") - col(factor)) for factor in FACTORS
    }
    abs_effects = {
        factor: avg(F.abs(probability - ablated_prob))
        for factor, ablated_prob in ablated_probs.items()
    }
    factor_metrics = [
        struct(
            lit(factor).alias("factor"),
            count("*").alias("n_nights"),
            avg(probability - ablated_prob).alias("mean_effect"),
            abs_effects[factor].alias("mean_abs_effect"),
            try_divide(abs_effects[factor], sum(abs_effects.values())).alias("share"),
            avg((ablated_prob - label) ** 2 - (probability - label) ** 2).alias(
                "brier_gain"
            ),
        )
        for factor, ablated_prob in ablated_probs.items()
    ]
    return scored_df.agg(array(*factor_metrics).alias("factors")).select(
        inline("factors")
    )


def _day_features() -> dict[str, dict[str, Column]]:
    return {
        "calendar": {
            "weekend_night": is_weekend_night("date"),
            **encode_day_of_year("date"),
        },
        "weather": {
            "temperature": col("temp_mean"),
            "rain": log1p("precipitation_mm"),
            "wind": col("wind_max_kmh"),
        },
        "events": {
            "events": log1p("num_events"),
            "attendance": log1p("total_attendance"),
        },
        "holidays": {
            "holiday": col("is_holiday"),
            "holiday_eve": col("days_to_next_holiday").eqNullSafe(1),
        },
    }


def _listing_features() -> dict[str, Column]:
    return {
        "room_type": col("room_type_effect"),
        "neighbourhood": col("neighbourhood_cleansed_effect"),
        "rating": col("review_scores_rating"),
        "instant_bookable": col("instant_bookable"),
        "reviews": log1p("number_of_reviews"),
        "guests": ln("accommodates"),
        "price": ln("listing_price"),
        "minimum_stay": ln("minimum_nights"),
    }
